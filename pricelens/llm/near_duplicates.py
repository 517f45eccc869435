"""Near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its word 5-grams.  One permutation scatters the
5-grams over a table, a second one fills the table; reading the table from
the 5-gram's slot onwards gives every signature coordinate at once, since
coordinate k uses the second permutation shifted by k places.  Bands of the
signature propose documents to compare; full sets decide.

Documents with equal sets are one class and are compared once.  Classes that
meet in a band are gathered under their smallest member; large gatherings are
cut into blocks, every pair of blocks being one task, so no pair is missed
and no task holds more than a bounded number of 5-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.graph import components, settled
from pricelens.llm.words import hash_words, mix, shingles, slices
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
TABLE_BITS = 20
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 2_000_000
SIMILAR_PERCENT = 85


def circulant_table(coordinates: int, bits: int = TABLE_BITS, seed: int = 7) -> np.ndarray:
    """The second permutation, continued past its end by its own beginning,
    as a view whose row i holds the values of slot i for all coordinates."""
    order = np.random.default_rng(seed).permutation(1 << bits).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:coordinates - 1]]), coordinates)


def signature(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """All signature coordinates of one non-empty set."""
    slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    parts = [table[slots[i:i + 4096]].min(axis=0) for i in range(0, len(slots), 4096)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = shingles(hash_words(texts), SHINGLE_WORDS)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.unique(values[a:b])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the set and its band keys per text."""
    table = circulant_table(BANDS * ROWS)
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))
    for whole in batches:
        for batch in slices(whole, "_text"):
            sizes, first, second = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            bands = np.zeros((batch.num_rows, BANDS), np.int64)
            for i, s in enumerate(_sets(batch.column("_text"))):
                sizes[i] = len(s)
                if len(s):
                    first[i] = _digest(s)
                    second[i] = mix(s ^ salts[0]).sum(dtype=np.uint64).view(np.int64)
                    rows = signature(mix(s), table).reshape(BANDS, ROWS).astype(np.uint64)
                    bands[i] = mix((mix(rows + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64) ^ salts).view(np.int64)
            keys = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32()), pa.array(bands[sizes > 0].ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("text_hash"), pa.array(sizes), pa.array(first), pa.array(second), keys],
                names=["_id", "text_hash", "n_shingles", "_d1", "_d2", "_bands"])


def _digest(s: np.ndarray) -> np.int64:
    return mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its sorted set of 5-gram hashes.  Another text
    under the same id has another digest and is left out."""
    for whole in batches:
        for batch in slices(whole, "_text"):
            sets = list(_sets(batch.column("_text")))
            own = pa.array([len(s) > 0 and _digest(s) == d for s, d in zip(sets, batch.column("_d1").to_pylist(), strict=True)], pa.bool_())
            packed = pa.RecordBatch.from_arrays([batch.column("_node"), batch.column("_tasks"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                names=["_id", "_tasks", "_set"])
            yield packed.filter(own)


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, where two sets are linked
    if their intersection is at least ``percent`` of their union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    common = np.zeros((n, n), np.float32)
    width = max(256, min(4096, (8 << 20) // n))
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if b > a:
            present = np.zeros((n, width), np.float32)
            present[owner[a:b], column[a:b] - k * width] = 1
            common += present @ present.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        least = np.where(near, label[None, :], n).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def _verify(percent: int):
    """Compare the sets of each task, whose rows arrive one after another."""

    def close(ids: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        order = np.argsort(ids, kind="stable")
        label = linked_to([np.frombuffer(sets[i], np.uint64) for i in order], percent)
        return [(ids[order[i]], ids[order[k]]) for i, k in enumerate(label) if i != k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets, links = None, [], [], []
        for batch in batches:
            for t, i, s in zip(*(batch.column(c).to_pylist() for c in ("_task", "_id", "_set")), strict=True):
                if t != task:
                    if len(ids) > 1:
                        links += close(ids, sets)
                    task, ids, sets = t, [], []
                ids.append(i)
                sets.append(s)
            yield _link_batch(links)
            links = []
        yield _link_batch(close(ids, sets) if len(ids) > 1 else [])

    return run


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def gatherings(classes: DataFrame) -> DataFrame:
    """Which classes to compare with which: ``_id`` and its ``_tasks``.

    Classes sharing a band key meet under the smallest of them, and those
    meetings whose head itself has a smaller head are merged into it.
    """
    keys = classes.select(F.explode("_bands").alias("k"), "_id")
    heads = keys.groupBy("k").agg(F.min("_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = settled(keys.join(heads, "k").select("_id", "head").distinct())
    upper = members.groupBy(F.col("_id").alias("head")).agg(F.min("head").alias("top"))
    members = settled(members.join(upper, "head").select("_id", F.col("top").alias("head")).distinct()
                      .join(classes.select("_id", "n_shingles"), "_id"))
    blocks = members.groupBy("head").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
                                         .alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("_id"), F.col("blocks"))
    pair = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                       lambda k: F.xxhash64("head", F.least(k, F.col("own")), F.greatest(k, F.col("own"))))
    return (members.join(blocks, "head").withColumn("own", own).select("_id", F.explode(pair).alias("task"))
            .groupBy("_id").agg(F.collect_set("task").alias("_tasks")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``n_shingles``, ``component_id`` (smallest
    id reachable over links, its own included), ``kept`` (it is that id),
    ``group`` (a number that the rows of one component share) and
    ``text_hash`` (Spark's xxhash64 of the text).

    Words are separated by ASCII white space, ASCII case ignored; a text with
    fewer than five words is one sequence.  Two documents are linked if they
    share at least ``percent`` of the union of their sets.  Missing, empty and
    blank texts have no set, no group and are linked with nothing.  Ids are
    integers; a row without an id is kept, belongs to no component and links
    nothing.  Rows repeating an id are all reported, each judged by its own
    text; other columns are not carried.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    signed = settled(texts.withColumn("text_hash", F.xxhash64("_text"))
                     .mapInArrow(_sign, "_id bigint, text_hash bigint, n_shingles bigint, _d1 bigint, _d2 bigint, _bands array<bigint>")
                     .withColumn("_node", F.monotonically_increasing_id()))
    full = signed.where("n_shingles > 0 AND _id IS NOT NULL")
    digest = ["_d1", "_d2", "n_shingles"]
    # One row stands for all rows with its set; its number, now settled, is the class's node.
    heads = full.groupBy(*digest).agg(F.min(F.struct("_id", "_node")).alias("h")).select(*digest, F.col("h._id").alias("_head"), F.col("h._node").alias("_node"))
    classes = full.join(heads, [*digest, "_node"], "left_semi")
    work = gatherings(classes.select(F.col("_node").alias("_id"), "n_shingles", "_bands")).withColumnRenamed("_id", "_node")
    packed = (texts.join(classes.select("_node", "_id", "_d1").join(work, "_node"), "_id")
              .mapInArrow(_pack, "_id bigint, _tasks array<bigint>, _set binary"))
    tasks = packed.select(F.explode("_tasks").alias("_task"), "_id", "_set")
    links = (tasks.repartition("_task").sortWithinPartitions("_task", "_id")
             .mapInArrow(_verify(percent), "a bigint, b bigint"))
    found = components(links).withColumnRenamed("node", "_node")
    linked = settled(found.join(heads, "_node").select("_node", "component", "_head"))
    least = linked.groupBy("component").agg(F.min("_head").alias("least"))
    verdicts = heads.join(linked.drop("_head").join(least, "component"), "_node", "left").select(
        *digest, F.coalesce("component", "_node").alias("group"), F.coalesce("least", "_head").alias("least"))
    joined = signed.drop("_node", "_bands").join(verdicts, digest, "left")
    known = F.col("_id").isNotNull()
    return joined.select(F.col("_id").alias(id_col), "n_shingles", F.when(known, F.coalesce("least", "_id")).alias("component_id"),
                         F.coalesce(F.col("_id") == F.coalesce("least", "_id"), F.lit(True)).alias("kept"),
                         F.when(known, F.col("group")).alias("group"), "text_hash")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents and the one to keep of each."""
    return near_duplicates(read_table(spark, folder, "documents"))
