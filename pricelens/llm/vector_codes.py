"""Compress vectors to short codes, in exact integer arithmetic.

Components become integers and every vector is cut into equal parts.  Each
part position has a codebook of a few entries, and a vector is stored as the
numbers of the entries nearest to its parts.  Distances come from matrix
products in float64, which are exact as long as no sum reaches 2^53; larger
integers are split into limbs whose products stay below it, and the products
are put together in int64.  So the codes are the same on every machine,
however the products were ordered, and ties go to the first entry.

Spark sums up the parts of each entry; only the codebooks, whose size follows
from the parameters, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.graph import settled
from pricelens.llm.lookups import with_facts
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
BLOCK_VECTORS = 2048
EXACT_BITS = 53


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float arrays whose sum, each shifted by ``bits`` more than the one
    before, is ``values``; all but the last are non-negative."""
    parts = []
    while values.size and max(values.max(), -values.min()) >> bits:
        parts.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*parts, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices (or stacks of them) without rounding; right
    wherever the result fits int64."""
    bits = (EXACT_BITS - a.shape[-1].bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if (i + j) * bits < 64:
                total += (x @ y).astype(np.int64) << (i + j) * bits
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, both (vectors, parts), for vectors
    of shape (vectors, parts, width) and books of shape (parts, entries,
    width).  Of equally near entries, the first is taken."""
    if books.size and vectors.size:
        reach = int(np.abs(vectors).max()) + int(np.abs(books).max())
        if vectors[0].size * reach * reach >= 1 << 63:
            raise ValueError(f"components of up to {reach / SCALE:g} have distances beyond 64 bits")
    x = vectors.transpose(1, 0, 2)
    far = ((x * x).sum(axis=2)[:, :, None] - 2 * exact_products(x, books.transpose(0, 2, 1))
           + (books * books).sum(axis=2)[:, None, :])
    entry = far.argmin(axis=2)
    return entry.T, np.take_along_axis(far, entry[:, :, None], axis=2)[:, :, 0].T


def _integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """(vectors, parts, width) array of components as integers, rounded down."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= 1 << 62:
        raise ValueError("components beyond 64 bits cannot be coded")
    return scaled.astype(np.int64).reshape(len(vectors), parts, -1)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            block = batch.slice(start, BLOCK_VECTORS)
            yield block, _integers(block.column("_vector"), parts)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """The rows whose ``_vector`` is complete, finite and of the usual length."""
    finite = F.forall("_vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = rows.where(F.col("_vector").isNotNull() & finite)
    usual = kept.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(F.size("_vector") == (usual.n if usual else 0))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of shape (parts, entries, width) for ``_id, _vector`` rows.

    They start as the parts of the vectors with the smallest ids.  Each round
    replaces an entry by the mean of the parts nearest to it, rounded down;
    an entry that no part is nearest to stays.
    """
    first = vectors.select("_id", "_vector").orderBy(F.col("_id").asc_nulls_last(), "_vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]["_vector"]) % parts:
        raise ValueError(f"vectors of {len(first[0]['_vector'])} components have no {parts} equal parts")
    books = _integers(pa.array([r["_vector"] for r in first], pa.list_(pa.float64())), parts).transpose(1, 0, 2).copy()
    width = books.shape[2]
    for _ in range(rounds):
        exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width + 1)]
        for row in vectors.select("_vector").mapInArrow(_sums(books), "slot int, sums array<bigint>").groupBy("slot").agg(*exact).collect():
            slot, count, *sums = row
            books[slot // books.shape[1], slot % books.shape[1]] = [int(s) // int(count) for s in sums]
    return books


def _sums(books: np.ndarray):
    """Count and sum of the parts nearest to each entry, once per task."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for _, x in _blocks(batches, parts):
            slots = (nearest(x, books)[0] + np.arange(parts) * entries).ravel()
            total[:, 0] += np.bincount(slots, minlength=len(total))
            order = np.argsort(slots, kind="stable")
            used, starts = np.unique(slots[order], return_index=True)
            if width:
                total[used, 1:] += np.add.reduceat(x.reshape(-1, width)[order], starts, axis=0)
        used = np.flatnonzero(total[:, 0])
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * (width + 1), pa.int32()), pa.array(total[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), sums], names=["slot", "sums"])

    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in _blocks(batches, len(books)):
            entry, far = nearest(x, books)
            codes = [row.tobytes() for row in entry.astype(np.uint8)]
            kept = [block.column(i) for i, c in enumerate(block.schema.names) if c != "_vector"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(codes, pa.binary()), pa.array(far.sum(axis=1))],
                                             names=[*(c for c in block.schema.names if c != "_vector"), "code", "error"])
    return run


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None,
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all complete vectors, and the codebooks they refer to.

    The table has the id, the label if one is named, ``code`` (a byte per
    part) and ``error``, the squared distance between the vector and what its
    code stands for, in units of 1/256.  Vectors that are missing, hold a
    missing or non-finite component or differ in length from most others are
    left out.  Rows repeating an id are all coded; those without an id come
    last when the first codebooks are chosen.  An empty table gives no codes
    and empty codebooks.  Components so large that squared distances exceed
    64 bits raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    ship_package(rows.sparkSession)
    label = [F.col(label_col).alias("_label")] if label_col else []
    vectors = usable_vectors(rows.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"), *label))
    books = fit_codebooks(vectors, parts, entries, rounds)
    schema = ", ".join(f"{c} {t}" for c, t in vectors.dtypes if c != "_vector")
    coded = (vectors if books.size else vectors.limit(0)).mapInArrow(_encode(books), f"{schema}, code binary, error bigint")
    named = {"_id": id_col, "_label": label_col}
    return coded.select(*(F.col(c).alias(named.get(c, c)) for c in coded.columns)), books


def restore_vectors(coded: DataFrame, books: np.ndarray, code_col: str = "code", out: str = "restored") -> DataFrame:
    """Add the vector that each code stands for."""
    entries = F.array(*(F.array(*(F.array(*(F.lit(float(v)) for v in e / SCALE)) for e in b)) for b in books))
    part = lambda i: entries[i][F.conv(F.hex(F.substring(code_col, i + 1, 1)), 16, 10).cast("int")]
    return coded.withColumn(out, F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(books) - 1)), part)))


def label_errors(coded: DataFrame, label_col: str, error_col: str = "error") -> DataFrame:
    """Add ``label_error``, the sum of the errors of all rows with the same
    label; rows without a label count together."""
    keyed = coded.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col(label_col).cast("string")), F.lit("")))
    sums = keyed.groupBy("_key").agg(F.sum(error_col).alias("label_error"), F.count("*").alias("_rows"))
    return with_facts(keyed, sums, "_key", "_rows").drop("_key")


def codebook_text(books: np.ndarray) -> Column:
    """All components of all entries as text, in order."""
    return F.lit(",".join(map(str, books.ravel().tolist())))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error and its label's."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"), label_col="label")
    return label_errors(settled(coded), "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(codebook_text(books), 256).alias("codebooks_sha256"))
