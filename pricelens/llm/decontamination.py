"""Find passages of evaluation items inside training documents by winnowing.

Both sides keep the smallest hash of every window of consecutive word
5-grams.  A passage of ten words has six 5-grams, so two texts sharing ten
consecutive words always keep a common hash; each such hit is then extended
word by word, and only runs of ten or more equal words count.  The items'
fingerprints are sent to every task in blocks of bounded size, so documents
are read once and never shuffled, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import ALNUM, chain, hash_words, slices
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
ITEM_BLOCK_BYTES = 32 << 20


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the last smallest hash of every window of ``width``."""
    n = len(grams) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, at = grams[:n].copy(), np.zeros(n, np.int64)
    for j in range(1, width):
        better = grams[j:j + n] <= best
        np.copyto(best, grams[j:j + n], where=better)
        at[better] = j
    at += np.arange(n)
    keep = np.ones(n, bool)
    keep[1:] = at[1:] != at[:-1]
    return at[keep]


class ItemBlock:
    """Word hashes and fingerprints of one block of evaluation items."""

    def __init__(self, ids: list[str], texts: list[str | None]):
        self.ids = ids
        words = hash_words(pa.array(texts, pa.string()), ALNUM)
        self.words, offsets = words
        self.ends = offsets[1:]
        keys, places, owners, short = [], [], [], {}
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if 0 < b - a < WINDOW_WORDS:
                short.setdefault(int(b - a), []).append((chain(self.words[a:b], int(b - a))[0], i))
                continue
            grams = chain(self.words[a:b], GRAM_WORDS)
            at = winnow(grams, WINDOW_WORDS - GRAM_WORDS + 1)
            keys.append(grams[at])
            places.append(at + a)
            owners.append(np.full(len(at), i))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        keys, places, owners = join(keys, np.uint64), join(places, np.int64), join(owners, np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.owners = keys[order], places[order], owners[order]
        self.starts = offsets[:-1]
        self.short = {n: (np.array([k for k, _ in sorted(v)], np.uint64), np.array([i for _, i in sorted(v)]))
                      for n, v in short.items()}


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (index in wanted, index in the sorted keys) of equal values."""
    if not len(keys) or not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    common = np.zeros(1 << 16, bool)
    common[keys >> np.uint64(48)] = True
    maybe = np.flatnonzero(common[wanted >> np.uint64(48)])
    lo = np.searchsorted(keys, wanted[maybe], "left")
    n = np.searchsorted(keys, wanted[maybe], "right") - lo
    left = np.repeat(maybe, n)
    return left, np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(len(left))


def find_runs(h: np.ndarray, offsets: np.ndarray, items: ItemBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges [start, end) of the texts that equal a passage of an item,
    with the item's index.  ``h`` holds the word hashes of all texts."""
    grams = chain(h, GRAM_WORDS)
    at = winnow(grams, WINDOW_WORDS - GRAM_WORDS + 1)
    left, right = _matches(items.keys, grams[at])
    p, q, item = at[left], items.places[right], items.owners[right]
    text = np.searchsorted(offsets, p, "right") - 1
    inside = p + GRAM_WORDS <= offsets[text + 1]
    p, q, item, text = p[inside], q[inside], item[inside], text[inside]
    start, end = p.copy(), p + GRAM_WORDS
    grow = np.ones(len(p), bool)
    for j in range(1, WINDOW_WORDS - GRAM_WORDS + 1):
        grow &= (p - j >= offsets[text]) & (q - j >= items.starts[item])
        grow[grow] = h[p[grow] - j] == items.words[q[grow] - j]
        start -= grow
    grow = np.ones(len(p), bool)
    for j in range(GRAM_WORDS, WINDOW_WORDS):
        grow &= (p + j < offsets[text + 1]) & (q + j < items.ends[item])
        grow[grow] = h[p[grow] + j] == items.words[q[grow] + j]
        end += grow
    long = end - start >= WINDOW_WORDS
    runs = [(start[long], end[long], item[long])]
    for n, (keys, owners) in items.short.items():
        at, k = _matches(keys, chain(h, n))
        at, k = (x[at + n <= offsets[np.searchsorted(offsets, at, "right")]] for x in (at, k))
        runs.append((at, at + n, owners[k]))
    return tuple(np.concatenate([r[i] for r in runs]) for i in range(3))


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of ranges as sorted, disjoint ranges."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    first = np.ones(len(start), bool)
    first[1:] = start[1:] > end[:-1]
    last = np.ones(len(start), bool)
    last[:-1] = first[1:]
    return start[first], end[last]


def _scan(items, text: str, carried: bool):
    """One pass over the documents against one block of items, adding the
    word count, the hit word ranges and the ids of the items found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = items.value
        for whole in batches:
            for batch in slices(whole, text):
                h, off = hash_words(batch.column(text), ALNUM)
                start, end, item = find_runs(h, off, block)
                doc = np.searchsorted(off, start, "right") - 1
                spans: list[list[list[int]]] = [[] for _ in range(batch.num_rows)]
                found: list[list[str]] = [[] for _ in range(batch.num_rows)]
                if carried:
                    for i, (s, f) in enumerate(zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist(),
                                                   strict=True)):
                        spans[i], found[i] = s, f
                order = np.argsort(doc, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(doc) else []:
                    i = int(doc[part[0]])
                    old = np.array(spans[i], np.int64).reshape(-1, 2)
                    a, b = _merged(np.concatenate([old[:, 0], start[part] - off[i]]),
                                   np.concatenate([old[:, 1], end[part] - off[i]]))
                    spans[i] = np.stack([a, b], 1).tolist()
                    found[i] = sorted({*found[i], *(block.ids[k] for k in np.unique(item[part]))})
                kept = [n for n in batch.schema.names if n not in ("_n_words", "_spans", "_items")]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in kept), pa.array(np.diff(off), pa.int64()),
                     pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(found, pa.list_(pa.string()))],
                    names=[*kept, "_n_words", "_spans", "_items"])

    return run


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the text and turn ranges and items into the result's columns."""
    for b in batches:
        spans, items = b.column("_spans").to_pylist(), b.column("_items").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [b.column("_key"), b.column("_n_words"), pa.array([sum(e - s for s, e in x) for x in spans], pa.int64()),
             pa.array([len(x) for x in items], pa.int64()),
             pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
             pa.array([bool(x) for x in spans], pa.bool_()), b.column("_items"), b.column("_spans")],
            names=["_key", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids", "hit_spans"])


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int = ITEM_BLOCK_BYTES) -> Iterator[ItemBlock]:
    """The evaluation items in blocks of about ``block_bytes`` of text each."""
    rows = items.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t"))
    size = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    n = int(size // block_bytes) + 1
    for k in range(n):
        part = rows if n == 1 else rows.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == k)
        got = part.orderBy("i", "t").collect()
        yield ItemBlock([r.i if r.i is not None else "" for r in got], [r.t for r in got])


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its words, how many lie inside a passage
    of ten words that an item has too, and the items.

    Words are runs of letters and digits, ASCII case ignored.  An item of
    fewer than ten words counts only as a whole; an item without words never
    matches.  A missing or empty text has no words and is clean.  Repeated
    rows are each reported; other columns of ``docs`` are not carried.
    ``hit_spans`` holds the hit word ranges, end exclusive.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("string").alias("_text"))
    key = rows.schema["_key"].dataType.simpleString()
    scan = None
    for block in item_blocks(items, item_id, item_text, block_bytes):
        if scan:
            rows = rows.mapInArrow(scan, f"_key {key}, _text string, _n_words bigint, _spans array<array<bigint>>, _items array<string>")
        scan = _scan(spark.sparkContext.broadcast(block), "_text", scan is not None)
    # The last pass also forms the result, which saves a Python process per task.
    return rows.mapInArrow(lambda batches: _digest(scan(batches)), f"_key {key}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                           "contaminated boolean, item_ids array<string>, hit_spans array<array<bigint>>"
                           ).withColumnRenamed("_key", id_col)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
