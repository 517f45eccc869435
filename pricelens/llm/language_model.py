"""Score texts with a three-word language model smoothed by deleted interpolation.

The probability of a word mixes four estimates: its share of what followed the
two words before it, its share of what followed the one word before it, its
share of all words, and an equal share for every known word and one unknown.
One occurrence is deleted from every count, so no text vouches for itself: a
passage is likely only if the corpus holds it elsewhere too.  How far each
estimate is trusted depends on how often the longest known context was seen,
and is learned by expectation-maximisation on all training documents.

Counts grow with the corpus and are never broadcast.  Documents are packed
into blocks; each block asks for the corpus counts of its distinct words, pairs
and triples, groups of a bounded number of keys add them up, and the answers go
back to the blocks.  A word that makes up much of the corpus is one key per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.graph import settled
from pricelens.llm.samples import in_fold
from pricelens.llm.words import hash_words, mix, slices
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

END = np.uint64(0x51ED270B9F6C4E2D)
RUNS = ("words", "pairs", "triples")
BLOCK_BYTES = 16 << 20
GROUP_KEYS = 2_000_000
BUCKETS = 128
LEVELS = 128
# The part of a word's hash that is kept: enough to tell a hundred million words
# apart, and the last byte, always 0, takes no room once packed.
WORD_MASK = np.uint64(2 ** 64 - 2 ** 8)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, most of them small, plane by plane."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = pa.decompress(blob[8:], decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob), dtype=np.uint64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack documents into blocks: the sorted hashes of their distinct words,
    how often each occurs, and every word, and the end of every text, as its
    place among them by falling frequency: most places are small and pack well."""
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in slices(whole, "_text", BLOCK_BYTES):
            h, off = hash_words(batch.column("_text"))
            h = np.insert(h, off[1:], END)  # blocks are large: no array is held longer than needed
            h &= WORD_MASK
            words, tokens = np.unique(h, return_inverse=True)
            del h
            often = np.bincount(tokens)
            tokens = np.argsort(np.argsort(-often, kind="stable"), kind="stable")[tokens]
            sizes = np.diff(off) + 1
            held = np.asarray(batch.column("_held").to_pylist(), bool)
            column = lambda x, kind: pa.array([x], kind)
            yield pa.RecordBatch.from_arrays(
                [column(number, pa.int64()), column(batch.column("_id").to_pylist(), pa.list_(batch.column("_id").type)),
                 column(pack(held), pa.binary()), column(pack(sizes), pa.binary()), column(pack_sorted(words), pa.binary()),
                 column(pack(often), pa.binary()), column(pack(tokens), pa.binary()), column(len(tokens), pa.int64()), column(int(sizes[~held].sum()), pa.int64())],
                names=["block", "ids", "held", "sizes", "words", "often", "tokens", "n_tokens", "n_train"])
            number += 1


class Block:
    """An unpacked block.  For words, pairs and triples, ``keys`` holds the
    hashes of the distinct ones in ascending order, and ``at`` the one that
    ends at each token."""

    def __init__(self, row: dict, bits: int):
        sizes, held = unpack(row["sizes"]).astype(np.int64), unpack(row["held"]).astype(bool)
        self.learned = np.repeat(~held, sizes)
        words, tokens = unpack_sorted(row["words"]), unpack(row["tokens"]).astype(np.int64)
        if "often" in row:  # then tokens are places by falling frequency
            tokens = np.argsort(-unpack(row["often"]).astype(np.int64), kind="stable")[tokens]
        self.keys, self.at = [words], [tokens]
        for _ in RUNS[1:]:
            # A text follows an end, as does the block: its last token is one.
            before = self.keys[-1][np.roll(self.at[-1], 1)]
            keys, at = np.unique(mix(mix(before) + words[tokens]) >> np.uint64(64 - bits), return_inverse=True)
            self.keys.append(keys)
            self.at.append(at)


def _ask(groups: int, bits: int):
    """Send every block's keys, with their counts in its training documents,
    to the groups that add them up; a group without a key gets no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                b = Block(row, bits)
                edges = [np.searchsorted((keys >> np.uint64(width - 32)) * np.uint64(groups) >> np.uint64(32), np.arange(groups + 1))
                         for keys, width in zip(b.keys, (64, bits, bits), strict=True)]
                filled = np.flatnonzero(sum(np.diff(e) for e in edges))
                parts = []
                for keys, at, e in zip(b.keys, b.at, edges, strict=True):
                    counts = np.bincount(at[b.learned], minlength=len(keys))
                    parts += [pa.array([f(x[e[g]:e[g + 1]]) for g in filled], pa.binary()) for f, x in ((pack_sorted, keys), (pack, counts))]
                yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(np.full(len(filled), row["block"])), *parts],
                                                 names=["group", "block", *(n for r in RUNS for n in (r, f"{r}_counts"))])

    return run


def _add_up(asked: pa.Table) -> pa.Table:
    """Corpus counts of all keys of a group, for each block that asked."""
    answers, vocabulary = {}, np.zeros(asked.num_rows, np.int64)
    for name in RUNS:
        keys = [unpack_sorted(x) for x in asked[name].to_pylist()]
        counts = np.concatenate([unpack(x) for x in asked[f"{name}_counts"].to_pylist()])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, counts, len(distinct)).astype(np.int64)
        if name == "words":
            vocabulary[0] = (total > 0).sum()
        answers[name] = pa.array([pack(x) for x in np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])], pa.binary())
    return pa.table({"block": asked["block"], "group": asked["group"], **answers, "vocabulary": vocabulary})


def _look_up(bits: int):
    """A block's texts with, per token, the corpus counts of the word, pair and
    triple that end there."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        b, answers = Block(block.to_pylist()[0], bits), answers.sort_by("group")
        counts = {name: pa.array([pack(np.concatenate([unpack(x) for x in answers[name].to_pylist()])[at])], pa.binary())
                  for name, at in zip(RUNS, b.at, strict=True)}
        return pa.table({**{c: block[c] for c in ("ids", "held", "sizes")}, **counts, "vocabulary": [sum(answers["vocabulary"].to_pylist())]})

    return run


def bucket(seen: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than its binary logarithm."""
    return np.frexp(seen.astype(float))[1]


def _estimates(row: dict, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Per token, the bucket of its context and its shares of what followed two
    words, of what followed one, and of all words, one occurrence deleted.
    Buckets from 64 are for contexts of two words."""
    sizes = unpack(row["sizes"]).astype(np.int64)
    word, pair, triple = (np.maximum(unpack(row[name]).astype(np.int64) - 1, 0) for name in RUNS)
    one, two = np.roll(word, 1), np.roll(pair, 1)
    two[np.cumsum(sizes) - sizes] = 0  # a text's first word has only its start before it
    shares = np.stack([np.where(two > 0, triple, 0) / np.maximum(two, 1), pair / np.maximum(one, 1), word / max(total - 1, 1)], 1)
    return np.where(two > 0, 64 + bucket(two), bucket(one)), shares


def _cells(total: int, vocabulary: int):
    """Count training tokens by context bucket and by how their estimates
    compare with an equal share.  The comparison is rounded to powers of two,
    so the number of cells grows only with the logarithm of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            learned = np.repeat(unpack(row["held"]) == 0, unpack(row["sizes"]).astype(np.int64))
            cell, shares = _estimates(row, total)
            for share in shares.T:
                ratio = np.rint(np.log2(np.where(share > 0, share, 1) * (vocabulary + 1))) + LEVELS // 2
                cell = cell * LEVELS + np.where(share > 0, np.clip(ratio, 1, LEVELS - 1), 0).astype(np.int64)
            cells, n = np.unique(cell[learned], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    return run


def learn_weights(cells: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Mixture weights (triple, pair, word, equal share) per context bucket by
    expectation-maximisation over rows of (cell, n).  A bucket with few tokens
    leans on the weights of all; without any token only the equal share counts."""
    if not len(cells):
        return np.tile([0.0, 0.0, 0.0, 1.0], (BUCKETS, 1))
    levels = np.stack([cells[:, 0] // LEVELS ** k % LEVELS for k in (2, 1, 0)], 1)
    shares = np.concatenate([np.where(levels == 0, 0, 2.0 ** (levels - LEVELS // 2)), np.ones((len(cells), 1))], 1)
    at, n = cells[:, 0] // LEVELS ** 3, cells[:, 1].astype(float)
    weights = np.full((BUCKETS, 4), 1 / 4)
    for _ in range(rounds):
        part = weights[at] * shares
        part *= (n / part.sum(1))[:, None]
        found = np.stack([np.bincount(at, part[:, k], BUCKETS) for k in range(4)], 1)
        weights = found + 2 * (found.sum(0) + 1e-3) / (found.sum() + 4e-3)
        weights[:65, 0] = 0
        weights[0, 1] = 0
        weights /= weights.sum(1, keepdims=True)
    return weights


def _score(weights: np.ndarray, total: int, vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                at, shares = _estimates(row, total)
                mixed, word, sizes = weights[at], unpack(row["words"]).astype(np.int64), unpack(row["sizes"]).astype(np.int64)
                p = (mixed[:, :3] * shares).sum(1) + mixed[:, 3] / (vocabulary + 1)
                add = lambda x: pa.array(np.add.reduceat(x, np.cumsum(sizes) - sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], batch.schema.field("ids").type.value_type), pa.array(unpack(row["held"]).astype(bool)), pa.array(sizes),
                     add((word > 0).astype(np.int64)), pa.array(np.full(len(sizes), total)), add(np.log10((word + 1) / (total + vocabulary + 1))), add(np.log10(p))],
                    names=["_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", group_keys: int = GROUP_KEYS) -> DataFrame:
    """One row per row of ``docs``: ``score``, the log10 probability of the
    text under a model of all rows that are not ``held_out``, and
    ``base_score`` under plain word counts with one added to each.

    Words are separated by ASCII white space, ASCII case ignored, and the end
    of a text counts as a word; a missing or empty text is just its end.
    ``n_known`` words occur in the ``train_tokens``.  Repeated rows all count
    and are all reported; other columns are not carried.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"), F.coalesce(held_out, F.lit(False)).alias("_held"))
    kind = rows.schema["_id"].dataType.simpleString()
    blocks = settled(rows.mapInArrow(_encode, f"block bigint, ids array<{kind}>, held binary, sizes binary, words binary, often binary, tokens binary, "
                                     "n_tokens bigint, n_train bigint"))
    size = blocks.agg(F.sum("n_tokens").alias("n"), F.sum("n_train").alias("train")).first()
    total, groups = size.train or 0, int((size.n or 0) // group_keys) + 1
    bits = 36 + max(6, groups.bit_length())  # as many for the keys of one group, however large the corpus
    binary = lambda *names: ", ".join(f"{n} binary" for n in names)
    asked = blocks.mapInArrow(_ask(groups, bits), "group bigint, block bigint, " + binary(*(n for r in RUNS for n in (r, f"{r}_counts"))))
    answers = asked.groupBy("group").applyInArrow(_add_up, f"block bigint, group bigint, {binary(*RUNS)}, vocabulary bigint")
    counted = settled(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _look_up(bits), f"ids array<{kind}>, {binary('held', 'sizes', *RUNS)}, vocabulary bigint"))
    vocabulary = counted.agg(F.sum("vocabulary")).first()[0] or 0
    cells = counted.mapInArrow(_cells(total, vocabulary), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = learn_weights(np.array(sorted(tuple(c) for c in cells), np.int64).reshape(-1, 2))
    scored = counted.mapInArrow(_score(weights, total, vocabulary), f"_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                                "train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("_id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents"), in_fold("doc_id", 7, 2))
