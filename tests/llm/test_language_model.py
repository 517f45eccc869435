"""Interpolated language model against counting everything in Python."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricelens.llm import language_model as lm


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def expected(docs, weights=None):
    """Per document what the model returns; ``weights`` by context bucket."""
    words, pairs, triples = Counter(), Counter(), Counter()
    for _, text, held in docs:
        if not held:
            t = tokens(text)
            words.update(t)
            pairs.update(zip([None, *t], t, strict=False))
            triples.update(zip([None, *t], t, t[1:], strict=False))
    total, size, out = sum(words.values()), len(words), []
    less = lambda n: max(n - 1, 0)
    for i, text, held in docs:
        t = tokens(text)
        base = sum(math.log10((words[w] + 1) / (total + size + 1)) for w in t)
        score = 0.0
        for k, w in enumerate(t):
            a, b = t[k - 2] if k > 1 else None, t[k - 1] if k else None
            two, one = less(pairs[a, b]) if k else 0, less(words[b])
            x = weights[64 + int(math.frexp(two)[1]) if two else int(math.frexp(one)[1])]
            score += math.log10((x[0] * less(triples[a, b, w]) / two if two else 0) + x[1] * less(pairs[b, w]) / max(one, 1)
                                + x[2] * less(words[w]) / max(total - 1, 1) + x[3] / (size + 1))
        out.append((i, held, len(t), sum(words[w] > 0 for w in t), total, base, score))
    return sorted(out, key=lambda r: str(r[:5]))


def compare(df, docs, seen):
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[:5]))
    want = expected(docs, seen[-1])
    assert [g[:5] for g in got] == [w[:5] for w in want]
    order = lambda rows: np.array(sorted((str(r[0]), r[5], r[6]) for r in rows), object)[:, 1:].astype(float)
    assert np.allclose(order(got), order(want), rtol=1e-9)


def remember(monkeypatch):
    seen, learn = [], lm.learn_weights
    monkeypatch.setattr(lm, "learn_weights", lambda cells: seen.append(learn(cells)) or seen[-1])
    return seen


def test_tables(spark, sf001, odd, monkeypatch):
    seen = remember(monkeypatch)
    for folder in (sf001, odd):
        docs = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        compare(lm.document_scores(spark, folder), docs, seen)


def test_odd_texts_and_many_groups(spark, monkeypatch):
    seen = remember(monkeypatch)
    docs = [(1, None, False), (2, "", True), (3, "A b a B", False), (3, "A b a B", False), (None, "b a é É", False), (4, "new a b", True), (5, "a b " * 50_000, False)]
    df = spark.createDataFrame(docs, "doc_id long, text string, h boolean").selectExpr("*", "1 AS score", "2 AS block")
    compare(lm.score_texts(df, F.col("h"), group_keys=20_000), docs, seen)
    only = [(2, "x y", True)]
    compare(lm.score_texts(spark.createDataFrame(only, df.select("doc_id", "text", "h").schema), F.col("h")), only, seen)
    assert lm.score_texts(df.limit(0), F.col("h")).collect() == []


def test_weights_follow_the_data():
    rng, cells = np.random.default_rng(2), defaultdict(int)
    # Three of four estimates vanish at random, so the mixture can be told apart.
    for kind in rng.choice(4, 20_000, p=[0.5, 0.3, 0.15, 0.05]):
        levels = [64 + 9 if kind == 0 else 0, 64 + 6 if kind < 2 else 0, 64 + 3 if kind < 3 else 0]
        cells[((70 * 128 + levels[0]) * 128 + levels[1]) * 128 + levels[2]] += 1
    found = lm.learn_weights(np.array(list(cells.items())))[70]
    assert abs(found.sum() - 1) < 1e-9 and found[0] > found[1] > found[2] > 0


def test_weights_come_from_every_training_text(spark, monkeypatch):
    seen, learn = [], lm.learn_weights
    monkeypatch.setattr(lm, "learn_weights", lambda cells: seen.append(int(cells[:, 1].sum())) or learn(cells))
    docs = [(i, f"a b c{i}", i % 3 == 0) for i in range(60)]
    # Each partition becomes a block of its own, some without a training text.
    df = spark.createDataFrame(docs, "doc_id long, text string, h boolean").repartitionByRange(20, "h", "doc_id")
    assert lm.score_texts(df, F.col("h")).count() == 60
    assert seen == [4 * sum(not held for *_, held in docs)]


def test_texts_that_occur_twice_stand_out(spark):
    rng = np.random.default_rng(5)
    # Made-up texts of few words, so that chance repeats all words and most pairs.
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 60, 80)) for _ in range(300)]
    docs = [(i, t, False) for i, t in enumerate(texts + texts[:20])]
    score = {r.doc_id: r.score for r in lm.score_texts(spark.createDataFrame(docs, "doc_id long, text string, h boolean"), F.col("h")).collect()}
    twice = [score[i] for i in range(20)]
    assert min(twice) > max(score[i] for i in range(20, 300)) and np.allclose(twice, [score[300 + i] for i in range(20)])


def test_rows_asked_grow_with_the_text():
    words, tokens = np.unique(np.append(lm.hash_words(pa.array(["a b c d e f"])).hashes, lm.END), return_inverse=True)
    row = {"block": 0, "held": lm.pack(np.zeros(1)), "sizes": lm.pack(np.array([7])), "words": lm.pack_sorted(words), "tokens": lm.pack(tokens)}
    asked = lm._ask(100_000, 53)(iter([pa.RecordBatch.from_pylist([row])]))
    assert sum(b.num_rows for b in asked) <= 3 * 7


def test_better_than_counts_on_held_out_texts(spark, data_root):
    rows = lm.document_scores(spark, f"{data_root}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_frequent_words_take_little_room(spark):
    """Made-up words, few of them frequent, as in real text."""
    words = np.random.default_rng(2).zipf(1.3, 200_000) % 50_000
    rows = spark.createDataFrame([(1, " ".join(f"w{w}" for w in words), False)], "_id bigint, _text string, _held boolean")
    block = rows.mapInArrow(lm._encode, "block bigint, ids array<bigint>, held binary, sizes binary, words binary, often binary, tokens binary, "
                            "n_tokens bigint, n_train bigint").first().asDict()
    read = lm.Block(block, 42)
    assert sorted(np.bincount(read.at[0])) == sorted([1, *np.unique(words, return_counts=True)[1]])
    assert len(block["tokens"]) + len(block["often"]) < 0.9 * len(lm.pack(read.at[0]))
