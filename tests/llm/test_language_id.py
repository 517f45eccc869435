"""Language labels: exact marginals, held-out accuracy, switching texts."""

import itertools

import numpy as np
import pyarrow as pa

from pricelens.llm.language_id import document_languages, emissions, fit_languages, marginals, predict_languages, read_words


def test_marginals_equal_enumeration(monkeypatch):
    from pricelens.llm import language_id
    monkeypatch.setattr(language_id, "SEGMENT", 2)
    rng = np.random.default_rng(0)
    counts = [1, 0, 5, 7, 2]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    scores, moves = rng.normal(size=(offsets[-1], 3)), rng.normal(size=(3, 3))
    want, pairs = np.zeros_like(scores), np.zeros((3, 3))
    for a, b in itertools.pairwise(offsets):
        paths = list(itertools.product(range(3), repeat=int(b - a)))
        weight = np.array([np.exp(sum(scores[a + i, k] for i, k in enumerate(p)) + sum(moves[x, y] for x, y in itertools.pairwise(p))) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            for i, k in enumerate(p):
                want[a + i, k] += w
            for x, y in itertools.pairwise(p):
                pairs[x, y] += w
    got = marginals(scores, offsets, moves)
    assert np.allclose(got[0], want) and np.allclose(got[1], pairs)


def test_held_out_accuracy_and_odd_rows(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    true = {r.doc_id: r.lang for r in docs.collect()}
    got = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == true[r.doc_id] for r in got) >= 0.95 * len(got)
    assert document_languages(spark, odd).count() == 1000

    field = fit_languages(docs)
    english, german = ("the thing that is in the motion of the and was here " * 9), ("der die einheit und das von mit schung ist ein auf " * 6)
    tokens = read_words(pa.array([english + german]))
    word, _ = marginals(emissions(tokens, field.weights), tokens.offsets, field.moves)
    n, label = len(english.split()), [field.languages[k] for k in word.argmax(1)]
    assert label[:n].count("en") >= 0.9 * n and label[n:].count("de") >= 0.9 * (len(label) - n)

    rows = [(1, None), (2, ""), (3, "123 -- !"), (3, "123 -- !"), (None, english), (4, "« » …"), (5, english * 300), (6, english + german)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS lang", "1 AS score", "2 AS _letters")
    got = sorted(((r.doc_id, r.lang_pred) for r in predict_languages(df, field).collect()), key=str)
    assert got == sorted([(1, "und"), (2, "und"), (3, "und"), (3, "und"), (None, "en"), (4, "und"), (5, "en"), (6, "en")], key=str)
    assert predict_languages(df.limit(0), field).collect() == []
    nothing = fit_languages(df.limit(0))
    assert {r.lang_pred for r in predict_languages(df, nothing).collect()} == {"und"}
