"""Toxicity scores: held-out accuracy, pairs of terms, odd rows."""

import random

from pricelens.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity

TEXT = "doc_id long, text string"
LABEL = "doc_id long, toxic int"


def made_up(n, seed):
    """Invented posts: toxic only where a sharp word and a group's name meet."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [f"filler{rng.randrange(50)}" for _ in range(20)] + ["dreadful"] * a + ["martians"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a and b)))
    return rows


def test_learns_what_terms_mean_together(spark):
    train, test = made_up(1500, 1), made_up(400, 2)
    machine = fit_toxicity(spark.createDataFrame([r[:2] for r in train], TEXT), spark.createDataFrame([(r[0], r[2]) for r in train], LABEL))
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame([r[:2] for r in test], TEXT), machine).collect()}
    assert sum((score[i] >= 0.5) == bool(y) for i, _, y in test) >= 392


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "dreadful martians"), (3, "x " * 100_000)], TEXT).selectExpr("*", "1 AS score", "2 AS _y")
    for labels in ([], [(1, None), (2, 1)], [(1, 0), (2, 1), (2, 1), (None, 1), (77, 0)]):
        machine = fit_toxicity(docs, spark.createDataFrame(labels, LABEL))
        got = score_toxicity(docs, machine).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert score_toxicity(docs.limit(0), machine).collect() == []


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in got if r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.75 * len(toxic)
    assert sum(r.predicted for r in got if not r.toxic) <= 0.01 * len(got)
