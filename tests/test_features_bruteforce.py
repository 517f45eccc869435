"""Fitted feature jobs against plain NumPy versions."""

import math

import numpy as np
import pytest

import bruteforce as B
from pricelens.plans import assets, submissions, vectors


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_calibration_and_selection(spark, folder):
    sub = B.read(folder, "submissions")
    t = B.train(folder)
    truth = {sid: B.parse(p) for sid, p in zip(t.sample_id, t.price)}
    latest = sub.assign(o=sub.price.fillna(np.inf)).sort_values(["submitted_at", "o"]).groupby(
        ["submission_id", "sample_id"]).tail(1)
    smape = {}
    for sid, g in latest.groupby("submission_id"):
        pairs = [(truth[i], p) for i, p in zip(g.sample_id, g.price)
                 if truth.get(i) is not None and not (p is None or math.isnan(p))]
        if pairs:
            y, pr = np.array(pairs).T
            smape[sid] = 100 * np.mean(np.abs(pr - y) / ((np.abs(y) + np.abs(pr)) / 2 + 1e-5))
    first = sub.groupby("submission_id").submitted_at.min()
    order = sorted(smape, key=lambda s: (smape[s], first[s], s))
    got = {r.submission_id: (r.rank, r.is_best) for r in submissions.select_best_candidate(spark, folder).collect()}
    assert got == {s: (i + 1, i == 0) for i, s in enumerate(order)}
    cal = {r.submission_id: (r.a, r.b) for r in submissions.fit_price_calibration(spark, folder).collect()}
    if "val-gbt-01" in cal and (latest.submission_id == "test-gbt-01").any():
        a, b = cal["val-gbt-01"]
        applied = {r.sample_id: r.price for r in submissions.calibrate_submission(spark, folder).collect()}
        tg = latest[latest.submission_id == "test-gbt-01"]
        for sid, p in zip(tg.sample_id, tg.price):
            x = 0.0 if (p is None or math.isnan(p)) else min(max(math.log1p(max(p, 1.0)), -20), 20)
            assert applied[sid] == pytest.approx(math.exp(a * x + b) - 1)
    inv = submissions.inverse_log_price(spark, folder).toPandas()
    assert len(inv) == len(sub) and inv.price_out.notna().all()
    assert inv.price_out.between(math.exp(-20) - 1, math.exp(20) - 1).all()


def test_coverage_and_joins(spark, folder):
    p = B.products(folder)
    ids = set(B.read(folder, "image_embeddings").sample_id)
    by_id = {(r.split, r.sample_id) for r in assets.resolve_image_files(spark, folder).collect()}
    by_link = {(r.split, r.sample_id) for r in assets.image_manifest(spark, folder).collect()}
    cov = {r.split: r for r in assets.image_coverage_by_split(spark, folder).collect()}
    for split, g in p.groupby("split"):
        keys = list(zip(g.split, g.sample_id))
        v = {k for k in keys if k[1] in ids}
        r = cov[split]
        assert (r.n_products, r.n_with_vector, r.n_with_id_file, r.n_with_link_file) == (
            len(keys), len(v), len(by_id & set(keys)), len(by_link & set(keys)))
        assert r.n_with_any == len(v | (by_id & set(keys)) | (by_link & set(keys)))
    att = vectors.attach_embeddings(spark, folder).toPandas()
    assert len(att) == len(p) and set(att[att.embedding.notna()].sample_id) == ids & set(p.sample_id)
    joined = vectors.join_catalog_embeddings(spark, folder).toPandas()
    assert set(zip(joined.split, joined.sample_id)) == {(s, i) for s, i in zip(p.split, p.sample_id) if i in ids}


def test_words_are_weighed_where_they_are(spark):
    from pyspark.sql import functions as F
    from pricelens.operators.vocab import weigh_tokens

    rarity = spark.createDataFrame([("salsa", 1.5), ("verde", 4.0)], "token string, idf double")
    texts = spark.createDataFrame([(1, ["salsa", "new", "verde", "salsa"]), (2, []), (3, ["new"]), (4, ["verde"])], "id int, tokens array<string>")
    weighed = texts.select("id", weigh_tokens(F.col("tokens"), rarity).alias("weights"))
    assert {r.id: r.weights for r in weighed.collect()} == {1: {"salsa": 0.6, "verde": 0.8}, 2: {}, 3: {}, 4: {"verde": 1.0}}
    plan = weighed._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Generate" not in plan
