"""Retry planning over a built fetch log, and per-position split drift
against a NumPy brute force."""

import datetime as dt
import math

import numpy as np

from pricelens.operators import assets as A
from pricelens.operators import embeddings as E

LOG_SCHEMA = ("attempt_id bigint, run_id string, split string, url string, filename string, "
              "status string, bytes bigint, error string, attempted_at timestamp")


def _t(minute):
    return dt.datetime(2026, 1, 1, 0, minute)


def test_retry_plan_keeps_only_transient_latest_failures(spark):
    # Made-up attempts: hosts and errors are invented for the test.
    rows = [
        (1, "r1", "train", "https://a.example/x/1.jpg", "1.jpg", "timeout", None, "timed out", _t(1)),
        (2, "r2", "train", "https://a.example/x/1.jpg", "1.jpg", "http_404", None, "not found", _t(2)),
        (3, "r1", "train", "https://b.example/2.jpg", "2.jpg", "error", None, "reset", _t(1)),
        (4, "r2", "train", "https://b.example/2.jpg", "2.jpg", "ok", 10, None, _t(2)),
        (5, "r1", "test", "https://C.example/3.png", "3.png", "ok", 7, None, _t(1)),
        (6, "r2", "test", "https://C.example/3.png", "3.png", "http_502", None, "bad gateway", _t(5)),
        # Same time: the larger attempt id is the latest.
        (7, "r1", "test", "https://d.example/4.jpg", "4.jpg", "http_503", None, "busy", _t(3)),
        (8, "r1", "test", "https://d.example/4.jpg", "4.jpg", "timeout", None, "timed out", _t(3)),
        (9, "r1", "train", "no-scheme/5.jpg", "5.jpg", None, None, None, _t(1)),
        (10, "r1", "train", "  https://e.example/6.jpg ", "6.jpg", "http_500", None, "oops", None),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {(r.split, r.filename): r for r in A.retry_plan(A.dedupe_attempts(log.unionByName(log))).collect()}
    assert set(got) == {("test", "3.png"), ("test", "4.jpg"), ("train", "6.jpg")}
    r = got[("test", "3.png")]
    assert (r.host, r.last_status, r.n_attempts, r.n_failed) == ("c.example", "http_502", 2, 1)
    r = got[("test", "4.jpg")]
    assert (r.last_status, r.last_error, r.n_attempts, r.n_failed) == ("timeout", "timed out", 2, 2)
    assert got[("train", "6.jpg")].host == "e.example"
    assert got[("train", "6.jpg")].last_attempted_at is None


def _quartiles(xs):
    if len(xs) == 0:
        return None, None, None
    q1, med, q3 = np.quantile(np.asarray(xs, dtype=float), [0.25, 0.5, 0.75])
    return float(q1), float(med), float(q3)


def test_split_drift_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(40):
        split = "train" if i % 3 else "test"
        vec = [float(v) for v in rng.normal(0.0 if split == "train" else 0.5, 1.0, 4)]
        if i % 7 == 0:
            vec[1] = None
        if i % 5 == 0:
            vec[2] = 3.0
        rows.append((split, vec))
    rows.append(("train", [1.0, 1.0, 1.0, 1.0]))
    rows.append(("holdout", [9.0, 9.0, 9.0, 9.0]))
    df = spark.createDataFrame(rows, "split string, embedding array<double>")
    got = {r.position: r for r in E.split_drift(df).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for pos in range(4):
        tr = [v[pos] for s, v in rows if s == "train" and v[pos] is not None]
        te = [v[pos] for s, v in rows if s == "test" and v[pos] is not None]
        a1, am, a3 = _quartiles(tr)
        b1, bm, b3 = _quartiles(te)
        r = got[pos]
        assert (r.train_n, r.test_n) == (len(tr), len(te))
        assert math.isclose(r.train_median, am, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.test_iqr, b3 - b1, rel_tol=1e-9, abs_tol=1e-12)
        scale = (a3 - a1) or 1.0
        assert math.isclose(r.median_shift, (bm - am) / scale, rel_tol=1e-9, abs_tol=1e-12)
