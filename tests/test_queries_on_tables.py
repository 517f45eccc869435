"""Jobs over the test tables against brute-force pandas versions.

Each reference reads the same Parquet files with pandas and computes the
result the simple way; the Spark job must agree on every row.  The 'odd'
tables add nulls, repeated rows and repeated keys."""

import hashlib
import math
import re

import numpy as np
import pandas as pd
import pytest

from pricelens.plans import assets, catalog, profiling, submissions

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def train_pd(folder):
    return pd.read_parquet(f"{folder}/train_products.parquet").drop_duplicates()


def parse(p):
    if p is None:
        return None
    t = p.strip(WS)
    if not DEC.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_text_metrics(spark, folder):
    got = {r.sample_id: (r.n_chars, r.n_words) for r in profiling.text_metrics(spark, folder).collect()}
    t = train_pd(folder)
    assert len(got) == t.sample_id.nunique()
    for sid, text in zip(t.sample_id, t.catalog_content):
        exp = (None, None) if text is None else (len(text), len(text.split()))
        assert got[sid] == exp


def test_parse_and_trim(spark, folder):
    t = train_pd(folder)
    t["p"] = [parse(p) for p in t.price]
    got = {r.sample_id: r.price for r in catalog.parse_prices(spark, folder).collect()}
    exp = t.dropna(subset=["p"])
    assert got == dict(zip(exp.sample_id, exp.p))
    base = t[t.catalog_content.notna() & t.p.notna()]
    lo, hi = np.quantile(base.p, 0.01), np.quantile(base.p, 0.99)
    kept = set(catalog.trim_price_outliers(spark, folder).toPandas().sample_id)
    assert kept == set(base[(base.p >= lo) & (base.p <= hi)].sample_id)


def test_link_filenames(spark, folder):
    links = set()
    for name in ("train_products", "test_products"):
        df = pd.read_parquet(f"{folder}/{name}.parquet")
        links |= {u for u in df.image_link.dropna() if u.startswith(("http://", "https://"))}

    def fname(u):
        seg = [s for s in u.split("/") if s][-1]
        return seg if "." in seg else "image_" + hashlib.md5(u.encode()).hexdigest() + ".jpg"

    got = {r.url: r.filename for r in catalog.link_filenames(spark, folder).collect()}
    assert got == {u: fname(u) for u in links}


def test_latest_fetch_status(spark, folder):
    log = pd.read_parquet(f"{folder}/fetch_log.parquet").drop_duplicates(subset=["attempt_id"])
    log = log.sort_values(["attempted_at", "attempt_id"])
    last = log.groupby(["split", "filename"]).tail(1).set_index(["split", "filename"])
    counts = log.groupby(["split", "filename"]).size()
    got = assets.latest_fetch_status(spark, folder).collect()
    assert len(got) == len(last)
    for r in got:
        e = last.loc[(r.split, r.filename)]
        assert (r.url, r.status, r.n_attempts) == (e.url, e.status, counts[(r.split, r.filename)])
        assert r.on_disk == (e.status in ("ok", "exists"))


def test_submission_smape(spark, folder):
    sub = pd.read_parquet(f"{folder}/submissions.parquet")
    sub = sub.sort_values(["submitted_at", "price"], na_position="last")
    latest = sub.groupby(["submission_id", "sample_id"]).tail(1)
    t = train_pd(folder)
    truth = {sid: parse(p) for sid, p in zip(t.sample_id, t.price)}
    got = {r.submission_id: r for r in submissions.submission_smape(spark, folder).collect()}
    for sid, g in latest.groupby("submission_id"):
        pairs = [(truth[i], p) for i, p in zip(g.sample_id, g.price)
                 if truth.get(i) is not None and not (p is None or math.isnan(p))]
        if not pairs:
            assert sid not in got
            continue
        y, p = np.array(pairs).T
        exp = 100 * np.mean(np.abs(p - y) / ((np.abs(y) + np.abs(p)) / 2 + 1e-5))
        assert got[sid].smape == pytest.approx(exp, rel=1e-9)
        assert got[sid].n_pairs == len(pairs) and got[sid].n_unscored == len(g) - len(pairs)


def test_number_rows_and_split_sizes(spark, folder):
    rows = profiling.number_rows(spark, folder).orderBy("row_number").collect()
    ids = sorted(pd.read_parquet(f"{folder}/test_products.parquet").sample_id)
    assert [r.sample_id for r in rows] == ids and [r.row_number for r in rows] == list(range(1, len(ids) + 1))
    roles = catalog.train_validation_split(spark, folder).toPandas()
    n = len(roles)
    assert (roles.role == "validation").sum() == math.ceil(0.15 * n) and roles.sample_id.is_unique


def test_price_by_length_bin(spark, folder):
    t = train_pd(folder)
    t = t[t.catalog_content.notna()].copy()
    t["n"] = t.catalog_content.str.len()
    t["p"] = [parse(p) for p in t.price]
    mn, mx = t.n.min(), t.n.max()
    edges = [mn + k * (mx - mn) / 5 for k in range(1, 5)]
    t["b"] = [2 if mn == mx else sum(x > e for e in edges) for x in t.n]
    got = {r.bin_index: r for r in profiling.price_by_length_bin(spark, folder).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for b in range(5):
        p = t[(t.b == b)].p.dropna()
        assert got[b].n == len(p)
        if len(p):
            assert got[b].mean_price == pytest.approx(p.mean()) and got[b].median_price == pytest.approx(p.median())


def test_tokens_and_vocabulary(spark, folder):
    stop = set(pd.read_parquet(f"{folder}/stop_words.parquet").query("list_name == 'model'").word)
    toks = {(r.split, r.sample_id): r.tokens for r in catalog.tokenize_catalog(spark, folder).collect()}
    t = train_pd(folder)
    for sid, text in zip(t.sample_id[:200], t.catalog_content[:200]):
        exp = [w for w in re.findall("[a-z0-9]+", (text or "").lower()) if len(w) > 1 and w not in stop]
        assert toks[("train", sid)] == exp
    enc = catalog.encode_token_ids(spark, folder).collect()
    assert all(len(r.encoded) == 150 for r in enc)
