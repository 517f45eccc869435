"""Profiling, token and sampling jobs against plain pandas/NumPy versions."""

import math
import re

import numpy as np
import pandas as pd
import pytest

import bruteforce as B
from pricelens.plans import catalog, profiling, submissions


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def measures(folder):
    t = B.train(folder).copy()
    t["price_v"] = [B.parse(p) for p in t.price]
    t["n_chars"] = t.catalog_content.map(lambda x: None if x is None else len(x))
    t["n_words"] = t.catalog_content.map(lambda x: None if x is None else len(x.split()))
    return t


def test_describe_numeric_and_quantiles(spark, folder):
    t = measures(folder)
    got = {r.measure: r for r in profiling.describe_numeric(spark, folder).collect()}
    for m, col in [("price", "price_v"), ("n_chars", "n_chars"), ("n_words", "n_words")]:
        v = t[col].dropna().astype(float).to_numpy()
        r = got[m]
        assert r["count"] == len(v) and r.mean == pytest.approx(v.mean())
        assert r.std == pytest.approx(v.std(ddof=1)) and (r["min"], r["max"]) == (v.min(), v.max())
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert r[name] == pytest.approx(np.quantile(v, q))
    prof = {r.stat: r.value for r in profiling.price_quantile_profile(spark, folder).collect()}
    v = t.price_v.dropna().to_numpy()
    assert prof["iqr"] == pytest.approx(np.quantile(v, 0.75) - np.quantile(v, 0.25))
    for k in range(1, 10):
        assert prof[f"p{k * 10}"] == pytest.approx(np.quantile(v, k / 10))
    approx = {round(r.q, 1): r.value for r in profiling.approx_price_quantiles(spark, folder).collect()}
    s = np.sort(v)
    for q, val in approx.items():
        lo, hi = np.searchsorted(s, val, "left") + 1, np.searchsorted(s, val, "right")
        assert val in s and lo - 0.01 * len(s) <= q * len(s) <= hi + 0.01 * len(s)


def test_categorical_missing_overview(spark, folder):
    t = B.train(folder)
    got = {r.column_name: r for r in profiling.describe_categorical(spark, folder).collect()}
    for c in ["catalog_content", "image_link", "price"]:
        v = t[c].dropna()
        counts = v.value_counts()
        top = min(counts[counts == counts.max()].index, key=lambda s: s.encode()) if len(v) else None
        r = got[c]
        assert (r["count"], r.n_distinct, r.top, r.freq) == (len(v), v.nunique(), top, counts.max() if len(v) else None)
    miss = {r.column_name: (r.rank, r.n_missing) for r in profiling.missing_report(spark, folder).collect()}
    nm = [(c, int(t[c].isna().sum()), i) for i, c in enumerate(t.columns)]
    ranked = sorted(nm, key=lambda x: (-x[1], x[2]))
    assert miss == {c: (i + 1, n) for i, (c, n, _) in enumerate(ranked)}
    ov = {r.column_name: (r.position, r.non_null, r.n_rows) for r in profiling.table_overview(spark, folder).collect()}
    assert ov == {c: (i + 1, int(t[c].notna().sum()), len(t)) for i, c in enumerate(t.columns)}


def test_histograms_and_density(spark, folder):
    t = measures(folder)
    got = profiling.price_histogram(spark, folder).toPandas()
    for m, col in [("price", "price_v"), ("n_chars", "n_chars"), ("n_words", "n_words")]:
        v = t[col].dropna().astype(float).to_numpy()
        lo, hi = v.min(), v.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, _ = np.histogram(v, bins=50, range=(lo, hi))
        g = got[got.measure == m].sort_values("bin")
        assert g.n.tolist() == counts.tolist()
    d = profiling.length_price_density(spark, folder).toPandas()
    rows = t[t.catalog_content.notna() & t.price_v.notna()]
    for pair in ["n_chars", "n_words"]:
        x, y = rows[pair].astype(float).to_numpy(), rows.price_v.to_numpy()
        h, _, _ = np.histogram2d(x, y, bins=50, range=[[x.min(), x.max() if x.max() > x.min() else x.min() + 1],
                                                        [y.min(), y.max()]])
        g = d[d.pair == pair]
        assert g.n.sum() == len(rows) and int((h > 0).sum()) == len(g)


def test_box_stats_correlations_text(spark, folder):
    t = measures(folder)
    rows = t[t.catalog_content.notna()].copy()
    mn, mx = rows.n_chars.min(), rows.n_chars.max()
    edges = [mn + k * (mx - mn) / 5 for k in range(1, 5)]
    labels = ["Very Short", "Short", "Medium", "Long", "Very Long"]
    rows["g"] = [labels[2 if mn == mx else sum(x > e for e in edges)] for x in rows.n_chars]
    box = {r.group: r for r in profiling.price_box_stats_by_length(spark, folder).collect()}
    for name, g in [("All", rows)] + list(rows.groupby("g")):
        v = g.price_v.dropna().to_numpy()
        if not len(v):
            assert name not in box
            continue
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo_w, hi_w = v[v >= q1 - 1.5 * (q3 - q1)].min(), v[v <= q3 + 1.5 * (q3 - q1)].max()
        r = box[name]
        assert (r.n, r.whisker_low, r.whisker_high, r.n_outliers) == (len(v), lo_w, hi_w,
                                                                       int(((v < lo_w) | (v > hi_w)).sum()))
        assert r.median == pytest.approx(med) and r.q1 == pytest.approx(q1) and r.q3 == pytest.approx(q3)
    corr = {(r.x, r.y): (r.n, r.r) for r in profiling.price_text_correlations(spark, folder).collect()}
    cols = {"price": "price_v", "n_chars": "n_chars", "n_words": "n_words"}
    for a, ca in cols.items():
        for b, cb in cols.items():
            both = t[list(dict.fromkeys([ca, cb]))].dropna().astype(float)
            x, y = both[ca].to_numpy(), both[cb].to_numpy()
            n, r = corr[(a, b)]
            assert n == len(both)
            if len(both) >= 2 and x.std() > 0 and y.std() > 0:
                assert r == pytest.approx(np.corrcoef(x, y)[0, 1])
    ts = profiling.text_length_stats(spark, folder).first()
    assert ts.n_texts == len(rows) and ts.mean_chars == pytest.approx(rows.n_chars.mean())
    assert ts.mean_words == pytest.approx(rows.n_words.mean()) and ts.max_chars == rows.n_chars.max()


def test_bands_and_missingness(spark, folder):
    t = measures(folder)
    v = t.price_v.dropna()
    edges = [0, 10, 50, 100, 500, math.inf]
    exp = [int(((v > edges[i]) & (v <= edges[i + 1])).sum()) for i in range(5)]
    assert [r.n for r in profiling.price_band_counts(spark, folder).collect()] == exp
    mm = profiling.missingness_map(spark, folder).toPandas()
    s = B.train(folder).sort_values("sample_id").reset_index(drop=True)
    n = len(s)
    s["block"] = [(r * 100) // n for r in range(n)]
    for (blk, col), g in mm.groupby(["block", "column_name"]):
        part = s[s.block == blk]
        assert g.n_rows.iloc[0] == len(part)
        assert g.missing_rate.iloc[0] == pytest.approx(part[col].isna().mean())


def stop(folder, name):
    w = B.read(folder, "stop_words")
    return set(w[w.list_name == name].word)


def test_tokenizers(spark, folder):
    p = B.products(folder)
    short, eng, model = stop(folder, "short"), stop(folder, "english"), stop(folder, "model")
    ks = {(r.split, r.sample_id): r.tokens for r in catalog.tokenize_keep_short(spark, folder).collect()}
    fu = {(r.split, r.sample_id): r.tokens for r in catalog.tokenize_fused(spark, folder).collect()}
    cl = {(r.split, r.sample_id): r.clean_text for r in catalog.clean_catalog_text(spark, folder).collect()}
    for split, sid, text in zip(p.split, p.sample_id, p.catalog_content):
        low = (text or "").lower()
        assert ks[(split, sid)] == [w for w in re.findall("[a-z0-9]+", low) if w not in short]
        kept = "".join(c for c in low if ("a" <= c <= "z") or ("0" <= c <= "9") or c.isspace())
        assert fu[(split, sid)] == [w for w in kept.split() if w not in eng]
        assert cl[(split, sid)] == " ".join(w for w in re.findall("[a-z0-9]+", low) if len(w) > 1 and w not in model)
    alpha = {r.sample_id: r.words for r in profiling.tokenize_alpha(spark, folder).collect()}
    prof = stop(folder, "profile")
    t = B.train(folder)
    counts, first = {}, {}
    for sid, text in sorted(zip(t.sample_id, t.catalog_content)):
        words = [w for w in re.findall("[a-z]+", (text or "").lower()) if len(w) >= 3 and w not in prof]
        assert alpha[sid] == words
        for i, w in enumerate(words):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (sid, i))
    top = sorted(counts, key=lambda w: (-counts[w], first[w]))[:20]
    assert [r.word for r in profiling.top_words(spark, folder).orderBy("rank").collect()] == top


def test_vocabulary_and_encoding(spark, folder):
    rows = B.model_rows(folder)
    model = stop(folder, "model")
    counts, first = {}, {}
    for sid, text in sorted(zip(rows.sample_id, rows.catalog_content)):
        toks = [w for w in re.findall("[a-z0-9]+", text.lower()) if len(w) > 1 and w not in model]
        for i, w in enumerate(toks):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (sid, i))
    got = {r.token: (r.n, r.first_sample_id, r.first_position) for r in catalog.token_counts(spark, folder).collect()}
    assert got == {w: (counts[w], *first[w]) for w in counts}
    order = sorted(counts, key=lambda w: (-counts[w], first[w]))[:12000]
    vocab = {r.token: r.id for r in catalog.build_vocabulary(spark, folder).collect()}
    assert vocab == {"<PAD>": 0, "<UNK>": 1, **{w: i + 2 for i, w in enumerate(order)}}
    enc = {(r.split, r.sample_id): r.encoded for r in catalog.encode_token_ids(spark, folder).collect()}
    p = B.products(folder)
    for split, sid, text in list(zip(p.split, p.sample_id, p.catalog_content))[:300]:
        toks = [w for w in re.findall("[a-z0-9]+", (text or "").lower()) if len(w) > 1 and w not in model]
        ids = [vocab.get(w, 1) for w in toks][:150]
        assert enc[(split, sid)] == ids + [0] * (150 - len(ids))


def test_sampling_laws(spark, folder):
    s = catalog.sample_products(spark, folder).toPandas()
    p = B.products(folder)
    for split, n in [("train", 100), ("test", 50)]:
        assert (s.split == split).sum() == min(n, (p.split == split).sum())
    assert not s.duplicated(["split", "sample_id"]).any()
    b = catalog.assign_training_batches(spark, folder).toPandas()
    roles = catalog.train_validation_split(spark, folder).toPandas()
    t = (roles.role == "train").sum()
    tr = b[b.role == "train"]
    assert len(tr) == (t // 128) * 128 and tr.groupby("batch").size().eq(128).all()
    va = b[b.role == "validation"].sort_values("sample_id")
    assert len(va) == (roles.role == "validation").sum()
    assert (va.batch * 128 + va.position).tolist() == list(range(len(va)))
    e1 = catalog.assign_training_batches(spark, folder, epoch=1).toPandas()
    assert not tr.set_index("sample_id").batch.equals(e1[e1.role == "train"].set_index("sample_id").batch)
    base = submissions.random_price_baseline(spark, folder).toPandas()
    assert base.price.between(5, 500).all() and base.sample_id.is_unique
    assert len(base) == B.read(folder, "test_products").sample_id.nunique()
