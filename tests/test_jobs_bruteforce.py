"""More jobs against the plain versions in bruteforce.py, on the regular
and the odd tables."""

import math

import numpy as np
import pandas as pd
import pytest

import bruteforce as B
from pricelens.plans import assets, catalog, profiling, submissions, vectors


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_extract_attributes(spark, folder):
    got = {(r.split, r.sample_id): (r.weight, r.pack_size, r.unit)
           for r in catalog.extract_attributes(spark, folder).collect()}
    p = B.products(folder)
    assert len(got) == len(p)
    for split, sid, text in zip(p.split, p.sample_id, p.catalog_content):
        pk = B.pack(text)
        exp = (B.weight(text), float(pk) if pk else 1.0, B.unit(text) or "Unknown")
        assert got[(split, sid)] == exp, (sid, text and text[:200])


def test_attribute_flags_and_top_units(spark, folder):
    got = {r.sample_id: tuple(r)[1:] for r in profiling.attribute_flags(spark, folder).collect()}
    t = B.train(folder)
    units = {}
    for sid, text in zip(t.sample_id, t.catalog_content):
        low = (text if text is not None else "nan").lower()
        w = B.weight(low, "value:")
        pk = B.pack(low, "pack of ")
        u = B.unit(low, "unit:")
        exp = (int(w is not None), w if w is not None else 0.0, int(pk is not None), int(pk) if pk else 1,
               int(u is not None), u or "unknown")
        assert got[sid] == exp
        units[exp[5]] = units.get(exp[5], 0) + 1
    ranked = sorted(units.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    top = [(r.unit_type, r.n) for r in profiling.top_units(spark, folder).orderBy("rank").collect()]
    assert top == ranked


def test_link_jobs(spark, folder):
    p = B.products(folder)
    http = p[p.image_link.notna() & p.image_link.fillna("").str.startswith(("http://", "https://"))]
    got = {(r.split, r.sample_id): r.image_link for r in catalog.http_links(spark, folder).collect()}
    assert got == dict(zip(zip(http.split, http.sample_id), http.image_link))
    valid = {}
    for split, sid, link in zip(p.split, p.sample_id, p.image_link):
        if link is None:
            continue
        u = link.strip(B.WS)
        low = u.lower()
        if u.startswith(("http://", "https://")) and (
                low.endswith((".jpg", ".jpeg", ".png", ".gif", ".bmp", ".webp"))
                or any(w in low for w in ("image", "img", "photo", "pic"))):
            valid[(split, sid)] = u
    assert {(r.split, r.sample_id): r.url for r in catalog.valid_image_urls(spark, folder).collect()} == valid
    per = http.groupby(["split", "image_link"]).sample_id.nunique().to_dict()
    got = {(r.split, r.image_link): r.n_products for r in catalog.distinct_links_by_split(spark, folder).collect()}
    assert got == per
    names = {}
    for (split, link) in per:
        names.setdefault((split, B.filename(link)), []).append(link)
    exp = {k: (len(v), min(v)) for k, v in names.items() if len(v) > 1}
    got = {(r.split, r.filename): (r.n_links, r.chosen_url) for r in catalog.filename_collisions(spark, folder).collect()}
    assert got == exp
    cov = {r.split: r for r in catalog.link_coverage(spark, folder).collect()}
    for split, g in p.groupby("split"):
        assert cov[split].n_rows == len(g)
        assert cov[split].n_distinct_links == g.image_link.dropna().nunique()
        assert cov[split].n_missing_links == g.image_link.isna().sum()


def _store(folder):
    f = B.read(folder, "image_files")
    f = f[f.path.str.match(r"^file:/data/images/[^/]+/[^/]+$")].copy()
    f["split"] = f.path.str.split("/").str[-2]
    f["name"] = f.path.str.split("/").str[-1]
    return f


def test_image_lookup_jobs(spark, folder):
    f = _store(folder)
    paths = set(f.path)
    p = B.products(folder)
    exts = [".jpg", ".jpeg", ".png", ".bmp", ".tiff", ".webp"]
    exp, missing = {}, set()
    for split, sid in zip(p.split, p.sample_id):
        hit = next((f"file:/data/images/{split}/{sid}{e}" for e in exts
                    if f"file:/data/images/{split}/{sid}{e}" in paths), None)
        if hit:
            exp[(split, sid)] = hit
        else:
            missing.add((split, sid))
    assert {(r.split, r.sample_id): r.path for r in assets.resolve_image_files(spark, folder).collect()} == exp
    assert {(r.split, r.sample_id) for r in assets.products_missing_images(spark, folder).collect()} == missing
    man = {}
    for split, sid, link in zip(p.split, p.sample_id, p.image_link):
        if link is None:
            continue
        segs = [s for s in link.split("/") if s]
        if not segs:
            continue
        path = f"file:/data/images/{split}/{segs[-1]}"
        if path in paths:
            man[(split, sid)] = (link, path, segs[-1])
    got = {(r.split, r.sample_id): (r.image_link, r.local_path, r.filename)
           for r in assets.image_manifest(spark, folder).collect()}
    assert got == man


def test_store_listing_and_stats(spark, folder):
    f = _store(folder)
    exts = (".jpg", ".jpeg", ".png", ".bmp", ".tiff", ".webp")
    listed = f[f.name.str.lower().str.endswith(exts)]
    got = {r.path: (r.split, r.image_id, r.extension, r.length) for r in assets.list_image_files(spark, folder).collect()}
    exp = {p: (s, n.rsplit(".", 1)[0], "." + n.rsplit(".", 1)[1].lower(), ln)
           for p, s, n, ln in zip(listed.path, listed.split, listed.name, listed.length)}
    assert got == exp
    import os.path as op
    stats = {r.split: r for r in assets.image_folder_stats(spark, folder).collect()}
    for split, g in f.groupby("split"):
        e = g.name.map(lambda n: op.splitext(n)[1].lower())
        keep = g[e.isin([".jpg", ".jpeg", ".png", ".gif", ".bmp", ".webp"])]
        ke = e[keep.index]
        r = stats[split]
        assert r["count"] == len(keep)
        assert r.total_size_mb == pytest.approx(keep.length.sum() / 1048576)
        assert r.avg_size_kb == pytest.approx(keep.length.sum() / len(keep) / 1024 if len(keep) else 0.0)
        assert dict(r.extensions) == ke.value_counts().to_dict()


def test_fetch_log_jobs(spark, folder):
    log = B.read(folder, "fetch_log").drop_duplicates(subset=["attempt_id"])
    ok = log.status.isin(["ok", "exists"])
    nb = log[log.url.notna() & (log.url.str.strip() != "")]
    got = {r.run_id: r for r in assets.fetch_stats_by_run(spark, folder).collect()}
    for run, g in nb.groupby("run_id"):
        s = g.status.isin(["ok", "exists"]).sum()
        assert (got[run].total, got[run].successful, got[run].failed) == (len(g), s, len(g) - s)
        assert got[run].success_rate == pytest.approx(s / len(g))

    def host(u):
        u = u.strip(B.WS).lower()
        if "://" not in u:
            return None
        rest = u.split("://", 1)[1]
        for sep in "/?":
            rest = rest.split(sep, 1)[0]
        return rest

    log = log.assign(host=log.url.map(host), ok=ok)
    exp = {}
    for (run, h), g in log.groupby(["run_id", log.host.fillna("\0")]):
        exp[(run, None if h == "\0" else h)] = (len(g), (~g.ok).sum(), (g.status == "timeout").sum(),
                                               (g.status == "http_404").sum())
    got = {(r.run_id, r.host): (r.attempts, r.failed, r.timeouts, r.not_found)
           for r in assets.fetch_failures_by_host(spark, folder).collect()}
    assert got == exp


def test_product_fetch_status(spark, folder):
    log = B.read(folder, "fetch_log").drop_duplicates(subset=["attempt_id"])
    log = log.sort_values(["attempted_at", "attempt_id"])
    last = log.groupby(["split", "url"]).tail(1).set_index(["split", "url"])
    counts = log.groupby(["split", "url"]).size()
    p = B.products(folder)
    p = p[p.image_link.notna() & (p.image_link != "")]
    got = {(r.split, r.sample_id): (r.status, r.n_attempts) for r in assets.product_fetch_status(spark, folder).collect()}
    assert len(got) == len(p)
    for split, sid, link in zip(p.split, p.sample_id, p.image_link):
        key = (split, link)
        exp = (last.loc[key].status, counts[key]) if key in counts.index else ("never_tried", 0)
        assert got[(split, sid)] == exp


def test_submission_jobs(spark, folder):
    sub = B.read(folder, "submissions")
    t = B.train(folder)
    truth = {sid: B.parse(p) for sid, p in zip(t.sample_id, t.price)}
    latest = sub.sort_values(["submitted_at", "price"], na_position="last").groupby(
        ["submission_id", "sample_id"]).tail(1)
    L = lambda v: math.log1p(max(v, 1.0))
    errs = {r.submission_id: r for r in submissions.submission_log_errors(spark, folder).collect()}
    cal = {r.submission_id: r for r in submissions.fit_price_calibration(spark, folder).collect()}
    for sid, g in latest.groupby("submission_id"):
        pairs = [(truth[i], p) for i, p in zip(g.sample_id, g.price)
                 if truth.get(i) is not None and not (p is None or math.isnan(p))]
        if not pairs:
            assert sid not in errs
            continue
        d = np.array([L(p) - L(y) for y, p in pairs])
        assert errs[sid].mae == pytest.approx(np.abs(d).mean()) and errs[sid].mse == pytest.approx((d * d).mean())
        x = np.array([min(max(L(p), -20), 20) for _, p in pairs])
        y = np.array([L(y) for y, _ in pairs])
        if np.all(x == x[0]):
            a, b = 0.0, y.mean()
        else:
            a, b = np.polyfit(x, y, 1)
        assert cal[sid].a == pytest.approx(a, abs=1e-9) and cal[sid].b == pytest.approx(b, abs=1e-9)
    test_ids = set(B.read(folder, "test_products").sample_id)
    val = {r.submission_id: r for r in submissions.validate_submission(spark, folder).collect()}
    for sid, g in sub.groupby("submission_id"):
        ids = set(g.sample_id)
        bad = (~np.isfinite(g.price.astype(float)) | (g.price <= 0)).sum()
        dup = (g.sample_id.value_counts() >= 2).sum()
        r = val[sid]
        assert (r.n_test_ids, r.n_missing, r.n_unknown, r.n_duplicated, r.n_bad_price) == (
            len(test_ids), len(test_ids - ids), len(ids - test_ids), dup, bad)
    dups = {(r.submission_id, r.sample_id): (r.n_rows, r.n_prices) for r in
            submissions.submission_duplicates(spark, folder).collect()}
    exp = {}
    for key, g in sub.groupby(["submission_id", "sample_id"]):
        if len(g) >= 2:
            exp[key] = (len(g), len({"nan" if pd.isna(v) else v for v in g.price}))
    assert dups == exp


def test_vectors(spark, folder):
    wide = B.read(folder, "image_embeddings")
    cols = [f"embedding_{i}" for i in range(512)]
    got = {r.sample_id: r.embedding for r in vectors.load_wide_embeddings(spark, folder).collect()}
    first = wide.drop_duplicates(subset=["sample_id"]).set_index("sample_id")
    assert set(got) == set(first.index)
    for sid in list(first.index)[:50]:
        v = first.loc[sid, cols].to_numpy(dtype=float)
        g = np.array([np.nan if x is None else x for x in got[sid]], dtype=float)
        fin = np.isfinite(v)
        assert np.array_equal(np.isnan(g), ~fin) and np.allclose(g[fin], v[fin].astype(np.float32))
    q = {r.sample_id: r for r in vectors.embedding_quality(spark, folder).collect()}
    ids = set(B.products(folder).sample_id)
    counts = wide.sample_id.value_counts()
    for sid in first.index:
        v = first.loc[sid, cols].to_numpy(dtype=float)
        r = q[sid]
        assert (r.n_rows, r.n_nonfinite, r.all_zero, r.in_catalog) == (
            counts[sid], int((~np.isfinite(v)).sum()), bool(np.all(v == 0)), sid in ids)
