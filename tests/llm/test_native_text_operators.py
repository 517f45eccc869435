"""Sharding, secret scans, host rules and licence scans against plain Python."""

import hashlib
import re
import tempfile
import zlib
from collections import Counter, defaultdict

from pricelens.llm.host_quality import document_quality, judged_documents
from pricelens.llm.license_scan import NOTICES, TEXTS, document_licenses, find_licenses
from pricelens.llm.secret_scan import RULES, Rule, documents_with_secrets, scan_versions
from pricelens.llm.sharding import interleaved_shards, sixteen_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def documents(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


def check_shards(docs, got, shards):
    assert Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), s) for i, t, s in docs) == \
        Counter((r.doc_id, r.size, r.text_crc32, r.source) for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    counts = [len(slots[k]) for k in range(shards)]
    assert sum(counts) == len(docs) and max(counts) - min(counts) <= 1
    held, total = Counter((r.shard, r.source) for r in got), Counter(r.source for r in got)
    assert all(abs(held[k, s] - n / shards) <= len(total) for k in range(shards) for s, n in total.items())


def test_shards(spark, sf001, odd):
    for folder in (sf001, odd):
        check_shards(documents(spark, folder), sixteen_shards(spark, folder).collect(), 16)
    docs = [(1, None, None), (1, None, None), (2, "", ""), (None, "x", "a"), (3, "é" * 9000, "a"), (4, "y", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS shard", "2 AS _n")
    for n in (1, 4, 9):
        check_shards(docs, interleaved_shards(df, n).collect(), n)
    assert interleaved_shards(df.limit(0), 3).collect() == []


ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


# Made up for the tests: no string here is a real credential.
FAKE = ["password=token:abcdefgh", "Secret = 'abc' API_KEY: \"abcdef\"", "AKIA" + "A" * 15 + " AKIA" + "B" * 16,
        "é𝄞 token=secret=passwd=123456", "0" * 23 + " " + "af09" * 6 + "g", "password=" + "a" * 100_000, None, "", "token = x"]


def test_secrets(spark, sf001, odd):
    for folder in (sf001, odd):
        want = []
        for i, t, _ in documents(spark, folder):
            s = spans(t)
            line = ",".join(f"{k}:{a}:{b}" for a, _, k, b in s)
            want.append((i, *(sum(x[2] == k for x in s) for k in ("assign", "access", "hex")), hashlib.sha256(line.encode()).hexdigest(), line))
        assert sorted(want, key=str) == sorted((tuple(r)[:6] for r in documents_with_secrets(spark, folder).collect()), key=str)
    docs = [*enumerate(FAKE), (0, FAKE[0]), (None, FAKE[1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS blob", "1 AS seen")
    got = scan_versions(df, tempfile.mkdtemp() + "/ledger").collect()
    assert sorted([(r.doc_id, [tuple(f) for f in r.found]) for r in got], key=str) == \
        sorted([(i, [(a, k + 1, n, b) for a, k, n, b in spans(t)]) for i, t in docs], key=str)


def test_only_unseen_pairs_are_scanned(spark):
    ledger = tempfile.mkdtemp() + "/ledger"
    df = lambda *t: spark.createDataFrame(list(enumerate(t)), "doc_id long, text string")
    scan_versions(df(FAKE[3], "plain"), ledger)
    assert spark.read.parquet(ledger).count() == 2
    got = scan_versions(df(FAKE[1], FAKE[3], FAKE[3]), ledger)
    assert [len(r.found) for r in got.orderBy("doc_id").collect()] == [len(spans(FAKE[1])), 1, 1]
    assert spark.read.parquet(ledger).count() == 3
    scan_versions(df(FAKE[0]), ledger)
    newer = (Rule("assign", 2, "abc[a-z]+", 0, 1), *RULES[1:])
    got = scan_versions(df(FAKE[0]), ledger, newer).first()
    assert [tuple(f) for f in got.found] == [(15, 1, "assign", 23)]
    assert spark.read.parquet(ledger).where("array_contains(seen, 'assign@2')").first().seen == ["assign@2"]


def measured(text):
    w = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    again = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again), failed)


def test_quality(spark, sf001, odd):
    for folder in (sf001, odd):
        got = document_quality(spark, folder).collect()
        assert sorted([(i, *measured(t)) for i, t, _ in documents(spark, folder)], key=str) == sorted((tuple(r)[:7] for r in got), key=str)
        assert all(r.kept == (not r.base_failed) for r in got)
    good = " ".join(f"word{i}" for i in range(80))
    docs = [(i, "short", "bad") for i in range(60)] + [(100 + i, good, "bad" if i < 3 else f"fine{i % 4}") for i in range(200)]
    docs += [(900, "short", "tiny"), (901, good, "tiny"), (902, good, None), (903, None, None), (904, "a b c " * 40_000, "fine1"), (904, "", "fine1")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS host", "2 AS _words")
    kept = {r.doc_id for r in judged_documents(df).where("kept").collect()}
    assert kept == {i for i, t, s in docs if t == good and s != "bad"}
    assert judged_documents(df.limit(0)).collect() == []


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def pairs(w):
    return set(zip(w, w[1:], strict=False)) if len(w) > 1 else set(w)


def licenses(text):
    """Every line, paragraph and run of as many words as a notice has, against every notice."""
    found, every = set(), words(text or "")
    notices = [(name, pairs(words(n)), len(words(n)), set().union(*(pairs(words(x)) for x in re.findall("«(.*?)»", n)))) for name, ns in NOTICES.items() for n in ns]
    passages = [words(p) for p in {*(text or "").split("\n"), *re.split(r"\n[ \t\r]*\n", text or "")}]
    for length in {n for _, _, n, _ in notices}:
        passages += [every[max(0, i):i + length] for i in range(1 - length, len(every))]
    for p in {tuple(p) for p in passages if p}:
        held = pairs(p)
        score = [(2 * len(held & w) / (len(held) + len(w)), name) for name, w, _, needed in notices if needed <= held]
        found |= {n for s, n in score if s >= 0.8 and s == max(score)[0]}
    return sorted(found)


def test_licenses(spark, sf001, odd):
    for folder in (sf001, odd):
        got = [(r.doc_id, r.licenses) for r in document_licenses(spark, folder).collect()]
        assert sorted(got, key=str) == sorted([(i, licenses(t)) for i, t, _ in documents(spark, folder)], key=str)
        assert any(x for _, x in got)
    texts = [None, "", " \n\n ", "text\nRELEASED under the `MIT` license!\nLicensed under CC BY-NC 4.0.", "word", "x y " * 30_000 + "\n" + NOTICES["MIT"][0],
             "This work is licensed under\nthe GNU General Public License,\nversion 3.\n \nEnd."]
    df = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, texts[3])], "doc_id long, text string").selectExpr("*", "1 AS licenses")
    assert rows(find_licenses(df).select("doc_id", "licenses")) == sorted(
        [(i, licenses(t)) for i, t in [*enumerate(texts), (3, texts[3]), (None, texts[3])]], key=str)
    assert licenses(texts[6]) == ["GPL-3.0"]
    assert find_licenses(df, {}).first().licenses == [] and find_licenses(df.limit(0)).collect() == []


def test_related_licenses_are_told_apart(spark):
    kinds = {"AGPL-3.0": ("Affero ", "3"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "": ("", "1")}
    forms = ["licensed under the GNU {}General Public License, version {}", "This work is licensed under the GNU {}General Public License v{}",
             "// This file is free software; you can redistribute it and/or modify\n// it under the terms of the GNU {}General Public License as\n"
             "// published by the Free Software Foundation; either version {} of\n// the License, or (at your option) any later version."]
    docs = [(name, form.format(*kind)) for name, kind in kinds.items() for form in forms]
    docs += [("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"), ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0")]
    got = find_licenses(spark.createDataFrame(docs, "name string, text string"), id_col="name").select("name", "licenses")
    assert rows(got) == sorted([(n, [n] if n else []) for n, _ in docs], key=str)
    assert all(licenses(t) == ([n] if n else []) for n, t in docs)


def test_licenses_within_lines_and_over_paragraphs(spark):
    prose = "the old house was there for all of us to see that day " * 20
    texts = {"MIT": "This project is released under the MIT License.", "GPL-3.0": f"{prose}this work is licensed under the GNU\nGeneral Public License, version 3, {prose}"}
    docs = [*texts.items(), *((n, f"Copyright (c) 2020 A. Person\n\n{t}\n{prose}") for n, t in TEXTS.items()), (None, prose)]
    got = find_licenses(spark.createDataFrame(docs, "name string, text string"), id_col="name").select("name", "licenses")
    assert rows(got) == sorted([(n, [n] if n else []) for n, _ in docs], key=str)
