"""Winnowed passage search against a plain word-by-word search."""

import hashlib
import re

from pricelens.llm.decontamination import benchmark_passages, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (who := windows.get(tuple(w[k:k + n]))):
                    hit.update(range(k, k + n))
                    found |= who
        out.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    bool(hit)))
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r)[:6] for r in df.collect()), key=str)


def test_odd_texts(spark):
    ten = "one two three four five six seven eight nine ten"
    docs = [(1, ten), (2, "zero " + ten.upper() + " eleven"), (3, "one, two. three four five six seven eight nine"),
            (4, None), (5, ""), (6, "short item"), (6, "a short item, a Short; ITEM"), (None, ten + " " + ten),
            (7, "élan Élan " * 6), (8, "--- !!!"), (9, ("x " * 50_000) + ten)]
    items = [(10, ten + " eleven twelve"), (2, ten), (3, "Short item"), (4, None), (5, ""), (6, "élan Élan " * 5), (7, "x " * 12)]
    a = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS _text", "2 AS n_hit")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert rows(find_contamination(a, b)) == expected(docs, items)
    assert rows(find_contamination(a, b, block_bytes=40)) == expected(docs, items)


def test_empty_tables(spark):
    a = spark.createDataFrame([], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    full = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_contamination(a, b).collect() == []
    assert rows(find_contamination(full, b)) == expected([(1, "some words")], [])


def test_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        assert rows(benchmark_passages(spark, folder)) == expected(docs, items)
