"""Near-duplicate groups against comparing every pair of documents."""

import random

import numpy as np

from pricelens.llm.graph import components
from pricelens.llm.near_duplicates import document_duplicates, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    """Every row is judged by its own text, also where rows share an id."""
    sets = [shingle_set(t) for _, t in docs]
    label, where = [*range(len(docs))], {}
    for k, (i, _) in enumerate(docs):
        for s in sets[k] if i is not None else ():
            where.setdefault(s, []).append(k)
    pairs = {(a, b) for v in where.values() for a in v for b in v if a < b}
    near = [(a, b) for a, b in pairs if 100 * (n := len(sets[a] & sets[b])) >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    while changed := [(a, b) for a, b in near if label[a] != label[b]]:
        for a, b in changed:
            label[a] = label[b] = min(label[a], label[b])
    least = {}
    for k, (i, _) in enumerate(docs):
        if i is not None:
            least[label[k]] = min(i, least.get(label[k], i))
    return sorted(((i, len(sets[k]), least.get(label[k]) if i is not None else None, i is None or least[label[k]] == i)
                   for k, (i, _) in enumerate(docs)), key=str)


def rows(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect()), key=str)


def variants(seed=3):
    """Made-up texts: copies of one text with more and more words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    docs = []
    for i in range(120):
        w = list(base)
        for _ in range(i % 12):
            w[rng.randrange(len(w))] = f"new{rng.randrange(10_000)}"
        docs.append((1000 - i, " ".join(w)))
    return docs


def test_odd_texts(spark):
    docs = [*variants(), (1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "one two three"),
            (7, "a b c d e f"), (8, "a b c d e f"), (8, "a b c d e f"), (None, "a b c d e f"), (9, "É a b c d"),
            (10, "é a b c d"), (11, "a b " * 60_000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "5 AS _id", "'x' AS kept", "1 AS component_id")
    assert rows(near_duplicates(df)) == expected(docs)


def test_texts_that_share_an_id_keep_their_own_links(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = [(5, one), (7, one + " more"), (7, two), (9, two + " more"), (7, two), (7, "")]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(got) == expected(docs)
    assert got.where("group IS NOT NULL").select("group").distinct().count() == 2


def test_blocks_find_the_same_groups(spark, monkeypatch):
    from pricelens.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_DOCS", 7)
    docs = variants(5)
    assert rows(near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))) == expected(docs)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert rows(document_duplicates(spark, folder)) == expected(docs)


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(1)
    names = rng.permutation(300).tolist()
    links = [(names[i], names[i + 1]) for i in range(99)] + [(names[100], names[i]) for i in range(101, 200)]
    links += [(5, 5), (None, 3), (names[0], names[1])]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: min(part) for part in (names[:100], names[100:200]) for x in part}
