"""The corpus pipeline on made-up documents and on whole tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, component_id int, blob string, found string"
PROSE = "the {0} thing is in the motion of {0} and the old house was {0} there for all of us to see that day {0} again"
ITEM = "quick brown foxes never jump over very lazy dogs at noon today"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", 1, "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_decides(spark, folder):
    # The credential is made up for the test.
    rows = [(1, PROSE.format("red")), (2, PROSE.format("red")), (2, PROSE.format("red")), (3, None), (4, ""), (5, "12 34"),
            (6, PROSE.format("blue") + " " + ITEM.upper()), (7, PROSE.format("green") + " password = abcdef0123456789abcdef0123456789 end"),
            (8, PROSE.format("grey")), (8, PROSE.format("grey")), (None, PROSE.format("pink") * 400)]
    docs, left = table(spark, rows), []
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), SCHEMA)
        left.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert left == [[1, 2, 2, 6, 7, 8, 8, None], [1, 6, 7, 8, None], [1, 7, 8, None], [1, 7, 8, None]]
    assert {r.doc_id: r.text for r in docs.collect()}[7] == PROSE.format("green") + " [removed] end"
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert pipeline.encode_documents(spark, docs, folder).where("restored AND n_tokens > 10").count() == 4


def test_documents_without_language_labels_stay(spark, folder):
    docs = table(spark, [(1, PROSE.format("red")), (2, "12 34"), (3, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_clear_languages(spark, docs, folder).count() == 3


def test_copies_that_share_four_fifths_go(spark, folder):
    words = [f"w{i}" for i in range(104)]
    # 100 and 101 word sequences, 90 of them in both: 0.81 of the union.
    docs = table(spark, [(1, " ".join(words)), (2, " ".join(words[:94] + [f"v{i}" for i in range(11)]))])
    assert [r.doc_id for r in pipeline.keep_one_of_each_group(spark, docs, folder).collect()] == [1]


def test_different_texts_under_one_id_stay(spark, folder):
    red, blue = (" ".join(f"{c}{i}" for i in range(60)) for c in ("red", "blue"))
    docs = table(spark, [(2, red), (2, blue), (2, blue), (2, blue + " more"), (3, red), (4, None), (4, "other words")])
    got = pipeline.keep_one_of_each_group(spark, docs, folder)
    assert got.columns == docs.columns
    left = sorted((r.doc_id, (r.text or "-")[:4]) for r in got.collect())
    assert left == [(2, "blue"), (2, "red0"), (4, "-"), (4, "othe")]


def test_empty_table(spark, folder):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_tables(spark, sf001, odd):
    for tables in (sf001, odd):
        got = pipeline.run(spark, tables)
        assert 500 < got.count() < 1000 and got.where("NOT restored").count() == 0
