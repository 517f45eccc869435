"""Status merges in any order, conflicts in missing positions, and a price
model that follows its tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.operators.assets import fetch_stats
from pricelens.operators.embeddings import check_unique, unique_vectors
from pricelens.operators.profile import describe_numeric
from pricelens.operators.upsert import read_current
from pricelens.plans.assets import merge_fetch_log
from pricelens.sources.tables import read_table


def test_logs_merge_in_any_order(spark, sf001):
    log = read_table(spark, sf001, "fetch_log").dropDuplicates(["attempt_id"])
    early, late = log.where("attempt_id % 3 < 2"), log.where("attempt_id % 3 > 0")
    tables = []
    for parts in ([log], [early, late], [late, early]):
        table = tempfile.mkdtemp() + "/status"
        for part in parts:
            merge_fetch_log(spark, table, part)
        tables.append(sorted((tuple(r) for r in read_current(spark, table).collect()), key=str))
    assert tables[0] == tables[1] == tables[2] and len(tables[0]) > 100


def test_missing_positions_differ(spark):
    rows = spark.createDataFrame([(1, [None, 1.0]), (1, [1.0, None]), (2, [None, 1.0]), (2, [None, 1.0])], "sample_id long, embedding array<float>")
    with pytest.raises(ValueError, match="sample_id 1 "):
        check_unique(unique_vectors(rows))
    check_unique(unique_vectors(rows.where("sample_id = 2")))


def test_measure_without_values_is_reported(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    got = {r.measure: (r["count"], r["mean"]) for r in describe_numeric(df, {"a": F.col("a"), "b": F.col("b")}).collect()}
    assert got == {"a": (2, 2.0), "b": (0, None)}


def test_blank_links_are_not_attempts(spark):
    df = spark.createDataFrame([("r", "  ", "ok"), ("r", "http://h/x", "ok")], "run_id string, url string, status string")
    assert fetch_stats(df, ["run_id"]).first().total == 1
