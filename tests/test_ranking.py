"""Distributed exact quantiles and row numbers against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators.ranking import exact_quantiles, global_row_number


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 300) / 4.0, [7.0] * 200, [1e6, -5.0]])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "v double, g int").repartition(5)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r.q: r.value for r in exact_quantiles(df, "v", probs, n_buckets=buckets).collect()}
    for p in probs:
        assert got[p] == pytest.approx(np.quantile(vals, p), rel=1e-12)
    grouped = exact_quantiles(df, "v", [0.5], by=["g"], n_buckets=buckets).collect()
    for r in grouped:
        assert r.value == pytest.approx(np.quantile(vals[np.arange(len(vals)) % 3 == r.g], 0.5))


def test_quantiles_ignore_nulls_and_small_inputs(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    got = {r.q: r.value for r in exact_quantiles(df, "v", [0.01, 0.5, 0.99]).collect()}
    assert got[0.01] == pytest.approx(1.03) and got[0.5] == 2.5 and got[0.99] == pytest.approx(9.79)
    assert exact_quantiles(df.where("v > 100"), "v", [0.5]).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_row_numbers_dense_and_partition_free(spark, parts):
    ids = list(range(0, 3000, 3))
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "sample_id bigint").repartition(parts)
    rows = global_row_number(df, "sample_id").orderBy("row_number").collect()
    assert [r.row_number for r in rows] == list(range(1, len(ids) + 1))
    assert [r.sample_id for r in rows] == ids
