"""The price model and its features on a small catalog whose prices are known."""

import math
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import features as FE
from pricelens.operators import vocab as V
from pricelens.operators.vector_stats import filled_quantiles

UNITS = ["Ounce", "Count", "Gram"]


@pytest.fixture(scope="module")
def catalog(spark):
    """Made-up products: the price follows from weight and the word 'golden';
    'saffron', in eight texts only, makes a product three times dearer, of
    which the penalty on weights leaves a part."""
    folder, rng = tempfile.mkdtemp(prefix="prices-"), np.random.default_rng(5)
    rows, vectors = [], []
    for i in range(240):
        weight, golden, saffron = int(rng.integers(1, 30)), i % 3 == 0, i % 30 == 7
        price = weight * (2 if golden else 1) * (3 if saffron else 1) * float(rng.uniform(0.95, 1.05)) + 2
        words = f"tea {'golden' if golden else 'plain'} {'saffron' if saffron else 'leaf'}"
        rows.append((i, f"{words}\nValue: {weight}.0\nUnit: {UNITS[i % 3]}", None, "N/A" if i == 5 else f"{price:.2f}"))
        if i % 4 == 0:
            vectors.append((i, float(rng.random()), float(rng.random())))
    train = spark.createDataFrame(rows, "sample_id bigint, catalog_content string, image_link string, price string")
    train.write.parquet(f"{folder}/train_products.parquet")
    tests = [(1000, "tea plain saffron\nValue: 10.0\nUnit: Ounce", None), (1001, "tea plain leaf\nValue: 10.0\nUnit: Jar", None), (1002, None, None)]
    spark.createDataFrame(tests, "sample_id bigint, catalog_content string, image_link string").write.parquet(f"{folder}/test_products.parquet")
    spark.createDataFrame(vectors, "sample_id bigint, embedding_0 float, embedding_1 float").write.parquet(f"{folder}/image_embeddings.parquet")
    spark.createDataFrame([("model", "the"), ("english", "the")], "list_name string, word string").write.parquet(f"{folder}/stop_words.parquet")
    return folder


@pytest.mark.parametrize("kind", ["spread", "ties"])
def test_filled_quantiles_are_exact(spark, kind):
    rng = np.random.default_rng(1)
    x = rng.random((700, 3)) if kind == "spread" else rng.integers(0, 3, (700, 3)).astype(float)
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 2] = np.nan
    rows = spark.createDataFrame([([None if np.isnan(v) else float(v) for v in r],) for r in x], "v array<double>")
    medians, quantiles = filled_quantiles(rows, "v", 1000, 3)
    for i in range(2):
        middle = np.nanmedian(x[:, i])
        column = np.concatenate([np.where(np.isnan(x[:, i]), middle, x[:, i]), np.full(300, middle)])
        assert medians[i] == pytest.approx(middle, abs=1e-12)
        assert quantiles[i] == pytest.approx(np.quantile(column, [0.25, 0.5, 0.75]), abs=1e-12)
    assert medians[2] == 0.0 and quantiles[2] == [0.0, 0.0, 0.0]


def test_many_units_stay_in_spark(spark):
    """Thousands of units: one indicator each, and a plan as small as with three."""
    rows = spark.range(3000).select(F.col("id").alias("sample_id"), F.concat(F.lit("Unit: u"), "id").alias("catalog_content"),
                                    F.lit(None).cast("array<float>").alias("embedding"))
    model = FE.ProductFeatures(stopWords=[]).fit(rows)
    known = model.transform(rows.limit(5))
    assert len(known._jdf.queryExecution().analyzed().toString()) < 40_000
    assert all(sum(r.indicators) <= 1 and len(r.indicators) == 2999 for r in known.collect())


def test_ids_are_looked_up_without_a_shuffle(spark):
    vocab = spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1), ("tea", 2), ("rich", 3)], "token string, id int")
    rows = spark.createDataFrame([(1, ["rich", "odd", "tea", "tea"]), (2, []), (3, None)], "sample_id int, tokens array<string>")
    encoded = V.encode_tokens(rows, vocab, ["sample_id"], max_len=3)
    assert {r.sample_id: r.encoded for r in encoded.collect()} == {1: [3, 1, 2], 2: [0, 0, 0], 3: [0, 0, 0]}
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_texts_read_beforehand_give_the_same_features(spark):
    # Made-up products; one has no image and one an incomplete one.
    rows = spark.createDataFrame([(1, "Salsa of Maple\nValue: 2.5\nUnit: Ounce", [1.0, 4.0]), (2, "Glaze (Pack of 3)\nUnit: Gram", None),
                                  (3, "Salsa\nValue: 9", [3.0, None])], "sample_id long, catalog_content string, embedding array<float>")
    read = FE.read_texts(rows, ["of"])
    assert "catalog_content" not in read.columns
    found = [FE.ProductFeatures(stopWords=["of"]).fit(r).transform(r).select("sample_id", "tokens", "unit", "features").orderBy("sample_id").collect()
             for r in (rows, read)]
    assert found[0] == found[1] and found[0][0].tokens == ["salsa", "maple", "value", "unit", "ounce"]


def test_repeated_products_count_once_in_the_price_band(spark):
    from pricelens.plans.catalog import model_rows
    from pricelens.sources.tables import TRAIN_SCHEMA
    folder = tempfile.mkdtemp()
    # Made-up products: 1 to 101 with their number as price, the last of them fifty times.
    rows = [(i, f"tea {i}", None, str(i)) for i in [*range(1, 102), *[101] * 49]] + [(200, None, None, "900"), (201, "tea", None, "N/A")]
    spark.createDataFrame(rows, TRAIN_SCHEMA).write.parquet(folder + "/train_products.parquet")
    assert sorted(r.sample_id for r in model_rows(spark, folder).collect()) == list(range(2, 101))
