"""Attribute distributions by hand, and feature steps that read only the products."""

import tempfile

import pytest

from pricelens.plans import profiling


@pytest.fixture(scope="module")
def catalog(spark):
    """Made-up products: weights 1, 2 and 21, one pack of 3, one text without either."""
    folder = tempfile.mkdtemp(prefix="attributes-")
    texts = ["Value: 1.0\nUnit: Ounce", "Value: 2.0\nUnit: Ounce", "Value: 21.0\nUnit: Count\nPack of 3", "plain"]
    rows = [(i, t, None, str(10.0 + i)) for i, t in enumerate(texts)]
    train = spark.createDataFrame(rows + rows[:1], "sample_id bigint, catalog_content string, image_link string, price string")
    train.write.parquet(f"{folder}/train_products.parquet")
    train.limit(0).drop("price").write.parquet(f"{folder}/test_products.parquet")
    return folder


def test_attribute_distributions(spark, catalog):
    bins = profiling.attribute_histograms(spark, catalog).collect()
    assert len(bins) == 40
    # Weights span 1 to 21 in steps of 1; the only pack size lies in the middle of a range of 1.
    assert {(r.attribute, r.bin): r.n for r in bins if r.n} == {
        ("weight", 0): 1, ("weight", 1): 1, ("weight", 19): 1, ("pack_size", 10): 1}
    flags = {r.measure: r for r in profiling.describe_attributes(spark, catalog).collect()}
    assert all(r["count"] == 4 for r in flags.values())
    assert {m: r.mean for m, r in flags.items()} == {
        "has_weight": 0.75, "weight_value": 6.0, "has_pack": 0.25, "pack_size": 1.5, "has_unit": 0.75}


def test_preview_and_missing_values(spark, catalog):
    assert [r.sample_id for r in profiling.preview_rows(spark, catalog, 3).collect()] == [0, 1, 2]
    missing = {r.column_name: r.n_missing for r in profiling.missing_report(spark, catalog).collect()}
    assert missing == {"sample_id": 0, "catalog_content": 0, "image_link": 4, "price": 0}
