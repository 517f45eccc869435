"""Catalogs delivered as CSV: text that spans lines, and records that don't parse."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.plans.catalog import import_catalog_csv
from pricelens.sources.catalog_csv import read_catalog_csv

# Made-up deliveries.
TRAIN = ('sample_id,catalog_content,image_link,price\r\n'
         '1,"Tea, ""rich""\r\nline two \\ end ",http://h/a.jpg,12.50\r\n'
         '1,"Tea, ""rich""\r\nline two \\ end ",http://h/a.jpg,12.50\r\n'
         '2,N/A,,"$3"\r\n'
         '3,"short"\r\n'
         'four,"no id",,1\r\n'
         '5, kept as it is ,null, 7 \r\n')
TEST = 'catalog_content,extra,sample_id\n"Salt\nfine",x,9\n'


def deliver(text: str) -> str:
    path = tempfile.mkdtemp() + "/catalog.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_text_survives_and_bad_records_are_apart(spark):
    good, bad = read_catalog_csv(spark, deliver(TRAIN))
    rows = {r.sample_id: r for r in good.collect()}
    assert set(rows) == {1, 2, 5} and good.count() == 4
    assert rows[1].catalog_content == 'Tea, "rich"\r\nline two \\ end '
    assert rows[2].catalog_content is None and rows[2].image_link is None and rows[2].price == "$3"
    assert rows[5].catalog_content == " kept as it is " and rows[5].image_link is None
    assert sorted(r.record.split(",")[0] for r in bad.collect()) == ["3", "four"]


def test_both_files_make_one_typed_catalog(spark):
    out = tempfile.mkdtemp() + "/typed"
    rows = {(r.split, r.sample_id): r for r in import_catalog_csv(spark, deliver(TRAIN), deliver(TEST), out).collect()}
    assert {k: r.price for k, r in rows.items()} == {("train", 1): 12.5, ("train", 2): None, ("train", 5): 7.0, ("test", 9): None}
    assert rows["test", 9].catalog_content == "Salt\nfine" and rows["test", 9].image_link is None
    assert spark.read.parquet(out + "_malformed").count() == 2
    assert [r.raw_price for r in spark.read.parquet(out + "_quarantine").collect()] == ["$3"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_file_is_read_in_blocks_wherever_they_cut_it(spark, end):
    """Made-up texts with quotes, commas and line ends, in blocks far smaller than some of them."""
    rng = random.Random(7)
    texts = ["".join(rng.choices(['""', ",", "\n", "\r\n", "tea", " ", "é", '"",'], k=rng.choice([1, 5, 200]))) for _ in range(60)]
    path = deliver(f"sample_id,catalog_content,price{end}" + "".join(f'{i},"x{t}x",5" wide{end}' for i, t in enumerate(texts)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        good, bad = read_catalog_csv(spark, path)
        rows = {r.sample_id: r for r in good.collect()}
        assert bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {i: r.catalog_content for i, r in rows.items()} == {i: "x" + t.replace('""', '"') + "x" for i, t in enumerate(texts)}
    assert {r.price for r in rows.values()} == {'5" wide'}


def test_no_task_reads_a_whole_large_file(spark):
    from pricelens.sources.catalog_csv import _records
    path = deliver("sample_id,catalog_content\n" + "".join(f'{i},"tea\n{i}"\n' for i in range(2000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        held = [r["count"] for r in _records(spark, path).groupBy(F.input_file_name()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(held) == 2000 and max(held) < 500
