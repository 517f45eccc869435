"""Loading the catalog tables with declared schemas.

A *table folder* holds one Parquet table per name (``<folder>/<name>.parquet``).
Schemas are declared, never inferred, so that a malformed export fails at
read time instead of silently changing types downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAIN_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("catalog_content", T.StringType()),
    T.StructField("image_link", T.StringType()),
    T.StructField("price", T.StringType()),
])
TEST_SCHEMA = T.StructType(TRAIN_SCHEMA.fields[:3])
IMAGE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])
SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])
STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])
SCHEMAS = {
    "train_products": TRAIN_SCHEMA,
    "test_products": TEST_SCHEMA,
    "image_files": IMAGE_FILES_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def _project(df: DataFrame, cols) -> DataFrame:
    """Select sample_id plus the given column names or Column expressions."""
    if cols is None:
        return df
    keep = ["sample_id", *[c for c in cols if not (isinstance(c, str) and c == "sample_id")]]
    return df.select(*keep)


def train_rows(spark: SparkSession, folder: str, cols: Sequence | None = None) -> DataFrame:
    """Distinct training rows.

    Rows sharing a sample_id are exact copies of one product, so
    de-duplicating on the key equals whole-row distinct.  ``cols`` may hold
    names or Column expressions; they are evaluated before de-duplication,
    so per-row measures of long texts shuffle as a few numbers instead of
    the texts themselves, with map-side pre-aggregation of repeats.
    """
    df = _project(read_table(spark, folder, "train_products"), cols)
    return df.dropDuplicates(["sample_id"])


def test_rows(spark: SparkSession, folder: str, cols: Sequence | None = None) -> DataFrame:
    """Test products; sample_id is unique there, so no shuffle is needed."""
    return _project(read_table(spark, folder, "test_products"), cols)


def products(spark: SparkSession, folder: str, cols: Sequence = ("catalog_content", "image_link"),
             train_only: Sequence = ()) -> DataFrame:
    """Both catalogs stacked with a ``split`` column ('train' or 'test'), one
    row per distinct (split, sample_id).

    ``cols`` (names or Column expressions) are taken from both tables;
    ``train_only`` expressions (such as the price) from the training table,
    with NULLs of the same type for test rows.
    """
    train = train_rows(spark, folder, [*cols, *train_only])
    test = test_rows(spark, folder, cols)
    for field in train.schema.fields:
        if field.name not in test.columns:
            test = test.withColumn(field.name, F.lit(None).cast(field.dataType))
    order = ["split", *train.columns]
    return (train.withColumn("split", F.lit("train")).select(*order)
            .unionByName(test.withColumn("split", F.lit("test")).select(*order)))


def stop_list(spark: SparkSession, folder: str, list_name: str) -> list[str]:
    """One stop-word list as Python strings (a fixed-size table)."""
    rows = (
        read_table(spark, folder, "stop_words")
        .where(F.col("list_name") == list_name)
        .select("word").distinct()
        .collect()
    )
    return sorted(r.word for r in rows if r.word is not None)
