"""Idempotent keyed upserts into a Parquet table, without a table format.

The table is partitioned by a hash bucket of the key.  An upsert:

1. merges the existing rows of the touched buckets with the updates
   (update rows replace existing rows of the same key) and writes the
   result to a staging folder named after the batch id;
2. replaces only the touched bucket partitions from that staging folder
   (dynamic partition overwrite).

A replayed batch finds its complete staging folder and repeats only step
2, so a failure between the steps neither loses nor duplicates rows.
Update rows must carry final values for their keys (as a streaming
aggregation in update mode emits), which is what makes replays safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def bucket_of(keys: Sequence[str], n_buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None before its first upsert.  (Dynamic partition
    overwrites leave no root _SUCCESS marker, so the folder itself is the
    test; a half-applied first batch is completed by its replay.)"""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], batch_id: int | str,
           n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``updates`` into the table at ``path`` by ``keys``."""
    keys = list(keys)
    staging = f"{path}_staging/batch={batch_id}"
    if not _exists(spark, staging + "/_SUCCESS"):
        # Kept while it is merged: it is read three times, and a streaming
        # aggregate would go through its state for each.
        upd = updates.withColumn("_bucket", bucket_of(keys, n_buckets)).persist()
        existing = read_table(spark, path)
        if existing is None:
            merged = upd
        else:
            touched = upd.select("_bucket").distinct()
            old = existing.join(F.broadcast(touched), "_bucket", "left_semi")
            merged = old.join(upd.select(*keys), keys, "left_anti").unionByName(upd)
        # One task per bucket, so that a bucket gets one file, not one from every task.
        merged.repartition("_bucket").write.mode("overwrite").parquet(staging)
        upd.unpersist()
    staged = spark.read.parquet(staging)
    # Replace only the bucket partitions present in the staged rows.
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(path))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table without its bucket column."""
    return spark.read.parquet(path).drop("_bucket")
