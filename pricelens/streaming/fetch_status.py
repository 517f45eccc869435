"""Fetch status kept current from a stream of fetch-log files.

Fetch workers append log files to a folder; this job reads them with
Structured Streaming, drops rows delivered twice (stateful de-duplication
by attempt_id, so a copy arriving days later is still recognised), keeps
one running aggregate per (split, filename) in the state store (the latest
attempt and the attempt count), and upserts the changed keys of every
micro-batch into the status table.

No watermark is used: the contract is that no row is dropped for
lateness.  The de-duplication state is partitioned by attempt_id, so it
spreads over tasks, and the aggregation state holds one small row per
file.  The checkpoint makes restarts exact: offsets, de-duplication state
and aggregates are restored, and a replayed micro-batch re-applies the
same final values through the idempotent upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import upsert as U
from pricelens.operators.assets import STATUS_KEYS, SUCCESS_STATUSES
from pricelens.sources.tables import FETCH_LOG_SCHEMA

STATUS_COLUMNS = ["split", "filename", "url", "status", "bytes", "attempted_at", "n_attempts", "on_disk"]


# Every batch has a fixed cost and rewrites the buckets it touches, so batches
# are cut by size: many small log files are taken together.
BATCH_BYTES = 1 << 30


def status_stream(spark: SparkSession, log_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming aggregate: one row per (split, filename) with the latest
    attempt (ties: larger attempt_id) and the number of distinct attempts.
    Batches hold about ``BATCH_BYTES`` of log files, or so many files."""
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    log = reader.parquet(log_folder)
    attempts = log.dropDuplicates(["attempt_id"])
    return attempts.groupBy(*STATUS_KEYS).agg(
        F.max(F.struct("attempted_at", "attempt_id", "url", "status", "bytes")).alias("_c"),
        F.count(F.lit(1)).alias("n_attempts"))


def _flatten(batch: DataFrame) -> DataFrame:
    return batch.select(
        *STATUS_KEYS, "_c.url", "_c.status", "_c.bytes", "_c.attempted_at",
        F.col("n_attempts").cast("bigint").alias("n_attempts"),
        F.col("_c.status").isin(*SUCCESS_STATUSES).alias("on_disk"))


def run(spark: SparkSession, log_folder: str, table: str, checkpoint: str,
        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or restart) the job.  With ``available_now`` it processes
    everything present and stops; otherwise it keeps running."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        U.upsert(batch.sparkSession, table, _flatten(batch), STATUS_KEYS, batch_id)

    writer = (status_stream(spark, log_folder, max_files_per_trigger).writeStream
              .outputMode("update").foreachBatch(upsert_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_status(spark: SparkSession, table: str) -> DataFrame:
    return U.read_current(spark, table).select(*STATUS_COLUMNS)
