"""Streaming jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import fresh_path
from pricelens.sources.tables import table_path
from pricelens.streaming import fetch_status


def fetch_status_stream(spark: SparkSession, folder: str, log_source: str | None = None) -> DataFrame:
    """Run the streaming status job over the fetch log until it has caught
    up, and return the status table.  ``log_source`` is the folder (or file
    pattern) fetch workers append log files to; by default the table
    folder's fetch_log."""
    # A glob, because a file stream source watches folders, not single files.
    source = log_source or table_path(folder, "fetch_log") + "*"
    table = fresh_path(spark, "fetch_status_stream")
    fetch_status.run(spark, source, table, table + "_checkpoint")
    return fetch_status.read_status(spark, table)
