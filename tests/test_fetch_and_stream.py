"""Fetching is resumable; the streaming status job equals the batch merge
whatever the batching, across a restart."""

import os
import tempfile

import pytest

from pricelens.operators import assets as A
from pricelens.streaming import fetch_status


def test_stream_equals_batch_across_restart(spark, sf001):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/fetch_log.parquet")
    key = pa.array([i % 5 for i in table["attempt_id"].to_pylist()])
    parts = [table.filter(pc.equal(key, k)) for k in range(5)]
    # Rows delivered twice: the last piece repeats some rows of the first.
    parts[4] = pa.concat_tables([parts[4], parts[0].slice(0, 20)])
    src = tempfile.mkdtemp(prefix="log-src-")
    work = tempfile.mkdtemp(prefix="log-status-")
    status, ckpt = f"{work}/status", f"{work}/ckpt"
    for i in range(3):
        pq.write_table(parts[i], f"{src}/part-{i}.parquet")
    fetch_status.run(spark, src, status, ckpt, max_files_per_trigger=1)
    for i in range(3, 5):
        pq.write_table(parts[i], f"{src}/part-{i}.parquet")
    fetch_status.run(spark, src, status, ckpt, max_files_per_trigger=2)
    streamed = fetch_status.read_status(spark, status)
    log = spark.read.parquet(f"{sf001}/fetch_log.parquet")
    batch = A.current_status(A.dedupe_attempts(log)).select(*fetch_status.STATUS_COLUMNS)
    got = [tuple(r) for r in streamed.collect()]
    expected = [tuple(r) for r in batch.collect()]
    assert len(got) == len(set(got)) and set(got) == set(expected)


def test_small_log_files_share_a_batch(spark, sf001):
    from pricelens.plans.streams import fetch_status_stream

    log = spark.read.parquet(f"{sf001}/fetch_log.parquet").limit(40)
    source = tempfile.mkdtemp(prefix="log-files-")
    log.repartition(6).write.mode("append").parquet(source)
    status = fetch_status_stream(spark, sf001, log_source=source)
    table = status.inputFiles()[0].removeprefix("file://").split("/_bucket=")[0]
    assert [f for f in os.listdir(table + "_staging") if f.startswith("batch=")] == ["batch=0"]
    assert status.agg({"n_attempts": "sum"}).first()[0] == spark.read.parquet(source).select("attempt_id").distinct().count()
