"""Session helpers: shared work folders and a session builder for local runs.

Jobs that persist state (fitted models, upsert tables, streaming checkpoints,
written CSVs) put it under the cluster's shared checkpoint folder, which is
read from the session (``spark.checkpoint.dir``).  A private folder is
created only when the session has none, which is the case in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a private one
    only when the session names none (local runs and tests)."""
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if not current:
        jsc = spark.sparkContext._jsc
        existing = jsc.sc().getCheckpointDir()
        if existing.isDefined():
            current = existing.get()
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        current = tempfile.mkdtemp(prefix="pricelens-")
        spark.conf.set(_CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "models", "m1")``."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    return work_path(spark, kind, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark knows."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def build_session(master: str | None = None, app_name: str = "pricelens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE, Arrow, no UI.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``spark.sql.shuffle.partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if os.environ.get("PRICELENS_DRIVER_MEMORY"):
        builder = builder.config("spark.driver.memory", os.environ["PRICELENS_DRIVER_MEMORY"])
    return builder.getOrCreate()


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared folder and return a
    DataFrame reading it back.

    Use it where one derived table feeds several aggregates: the source is
    scanned once, lineage is cut (a lost executor re-reads files instead of
    recomputing the whole chain), and the read-back splits evenly across
    tasks whatever the input layout was.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so that Python
    workers running pandas UDFs can import it."""
    import shutil

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pricelens-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "pricelens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="pricelens")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
