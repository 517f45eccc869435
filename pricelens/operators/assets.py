"""Image store listing, photo lookup and the fetch log.

The image store is a binary-file listing (path, length, content, time) in
which paths look like ``<root>/<split>/<name>``.  Lookups are joins on
(split, name) or (split, stem), never per-file probes.  The fetch status is
a keyed table merged with an idempotent upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import links as L
from pricelens.functions.text import strip_ws

DEFAULT_STORE_ROOT = "file:/data/images"
STATUS_KEYS = ["split", "filename"]
SUCCESS_STATUSES = ["ok", "exists"]
# Failures of the server or the network rather than of the link: a later
# attempt may succeed.  Any HTTP 5xx status counts as well; a 404 does not.
TRANSIENT_STATUSES = ["timeout", "error"]


def store_files(files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """Files directly inside a split folder of the store, with ``split`` and
    ``name`` parsed from the path (content is not read)."""
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (files.where(F.col("path").startswith(prefix) & (F.size(F.split(rel, "/")) == 2))
            .withColumn("split", F.substring_index(rel, "/", 1))
            .withColumn("name", L.path_name("path")))


def list_image_files(files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """Image files (by case-insensitive suffix) keyed by stem, with the
    lower-case extension; hidden and empty files included."""
    f = store_files(files.select("path", "length"), root)
    return f.where(L.has_suffix_ci("name", L.ID_IMAGE_EXTENSIONS)).select(
        "path", "split", L.name_stem("name").alias("image_id"),
        F.lower(L.name_extension("name")).alias("extension"), "length")


def id_image_files(files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """Files named ``<stem><ext>`` with ext among the lookup extensions
    (exact lower case), with the extension's rank in lookup order."""
    f = store_files(files.select("path"), root)
    ext = L.name_extension("name")
    rank = F.array_position(F.array(*[F.lit(e) for e in L.ID_IMAGE_EXTENSIONS]), ext)
    return f.select("split", L.name_stem("name").alias("stem"), "path", rank.alias("ext_rank")) \
        .where(F.col("ext_rank") > 0)


def resolve_images(products: DataFrame, files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """First existing ``<sample_id><ext>`` per product in lookup order;
    products without a hit are left out."""
    ids = id_image_files(files, root)
    keyed = products.select("split", "sample_id", F.col("sample_id").cast("string").alias("stem"))
    return (keyed.join(ids, ["split", "stem"], "inner")
            .groupBy("split", "sample_id").agg(F.min_by("path", "ext_rank").alias("path")))


def missing_images(products: DataFrame, files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """Products for which no ``<sample_id><ext>`` file exists."""
    ids = id_image_files(files, root).select("split", "stem").distinct()
    keyed = products.select("split", "sample_id", F.col("sample_id").cast("string").alias("stem"))
    return keyed.join(ids, ["split", "stem"], "left_anti").select("split", "sample_id")


def image_manifest(products: DataFrame, files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """Products whose link's basename names a file in their split folder."""
    f = store_files(files.select("path"), root).select("split", F.col("name").alias("filename"),
                                                        F.col("path").alias("local_path"))
    linked = products.where(F.col("image_link").isNotNull()).select(
        "split", "sample_id", "image_link", L.last_segment("image_link").alias("filename"))
    return linked.join(f, ["split", "filename"], "inner").select(
        "split", "sample_id", "image_link", "local_path", "filename")


def folder_stats(files: DataFrame, root: str = DEFAULT_STORE_ROOT) -> DataFrame:
    """Per split: image count, total MiB, mean KiB and count per extension
    (extensions .jpg .jpeg .png .gif .bmp .webp, as splitext sees them)."""
    f = store_files(files.select("path", "length"), root)
    ext = L.split_extension("name")
    counted = f.withColumn("ext", ext).withColumn(
        "_img", F.col("ext").isin(*L.FOLDER_IMAGE_EXTENSIONS))
    per_ext = counted.where("_img").groupBy("split", "ext").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"))
    per_split = per_ext.groupBy("split").agg(
        F.sum("n").alias("count"), F.sum("bytes").alias("bytes"),
        F.map_from_entries(F.collect_list(F.struct("ext", F.col("n").cast("bigint")))).alias("extensions"))
    splits = counted.select("split").distinct()
    out = splits.join(per_split, "split", "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    size = F.coalesce(F.col("bytes"), F.lit(0)).cast("double")
    return out.select(
        "split", cnt.alias("count"), (size / 1048576.0).alias("total_size_mb"),
        F.when(cnt > 0, size / cnt / 1024.0).otherwise(F.lit(0.0)).alias("avg_size_kb"),
        F.coalesce(F.col("extensions"), F.create_map().cast("map<string,bigint>")).alias("extensions"))


# ---------------------------------------------------------------- fetch log

def dedupe_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id (repeats are exact copies)."""
    return log.dropDuplicates(["attempt_id"])


def fetch_stats(attempts: DataFrame, by: list[str]) -> DataFrame:
    """total, successful ('ok' or 'exists'), failed and success rate over
    attempts with a non-blank url."""
    a = attempts.where(F.col("url").isNotNull() & (F.length(strip_ws("url")) > 0))
    ok = F.col("status").isin(*SUCCESS_STATUSES)
    g = a.groupBy(*by).agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("successful"))
    return g.select(*by, F.col("total").cast("bigint").alias("total"),
                    F.col("successful").cast("bigint").alias("successful"),
                    (F.col("total") - F.col("successful")).cast("bigint").alias("failed"),
                    F.coalesce(F.try_divide(F.col("successful"), F.col("total")), F.lit(0.0)).alias("success_rate"))


def current_status(attempts: DataFrame) -> DataFrame:
    """One status per (split, filename): the attempt with the latest
    attempted_at (ties: larger attempt_id) and the number of attempts.
    Inputs must already be one row per attempt_id."""
    latest = F.max(F.struct("attempted_at", "attempt_id", "url", "status", "bytes"))
    g = attempts.groupBy(*STATUS_KEYS).agg(latest.alias("_c"), F.count(F.lit(1)).alias("n_attempts"))
    return g.select(*STATUS_KEYS, "_c.url", "_c.status", "_c.bytes", "_c.attempted_at",
                    F.col("n_attempts").cast("bigint").alias("n_attempts"),
                    F.col("_c.status").isin(*SUCCESS_STATUSES).alias("on_disk"))


def host_failures(attempts: DataFrame) -> DataFrame:
    """Attempts, failures, timeouts and 404s per (run_id, host)."""
    ok = F.col("status").isin(*SUCCESS_STATUSES)
    return attempts.withColumn("host", L.url_host("url")).groupBy("run_id", "host").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(~ok).cast("bigint").alias("failed"),
        F.count_if(F.col("status") == "timeout").cast("bigint").alias("timeouts"),
        F.count_if(F.col("status") == "http_404").cast("bigint").alias("not_found"))


def is_transient_failure(status) -> Column:
    """True for a timeout, a connection error or an HTTP 5xx status."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*TRANSIENT_STATUSES) | s.rlike(r"^http_5[0-9][0-9]$")


def retry_plan(attempts: DataFrame) -> DataFrame:
    """Files whose latest attempt failed transiently, with the link to
    fetch again, its host and the attempt history.

    The latest attempt per (split, filename) is a map-side combined max over
    a struct, so a filename tried very often (a shared placeholder photo)
    is reduced before the shuffle.  Inputs must be one row per attempt_id."""
    latest = F.max(F.struct("attempted_at", "attempt_id", "url", "status", "error"))
    ok = F.col("status").isin(*SUCCESS_STATUSES)
    g = attempts.groupBy(*STATUS_KEYS).agg(
        latest.alias("_c"), F.count(F.lit(1)).alias("n_attempts"), F.count_if(~ok).alias("n_failed"))
    return g.where(is_transient_failure(F.col("_c.status"))).select(
        *STATUS_KEYS, F.col("_c.url").alias("url"), L.url_host(F.col("_c.url")).alias("host"),
        F.col("_c.status").alias("last_status"), F.col("_c.error").alias("last_error"),
        F.col("_c.attempted_at").alias("last_attempted_at"),
        F.col("n_attempts").cast("bigint").alias("n_attempts"), F.col("n_failed").cast("bigint").alias("n_failed"))


def product_status(products: DataFrame, attempts: DataFrame) -> DataFrame:
    """Latest fetch outcome of each linked product's link, or 'never_tried'.

    Attempts are first reduced to one row per (split, url), so a link
    shared by many products (a placeholder photo) joins as a single row."""
    per_link = attempts.groupBy("split", "url").agg(
        F.max(F.struct("attempted_at", "attempt_id", "status")).alias("_c"),
        F.count(F.lit(1)).alias("n_attempts"))
    linked = products.where(F.col("image_link").isNotNull() & (F.col("image_link") != ""))
    joined = linked.join(per_link, (linked["split"] == per_link["split"]) & (linked["image_link"] == per_link["url"]),
                         "left")
    return joined.select(
        linked["split"], "sample_id",
        F.coalesce(F.col("_c.status"), F.lit("never_tried")).alias("status"),
        F.col("_c.attempted_at").alias("attempted_at"),
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"))
