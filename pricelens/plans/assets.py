"""Image-store and fetch-log jobs over a table folder."""

from __future__ import annotations

import uuid

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import links as L
from pricelens.functions.sql_text import strip_sql
from pricelens.operators import assets as A
from pricelens.operators import upsert as U
from pricelens.session import fresh_path, materialize
from pricelens.sources.tables import products, read_table, train_rows, test_rows

ROOT = A.DEFAULT_STORE_ROOT


def _files(spark, folder) -> DataFrame:
    return read_table(spark, folder, "image_files").select("path", "length", "modification_time")


def _keys(spark, folder) -> DataFrame:
    return products(spark, folder, [])


def list_image_files(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Image files of the store per split folder, keyed by file stem."""
    return A.list_image_files(_files(spark, folder), root)


def resolve_image_files(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Each product's photo named by its id, first extension in lookup order."""
    return A.resolve_images(_keys(spark, folder), _files(spark, folder), root)


def products_missing_images(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Products with no photo named by their id."""
    return A.missing_images(_keys(spark, folder), _files(spark, folder), root)


def image_manifest(spark: SparkSession, folder: str, root: str = ROOT, out: str | None = None) -> DataFrame:
    """Products mapped to the downloaded file named after their link; one
    headered manifest CSV per split is written below ``out``."""
    manifest = materialize(A.image_manifest(products(spark, folder, ["image_link"]), _files(spark, folder), root), "manifest_rows")
    out = out or fresh_path(spark, "manifest")
    manifest.write.mode("overwrite").option("header", True).partitionBy("split").csv(out)
    return manifest


def image_folder_stats(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Per split folder: image count, total and mean size, count per extension."""
    return A.folder_stats(_files(spark, folder), root)


def download_summary(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                     root: str = ROOT, out: str | None = None) -> DataFrame:
    """Run summary: catalog sizes, images present per split and folder
    layout, stamped with ``run_time`` (default: the newest file time in the
    store), written as one nested JSON document."""
    files = A.store_files(_files(spark, folder), root)
    img = files.where(L.has_suffix_ci("name", L.SUMMARY_IMAGE_EXTENSIONS))
    counts = img.agg(F.count_if(F.col("split") == "train").alias("tr"),
                     F.count_if(F.col("split") == "test").alias("te"))
    n_train = train_rows(spark, folder, []).agg(F.count(F.lit(1)).alias("n_tr"))
    n_test = test_rows(spark, folder, []).agg(F.count(F.lit(1)).alias("n_te"))
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else None
    if stamp is None:
        stamp_df = _files(spark, folder).agg(F.max("modification_time").alias("_t"))
    else:
        stamp_df = spark.range(1).select(stamp.alias("_t"))
    r = root.rstrip("/")
    summary = counts.crossJoin(n_train).crossJoin(n_test).crossJoin(stamp_df).select(
        F.date_format("_t", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("download_timestamp"),
        F.struct(F.col("n_tr").cast("bigint").alias("train_samples"),
                 F.col("n_te").cast("bigint").alias("test_samples"),
                 F.col("tr").cast("bigint").alias("train_images_downloaded"),
                 F.col("te").cast("bigint").alias("test_images_downloaded")).alias("dataset_info"),
        F.struct(F.lit(r).alias("output_folder"), F.lit(r + "/train").alias("train_folder"),
                 F.lit(r + "/test").alias("test_folder")).alias("folder_structure"))
    out = out or fresh_path(spark, "summary")
    summary.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(summary.schema).json(out)


def resume_image_download(spark: SparkSession, folder: str, root: str = ROOT, out: str | None = None) -> DataFrame:
    """Links an interrupted fetch still has to download: fetchable links
    whose target file is absent or empty.  The list is written so that a
    restarted fetch transfers only these links."""
    links = products(spark, folder, ["image_link"]).where(L.is_http_link("image_link")).select(
        "split", F.col("image_link").alias("url")).distinct().withColumn("filename", L.url_to_filename("url"))
    present = A.store_files(_files(spark, folder), root).where(F.col("length") > 0).select(
        "split", F.col("name").alias("filename"))
    pending = links.join(present, ["split", "filename"], "left_anti").select("split", "url", "filename")
    out = out or fresh_path(spark, "pending")
    pending.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def image_coverage_by_split(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Per split: products with a vector, an id-named file, a link-named file, any."""
    prods = products(spark, folder, ["image_link"])
    files = _files(spark, folder)
    vec_ids = read_table(spark, folder, "image_embeddings").select("sample_id").distinct()
    by_id = A.resolve_images(prods, files, root).select("split", "sample_id", F.lit(True).alias("_id"))
    by_link = A.image_manifest(prods, files, root).select("split", "sample_id", F.lit(True).alias("_ln"))
    with_vec = prods.join(vec_ids.withColumn("_vec", F.lit(True)), "sample_id", "left")
    flags = (with_vec.join(by_id, ["split", "sample_id"], "left").join(by_link, ["split", "sample_id"], "left"))
    v, i, k = F.coalesce("_vec", F.lit(False)), F.coalesce("_id", F.lit(False)), F.coalesce("_ln", F.lit(False))
    return flags.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.count_if(v).cast("bigint").alias("n_with_vector"),
        F.count_if(i).cast("bigint").alias("n_with_id_file"),
        F.count_if(k).cast("bigint").alias("n_with_link_file"),
        F.count_if(v | i | k).cast("bigint").alias("n_with_any"))


# ---------------------------------------------------------------- fetch log

def _attempts(spark, folder) -> DataFrame:
    return A.dedupe_attempts(read_table(spark, folder, "fetch_log"))


def fetch_stats_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, successes, failures and success rate per fetch run."""
    return A.fetch_stats(_attempts(spark, folder), ["run_id"])


def fetch_failures_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and failures per image host and run."""
    return A.host_failures(_attempts(spark, folder))


def merge_fetch_log(spark: SparkSession, table: str, attempts: DataFrame) -> None:
    """Bring the status table at ``table`` up to date with more attempts.

    The attempts seen so far are kept beside it, keyed by their id, and the
    files that the new ones touch are summed up again from all of them, so
    logs may overlap and arrive in any order."""
    batch = uuid.uuid4().hex
    attempts = materialize(attempts, "fetch_attempts")
    U.upsert(spark, f"{table}_attempts", attempts, ["attempt_id"], batch)
    touched = attempts.select(*A.STATUS_KEYS).distinct()
    known = U.read_current(spark, f"{table}_attempts").join(touched, A.STATUS_KEYS, "left_semi")
    U.upsert(spark, table, A.current_status(known), A.STATUS_KEYS, batch)


def latest_fetch_status(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current status per (split, filename), upserted into a status table."""
    table = table or fresh_path(spark, "fetch_status")
    merge_fetch_log(spark, table, _attempts(spark, folder))
    return U.read_current(spark, table).select(
        "split", "filename", "url", "status", "bytes", "attempted_at", "n_attempts", "on_disk")


def fetch_retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Files to fetch again: the latest attempt timed out, lost its
    connection or got a server error (not a 404), with host and history."""
    return A.retry_plan(_attempts(spark, folder))


def product_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the latest fetch of each linked product's link."""
    return A.product_status(products(spark, folder, ["image_link"]), _attempts(spark, folder))


def summary_document(df: DataFrame) -> str:
    """The one-row summary as a JSON string (for printing)."""
    row = df.first()
    return json.dumps(row.asDict(recursive=True), indent=2)


# Reference SQL (DuckDB, over views named like the tables) for queries whose
# result can be stated exactly; tests compare each query with its SQL.

FETCH_STATS_BY_RUN_SQL = f"""
WITH a AS (
  SELECT DISTINCT * FROM fetch_log
), kept AS (
  SELECT * FROM a WHERE {strip_sql('url')} <> ''
)
SELECT run_id, count(*) AS total,
       count(*) FILTER (WHERE status IN ('ok', 'exists')) AS successful,
       count(*) FILTER (WHERE status NOT IN ('ok', 'exists')) AS failed,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE status IN ('ok', 'exists')) / count(*) END AS success_rate
FROM kept GROUP BY run_id
"""

FETCH_FAILURES_BY_HOST_SQL = f"""
WITH a AS (
  SELECT DISTINCT * FROM fetch_log
), h AS (
  SELECT run_id, status, lower({strip_sql('url')}) AS u FROM a
)
SELECT run_id,
       CASE WHEN strpos(u, '://') > 0
            THEN regexp_extract(substr(u, strpos(u, '://') + 3), '^[^/?]*') END AS host,
       count(*) AS attempts,
       count(*) FILTER (WHERE status NOT IN ('ok', 'exists')) AS failed,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       count(*) FILTER (WHERE status = 'http_404') AS not_found
FROM h GROUP BY ALL
"""

LATEST_FETCH_STATUS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_log)
SELECT split, filename,
       first(url ORDER BY attempted_at DESC, attempt_id DESC) AS url,
       first(status ORDER BY attempted_at DESC, attempt_id DESC) AS status,
       first(bytes ORDER BY attempted_at DESC, attempt_id DESC) AS bytes,
       max(attempted_at) AS attempted_at,
       count(*) AS n_attempts,
       first(status ORDER BY attempted_at DESC, attempt_id DESC) IN ('ok', 'exists') AS on_disk
FROM a GROUP BY split, filename
"""

FETCH_RETRY_PLAN_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM fetch_log), g AS (
  SELECT split, filename,
         first(url ORDER BY attempted_at DESC NULLS LAST, attempt_id DESC) AS url,
         first(status ORDER BY attempted_at DESC NULLS LAST, attempt_id DESC) AS last_status,
         first(error ORDER BY attempted_at DESC NULLS LAST, attempt_id DESC) AS last_error,
         max(attempted_at) AS last_attempted_at,
         count(*) AS n_attempts,
         count(*) FILTER (WHERE status NOT IN ('ok', 'exists')) AS n_failed
  FROM a GROUP BY split, filename
), h AS (
  SELECT *, lower({strip_sql('url')}) AS u FROM g
)
SELECT split, filename, url,
       CASE WHEN strpos(u, '://') > 0
            THEN regexp_extract(substr(u, strpos(u, '://') + 3), '^[^/?]*') END AS host,
       last_status, last_error, last_attempted_at, n_attempts, n_failed
FROM h
WHERE last_status IN ('timeout', 'error') OR regexp_matches(last_status, '^http_5[0-9][0-9]$')
"""

PRODUCT_FETCH_STATUS_SQL = """
WITH products AS (
  SELECT DISTINCT 'train' AS split, sample_id, image_link FROM train_products
  WHERE image_link IS NOT NULL AND image_link <> ''
  UNION ALL
  SELECT DISTINCT 'test', sample_id, image_link FROM test_products
  WHERE image_link IS NOT NULL AND image_link <> ''
), a AS (
  SELECT DISTINCT * FROM fetch_log
), per_link AS (
  SELECT split, url,
         first(status ORDER BY attempted_at DESC, attempt_id DESC) AS status,
         max(attempted_at) AS attempted_at, count(*) AS n_attempts
  FROM a GROUP BY split, url
)
SELECT p.split, p.sample_id, coalesce(l.status, 'never_tried') AS status, l.attempted_at,
       coalesce(l.n_attempts, 0) AS n_attempts
FROM products p LEFT JOIN per_link l ON l.split = p.split AND l.url = p.image_link
"""

# Photo files named by product id, looked up in this extension order.
_ID_PHOTO_HITS = """
WITH products AS (
  SELECT DISTINCT 'train' AS split, sample_id FROM train_products
  UNION
  SELECT DISTINCT 'test', sample_id FROM test_products
), exts(ext_rank, ext) AS (
  VALUES (1, '.jpg'), (2, '.jpeg'), (3, '.png'), (4, '.bmp'), (5, '.tiff'), (6, '.webp')
), hits AS (
  SELECT p.split, p.sample_id, e.ext_rank, f.path
  FROM products p CROSS JOIN exts e
  JOIN (SELECT DISTINCT path FROM image_files) f
    ON f.path = 'file:/data/images/' || p.split || '/' || CAST(p.sample_id AS VARCHAR) || e.ext
)"""

RESOLVE_IMAGE_FILES_SQL = _ID_PHOTO_HITS + """
SELECT split, sample_id, first(path ORDER BY ext_rank) AS path FROM hits GROUP BY split, sample_id
"""

PRODUCTS_MISSING_IMAGES_SQL = _ID_PHOTO_HITS + """
SELECT split, sample_id FROM products
WHERE (split, sample_id) NOT IN (SELECT (split, sample_id) FROM hits)
"""

_LINKED = """
SELECT DISTINCT 'train' AS split, sample_id, image_link FROM train_products WHERE image_link IS NOT NULL
UNION
SELECT DISTINCT 'test', sample_id, image_link FROM test_products WHERE image_link IS NOT NULL
"""

# The last non-empty '/' segment of the link, untrimmed, query kept.
_LINK_NAME = "list_filter(string_split(image_link, '/'), lambda s: s <> '')[-1]"

IMAGE_MANIFEST_SQL = f"""
WITH l AS (SELECT split, sample_id, image_link, {_LINK_NAME} AS filename FROM ({_LINKED}))
SELECT l.split, l.sample_id, l.image_link, 'file:/data/images/' || l.split || '/' || l.filename AS local_path,
       l.filename
FROM l WHERE 'file:/data/images/' || l.split || '/' || l.filename IN (SELECT path FROM image_files)
"""

IMAGE_COVERAGE_BY_SPLIT_SQL = _ID_PHOTO_HITS + f"""
, by_link AS (
  SELECT DISTINCT split, sample_id FROM ({IMAGE_MANIFEST_SQL})
), flags AS (
  SELECT p.split, p.sample_id,
         p.sample_id IN (SELECT sample_id FROM image_embeddings WHERE sample_id IS NOT NULL) AS v,
         (p.split, p.sample_id) IN (SELECT (split, sample_id) FROM hits) AS i,
         (p.split, p.sample_id) IN (SELECT (split, sample_id) FROM by_link) AS k
  FROM products p
)
SELECT split, count(*) AS n_products, count(*) FILTER (WHERE v) AS n_with_vector,
       count(*) FILTER (WHERE i) AS n_with_id_file, count(*) FILTER (WHERE k) AS n_with_link_file,
       count(*) FILTER (WHERE v OR i OR k) AS n_with_any
FROM flags GROUP BY split
"""

# File name, split folder and last extension of each store path.
_STORE = """
SELECT path, length, split_part(substr(path, length('file:/data/images/') + 1), '/', 1) AS split,
       split_part(substr(path, length('file:/data/images/') + 1), '/', 2) AS name
FROM image_files
WHERE starts_with(path, 'file:/data/images/')
  AND len(string_split(substr(path, length('file:/data/images/') + 1), '/')) = 2
"""

LIST_IMAGE_FILES_SQL = f"""
WITH f AS ({_STORE})
SELECT path, split, regexp_replace(name, '\\.[^.]*$', '') AS image_id,
       lower(regexp_extract(name, '(\\.[^.]*)$', 1)) AS extension, length
FROM f
WHERE lower(regexp_extract(name, '(\\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png', '.bmp', '.tiff', '.webp')
"""

IMAGE_FOLDER_STATS_SQL = f"""
WITH f AS ({_STORE}), e AS (
  SELECT split, length, CASE WHEN regexp_matches(name, '^\\.[^.]*$') OR strpos(name, '.') = 0 THEN ''
                             ELSE lower(regexp_extract(name, '(\\.[^.]*)$', 1)) END AS ext
  FROM f
), c AS (
  SELECT * FROM e WHERE ext IN ('.jpg', '.jpeg', '.png', '.gif', '.bmp', '.webp')
), per_ext AS (
  SELECT split, ext, count(*) AS n FROM c GROUP BY split, ext
)
SELECT c.split, count(*) AS count, sum(length) / 1048576.0 AS total_size_mb,
       sum(length) / count(*) / 1024.0 AS avg_size_kb,
       (SELECT map(list(ext ORDER BY ext), list(n ORDER BY ext)) FROM per_ext WHERE per_ext.split = c.split)
         AS extensions
FROM c GROUP BY c.split
"""
