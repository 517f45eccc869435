"""Catalog jobs: links, attributes, tokens, vocabulary, cleaning, sampling
and ingest.  Each public function takes ``(spark, folder)`` and returns a
DataFrame over the whole catalogs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import links as L
from pricelens.functions.attributes import model_attributes
from pricelens.functions.prices import parse_price
from pricelens.functions.sql_text import (DISTINCT_TEST, DISTINCT_TRAIN, model_attributes_sql, parse_price_sql,
                                          stop_list_sql, strip_sql, tokens_sql)
from pricelens.functions.text import WHITE_SPACE_CLASS, WS, strip_ws
from pricelens.functions.text import clean_text as join_tokens
from pricelens.functions.text import tokenize as model_tokens
from pricelens.functions.text import tokenize_fused as fused_tokens
from pricelens.functions.text import tokenize_keep_short as short_tokens
from pricelens.operators import cleaning as C
from pricelens.operators import sampling as S
from pricelens.operators import vocab as V
from pricelens.session import fresh_path, materialize
from pricelens.sources.catalog_csv import read_catalog_csv
from pricelens.sources.tables import TEST_SCHEMA, TRAIN_SCHEMA, products, read_table, stop_list, table_path, train_rows

SEED = 42


# ---------------------------------------------------------------- links

def _links(spark, folder) -> DataFrame:
    return products(spark, folder, ["image_link"])


def http_links(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose link a fetcher may request (http:// or https://)."""
    p = _links(spark, folder)
    return p.where(L.is_http_link("image_link")).select("split", "sample_id", "image_link")


def valid_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed links that look like fetchable image URLs."""
    p = _links(spark, folder).where(F.col("image_link").isNotNull())
    t = p.select("split", "sample_id", strip_ws("image_link").alias("url"))
    return t.where(L.looks_like_image_url("url"))


def _distinct_http_links(spark, folder) -> DataFrame:
    p = _links(spark, folder).where(L.is_http_link("image_link"))
    return p.groupBy("split", "image_link").agg(F.count_distinct("sample_id").alias("n_products"))


def distinct_links_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fetchable links de-duplicated within each split, with product counts."""
    return _distinct_http_links(spark, folder).select(
        "split", "image_link", F.col("n_products").cast("bigint").alias("n_products"))


def link_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """File name a fetcher stores each distinct fetchable link under."""
    links = _links(spark, folder).where(L.is_http_link("image_link")).select(
        F.col("image_link").alias("url")).distinct()
    return links.select("url", L.url_to_filename("url").alias("filename"))


def filename_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links of a split that map to one file name; the smallest
    link (code-point order) is the one to fetch."""
    links = _distinct_http_links(spark, folder).select(
        "split", F.col("image_link").alias("url"), L.url_to_filename("image_link").alias("filename"))
    return (links.groupBy("split", "filename")
            .agg(F.count(F.lit(1)).alias("n_links"), F.min("url").alias("chosen_url"))
            .where(F.col("n_links") >= 2)
            .select("split", "filename", F.col("n_links").cast("bigint").alias("n_links"), "chosen_url"))


def link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: distinct rows, link column presence, distinct and missing links."""
    p = _links(spark, folder)
    return p.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(True).alias("has_link_column"),
        F.count_distinct("image_link").cast("bigint").alias("n_distinct_links"),
        F.count_if(F.col("image_link").isNull()).cast("bigint").alias("n_missing_links"))


def approx_distinct_links(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per split: no shuffle of the
    links themselves, only fixed-size sketches per task."""
    train = spark.read.schema(TRAIN_SCHEMA).parquet(table_path(folder, "train_products")) \
        .select(F.lit("train").alias("split"), "image_link")
    test = spark.read.schema(TEST_SCHEMA).parquet(table_path(folder, "test_products")) \
        .select(F.lit("test").alias("split"), "image_link")
    return train.unionByName(test).groupBy("split").agg(
        F.approx_count_distinct("image_link", rsd).cast("bigint").alias("approx_distinct_links"))


def sample_products(spark: SparkSession, folder: str, n_train: int = 100, n_test: int = 50,
                    seed: int = SEED) -> DataFrame:
    """Exact-size seeded sample per split, before link filtering."""
    p = _links(spark, folder)
    parts = []
    for split, n in (("train", n_train), ("test", n_test)):
        parts.append(S.sample_exact(p.where(F.col("split") == split), n, seed))
    return parts[0].unionByName(parts[1]).select("split", "sample_id", "image_link")


# ---------------------------------------------------------------- attributes

def extract_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, pack size and unit stated in each product's raw text."""
    return products(spark, folder, model_attributes(F.col("catalog_content"))).select(
        "split", "sample_id", "weight", "pack_size", "unit")


# ---------------------------------------------------------------- tokens

def tokenize_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Model tokens of every product."""
    stop = stop_list(spark, folder, "model")
    return products(spark, folder, [model_tokens(F.col("catalog_content"), stop).alias("tokens")])


def tokenize_keep_short(spark: SparkSession, folder: str) -> DataFrame:
    """Older tokenizer: one-character tokens kept, short stop list."""
    stop = stop_list(spark, folder, "short")
    return products(spark, folder, [short_tokens(F.col("catalog_content"), stop).alias("tokens")])


def tokenize_fused(spark: SparkSession, folder: str) -> DataFrame:
    """Standalone-scorer tokenizer: punctuation deleted so numbers fuse."""
    stop = stop_list(spark, folder, "english")
    return products(spark, folder, [fused_tokens(F.col("catalog_content"), stop).alias("tokens")])


def clean_catalog_text(spark: SparkSession, folder: str) -> DataFrame:
    """Model tokens joined by single spaces."""
    stop = stop_list(spark, folder, "model")
    return products(spark, folder, [join_tokens(model_tokens(F.col("catalog_content"), stop)).alias("clean_text")])


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model's training rows: distinct, text present, parsable price in
    the inclusive 1%-99% band.  Columns: sample_id, catalog_content,
    image_link, price (parsed).  The band comes from the prices alone, so
    texts are moved once, when repeated rows are dropped."""
    known = F.when(F.col("catalog_content").isNotNull(), parse_price("price")).alias("price")
    prices = train_rows(spark, folder, [known]).where(F.col("price").isNotNull())
    rows = C.parse_prices(C.complete_rows(read_table(spark, folder, "train_products")))
    return C.quantile_trim(rows, of=prices).dropDuplicates(["sample_id"])


def _model_tokens(spark, folder) -> DataFrame:
    stop = stop_list(spark, folder, "model")
    rows = model_rows(spark, folder)
    return rows.select("sample_id", model_tokens(F.col("catalog_content"), stop).alias("tokens"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total token occurrences over the model's rows, with first appearance."""
    return V.token_counts(_model_tokens(spark, folder))


def approx_top_tokens(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent model tokens over all distinct training rows.

    Counting is a map-side combined aggregate, so its shuffle is bounded by
    distinct tokens per task; the counts returned are exact, which is within
    any stated error."""
    stop = stop_list(spark, folder, "model")
    rows = train_rows(spark, folder, [model_tokens(F.col("catalog_content"), stop).alias("tokens")])
    exploded = rows.select(F.explode("tokens").alias("token"))
    counts = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "token").limit(k).select(
        "token", F.col("n").cast("bigint").alias("n_estimate"))


def build_vocabulary(spark: SparkSession, folder: str, size: int = V.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """'<PAD>', '<UNK>', then the most frequent training tokens; the
    vocabulary is written to the shared folder as part of the fitted state."""
    vocab = V.build_vocabulary(_model_tokens(spark, folder), size)
    return materialize(vocab, "vocabulary")


def encode_token_ids(spark: SparkSession, folder: str, size: int = V.DEFAULT_VOCAB_SIZE,
                     max_len: int = V.DEFAULT_MAX_LEN) -> DataFrame:
    """Fixed-length id sequences of every product over the training vocabulary."""
    vocab = build_vocabulary(spark, folder, size)
    stop = stop_list(spark, folder, "model")
    toks = products(spark, folder, [model_tokens(F.col("catalog_content"), stop).alias("tokens")])
    return V.encode_tokens(toks, vocab, ["split", "sample_id"], max_len=max_len)


# ---------------------------------------------------------------- cleaning

def complete_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training rows with text and a price value (raw text)."""
    t = train_rows(spark, folder, ["catalog_content", "price"])
    return C.complete_rows(t, ["catalog_content", "price"])


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed prices; rows whose price does not parse are dropped."""
    t = train_rows(spark, folder, [parse_price(F.col("price")).alias("price")])
    return t.where(F.col("price").isNotNull())


def count_unparsed_prices(spark: SparkSession, folder: str) -> int:
    """Number of distinct training rows that parse_prices drops."""
    t = train_rows(spark, folder, [parse_price(F.col("price")).alias("price")])
    return t.where(F.col("price").isNull()).count()


def trim_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows (text present, parsable price) inside the inclusive
    1%-99% price band."""
    t = train_rows(spark, folder, [F.col("catalog_content").isNotNull().alias("_has_text"),
                                   parse_price(F.col("price")).alias("price")])
    rows = t.where(F.col("_has_text") & F.col("price").isNotNull()).select("sample_id", "price")
    return C.quantile_trim(rows, "price")


def train_validation_split(spark: SparkSession, folder: str, val_fraction: float = 0.15,
                           seed: int = SEED) -> DataFrame:
    """Seeded split of the model's rows: exactly ceil(0.15 n) validation rows."""
    rows = trim_price_outliers(spark, folder).select("sample_id")
    return S.train_val_split(rows, val_fraction, seed).select("sample_id", "role")


def assign_training_batches(spark: SparkSession, folder: str, size: int = 128, epoch: int = 0,
                            seed: int = SEED) -> DataFrame:
    """Batches of 128 for one epoch: training reshuffled, tail dropped;
    validation in id order with its tail."""
    roles = train_validation_split(spark, folder, seed=seed)
    return S.assign_batches(roles, size, seed, epoch)


# ---------------------------------------------------------------- ingest

def ingest_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed catalog of both splits, written partitioned by split.

    Reads with declared schemas, drops exact repeats, parses prices, sets
    aside training rows whose non-null price text does not parse (with the
    raw text), checks that test ids are unique and absent from training,
    and writes ``out`` (a fresh folder below the shared one by default).
    """
    train = spark.read.schema(TRAIN_SCHEMA).parquet(table_path(folder, "train_products")).distinct()
    test = spark.read.schema(TEST_SCHEMA).parquet(table_path(folder, "test_products")).distinct()

    dup_train = train.groupBy("sample_id").count().where(F.col("count") > 1).limit(1).count()
    if dup_train:
        raise ValueError("training catalog has one sample_id with different rows")
    test_dups = test.groupBy("sample_id").count().where(F.col("count") > 1).limit(1).count()
    if test_dups:
        raise ValueError("test catalog repeats a sample_id")
    overlap = test.select("sample_id").join(train.select("sample_id"), "sample_id", "left_semi").limit(1).count()
    if overlap:
        raise ValueError("a test sample_id also occurs in the training catalog")

    out = out or fresh_path(spark, "catalog")
    C.unparsed_prices(train).select("sample_id", F.col("price").alias("raw_price")) \
        .write.mode("overwrite").parquet(out + "_quarantine")
    typed = (train.select("sample_id", F.lit("train").alias("split"), "catalog_content", "image_link",
                          parse_price(F.col("price")).alias("price"))
             .unionByName(test.select("sample_id", F.lit("test").alias("split"), "catalog_content",
                                      "image_link", F.lit(None).cast("double").alias("price"))))
    typed.write.mode("overwrite").partitionBy("split").parquet(out)
    back = spark.read.parquet(out)
    return back.select("sample_id", "split", "catalog_content", "image_link", "price")


def import_catalog_csv(spark: SparkSession, train_csv: str, test_csv: str, out: str | None = None) -> DataFrame:
    """Both catalogs from the CSV files they are delivered in, as one typed
    table written partitioned by split.  Exact repeats count once.  Malformed
    records are set aside in ``<out>_malformed``, and training rows whose
    price does not parse in ``<out>_quarantine``."""
    out = out or fresh_path(spark, "catalog")
    columns = ["sample_id", "catalog_content", "image_link", "price"]
    parts = []
    for split, path in (("train", train_csv), ("test", test_csv)):
        rows, malformed = read_catalog_csv(spark, path)
        malformed.withColumn("split", F.lit(split)).write.mode("append").partitionBy("split").parquet(out + "_malformed")
        parts.append(rows.select(*columns).distinct().withColumn("split", F.lit(split)))
    every = parts[0].unionByName(parts[1].withColumn("price", F.lit(None).cast("string")))
    C.unparsed_prices(every).select("sample_id", F.col("price").alias("raw_price")).write.parquet(out + "_quarantine")
    every.withColumn("price", parse_price("price")).write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("split", *columns)


# Reference SQL (DuckDB, over views named like the tables) for queries whose
# result can be stated exactly; tests compare each query with its SQL.

LINK_COVERAGE_SQL = f"""
SELECT 'train' AS split, count(*) AS n_rows, true AS has_link_column,
       count(DISTINCT image_link) AS n_distinct_links,
       count(*) FILTER (WHERE image_link IS NULL) AS n_missing_links
FROM {DISTINCT_TRAIN}
UNION ALL
SELECT 'test', count(*), true, count(DISTINCT image_link),
       count(*) FILTER (WHERE image_link IS NULL)
FROM {DISTINCT_TEST}
"""

_FETCHABLE = "(starts_with(image_link, 'http://') OR starts_with(image_link, 'https://'))"

HTTP_LINKS_SQL = f"""
SELECT DISTINCT 'train' AS split, sample_id, image_link FROM train_products WHERE {_FETCHABLE}
UNION ALL
SELECT DISTINCT 'test', sample_id, image_link FROM test_products WHERE {_FETCHABLE}
"""

DISTINCT_LINKS_BY_SPLIT_SQL = f"""
SELECT 'train' AS split, image_link, count(DISTINCT sample_id) AS n_products
FROM train_products WHERE {_FETCHABLE} GROUP BY image_link
UNION ALL
SELECT 'test', image_link, count(DISTINCT sample_id)
FROM test_products WHERE {_FETCHABLE} GROUP BY image_link
"""

COMPLETE_TRAINING_ROWS_SQL = f"""
SELECT sample_id, catalog_content, price FROM {DISTINCT_TRAIN}
WHERE catalog_content IS NOT NULL AND price IS NOT NULL
"""

PARSE_PRICES_SQL = f"""
SELECT sample_id, price FROM (
  SELECT sample_id, {parse_price_sql('price')} AS price FROM {DISTINCT_TRAIN}
) WHERE price IS NOT NULL
"""

TRIM_PRICE_OUTLIERS_SQL = f"""
WITH p AS (
  SELECT sample_id, {parse_price_sql('price')} AS price
  FROM {DISTINCT_TRAIN} WHERE catalog_content IS NOT NULL
), kept AS (
  SELECT * FROM p WHERE price IS NOT NULL
), band AS (
  SELECT quantile_cont(price, 0.01) AS lo, quantile_cont(price, 0.99) AS hi FROM kept
)
SELECT sample_id, price FROM kept CROSS JOIN band WHERE price >= lo AND price <= hi
"""

# The stored file name of a link: its last non-empty '/' segment, or a
# hashed name when that segment has no '.'.
_FILENAME = ("CASE WHEN strpos(list_filter(string_split(url, '/'), lambda s: s <> '')[-1], '.') > 0 "
             "THEN list_filter(string_split(url, '/'), lambda s: s <> '')[-1] "
             "ELSE 'image_' || md5(url) || '.jpg' END")

_SPLIT_LINKS = f"""
split_links AS (
  SELECT DISTINCT 'train' AS split, image_link AS url FROM train_products WHERE {_FETCHABLE}
  UNION ALL
  SELECT DISTINCT 'test', image_link FROM test_products WHERE {_FETCHABLE}
)"""

LINK_FILENAMES_SQL = f"""
WITH {_SPLIT_LINKS}
SELECT url, {_FILENAME} AS filename FROM (SELECT DISTINCT url FROM split_links)
"""

FILENAME_COLLISIONS_SQL = f"""
WITH {_SPLIT_LINKS}, named AS (
  SELECT split, url, {_FILENAME} AS filename FROM split_links
)
SELECT split, filename, count(DISTINCT url) AS n_links, min(url) AS chosen_url
FROM named GROUP BY split, filename HAVING count(DISTINCT url) >= 2
"""

VALID_IMAGE_URLS_SQL = f"""
WITH l AS (
  SELECT DISTINCT 'train' AS split, sample_id, {strip_sql('image_link')} AS url
  FROM train_products WHERE image_link IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'test', sample_id, {strip_sql('image_link')} FROM test_products WHERE image_link IS NOT NULL
)
SELECT split, sample_id, url FROM l
WHERE (starts_with(url, 'http://') OR starts_with(url, 'https://'))
  AND (regexp_matches(lower(url), '\\.(jpg|jpeg|png|gif|bmp|webp)$')
       OR regexp_matches(lower(url), 'image|img|photo|pic'))
"""

EXTRACT_ATTRIBUTES_SQL = f"""
SELECT 'train' AS split, sample_id, {model_attributes_sql('catalog_content')} FROM {DISTINCT_TRAIN}
UNION ALL
SELECT 'test' AS split, sample_id, {model_attributes_sql('catalog_content')} FROM {DISTINCT_TEST}
"""


def _split_tokens_sql(list_name: str, min_len: int, select: str = "{t} AS tokens") -> str:
    t = tokens_sql("catalog_content", "[a-z0-9]+", min_len)
    cols = select.format(t=t)
    return (f"SELECT 'train' AS split, sample_id, {cols} FROM {DISTINCT_TRAIN}, {stop_list_sql(list_name)} "
            f"UNION ALL SELECT 'test' AS split, sample_id, {cols} FROM {DISTINCT_TEST}, {stop_list_sql(list_name)}")


TOKENIZE_CATALOG_SQL = _split_tokens_sql("model", 2)

TOKENIZE_KEEP_SHORT_SQL = _split_tokens_sql("short", 1)

CLEAN_CATALOG_TEXT_SQL = _split_tokens_sql("model", 2, "array_to_string({t}, ' ') AS clean_text")

_FUSED = (f"list_filter(regexp_split_to_array(regexp_replace(lower(coalesce(catalog_content, '')), "
          f"'[^a-z0-9{WHITE_SPACE_CLASS}]', '', 'g'), '{WS}+'), lambda t: t <> '' AND NOT list_contains(stop, t))")

TOKENIZE_FUSED_SQL = (
    f"SELECT 'train' AS split, sample_id, {_FUSED} AS tokens FROM {DISTINCT_TRAIN}, {stop_list_sql('english')} "
    f"UNION ALL SELECT 'test' AS split, sample_id, {_FUSED} AS tokens FROM {DISTINCT_TEST}, {stop_list_sql('english')}")

# Token occurrences of the model's training rows (text present, price in the
# 1%-99% band), with 0-based positions.
_MODEL_OCCURRENCES = f"""
kept AS ({TRIM_PRICE_OUTLIERS_SQL}), tk AS (
  SELECT t.sample_id, {tokens_sql('t.catalog_content', '[a-z0-9]+', 2)} AS tokens
  FROM {DISTINCT_TRAIN} t JOIN kept USING (sample_id), {stop_list_sql('model')}
), occ AS (
  SELECT sample_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM tk
), counted AS (
  SELECT token, count(*) AS n, min(sample_id) AS first_sample_id FROM occ GROUP BY token
), firsts AS (
  SELECT c.token, c.n, c.first_sample_id, CAST(min(o.pos) AS INTEGER) AS first_position
  FROM counted c JOIN occ o ON o.token = c.token AND o.sample_id = c.first_sample_id GROUP BY ALL
)"""

TOKEN_COUNTS_SQL = f"""
WITH {_MODEL_OCCURRENCES}
SELECT token, n, first_sample_id, first_position FROM firsts
"""

BUILD_VOCABULARY_SQL = f"""
WITH {_MODEL_OCCURRENCES}, top AS (
  SELECT * FROM firsts ORDER BY n DESC, first_sample_id, first_position LIMIT 12000
)
SELECT '<PAD>' AS token, 0 AS id, CAST(0 AS BIGINT) AS count
UNION ALL SELECT '<UNK>', 1, 0
UNION ALL SELECT token, CAST(1 + row_number() OVER (ORDER BY n DESC, first_sample_id, first_position) AS INTEGER), n
FROM top
"""

ENCODE_TOKEN_IDS_SQL = f"""
WITH vocab AS ({BUILD_VOCABULARY_SQL}), tk AS ({TOKENIZE_CATALOG_SQL}), occ AS (
  SELECT split, sample_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tk
), ids AS (
  SELECT split, sample_id, list(coalesce(vocab.id, 1) ORDER BY pos) AS l
  FROM occ LEFT JOIN vocab USING (token) GROUP BY split, sample_id
)
SELECT tk.split, tk.sample_id, CAST(list_resize(coalesce(ids.l, [])[1:150], 150, 0) AS INTEGER[]) AS encoded
FROM tk LEFT JOIN ids USING (split, sample_id)
"""
