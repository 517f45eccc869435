"""Profiling jobs over a table folder: the exploratory catalog report.

Each function takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected.  All work runs over the whole training catalog (distinct rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.attributes import profile_attributes
from pricelens.functions.prices import log_target, parse_price
from pricelens.functions.sql_text import (DISTINCT_TRAIN, log_target_sql, n_chars_sql, n_words_sql, parse_price_sql,
                                          profile_flags_sql, stop_list_sql, tokens_sql)
from pricelens.functions.text import n_chars, n_words
from pricelens.functions.text import tokenize_alpha as alpha_words
from pricelens.operators import profile as P
from pricelens.operators.ranking import global_row_number
from pricelens.operators.vocab import top_k_tokens
from pricelens.session import materialize
from pricelens.sources.tables import TRAIN_SCHEMA, read_table, stop_list, test_rows, train_rows


def _train(spark, folder, cols=None) -> DataFrame:
    return train_rows(spark, folder, cols)


def _presence(spark, folder) -> DataFrame:
    """Distinct training rows with a mark for each value that is present, so
    that counting missing values moves no text."""
    return _train(spark, folder, [F.when(F.col(c).isNotNull(), True).alias(c) for c in TRAIN_SCHEMA.names[1:]])


def _priced_text(spark, folder, measures: DataFrame | None = None) -> DataFrame:
    """Distinct training rows with text measures and the parsed price,
    written once so the report's aggregates do not rescan the texts."""
    if measures is not None:
        return measures
    return materialize(_measures(spark, folder), "measures")


def _measures(spark, folder) -> DataFrame:
    return _train(spark, folder, [
        F.col("catalog_content").isNotNull().alias("has_text"),
        n_chars("catalog_content").alias("n_chars"),
        n_words("catalog_content").alias("n_words"),
        parse_price(F.col("price")).alias("price"),
    ])


def text_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Length in code points and word count of each training product's text."""
    return _train(spark, folder, [n_chars("catalog_content").alias("n_chars"),
                                   n_words("catalog_content").alias("n_words")])


def length_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Five equal-width, right-closed text-length bins over training texts."""
    measured = _train(spark, folder, [n_chars("catalog_content").alias("n_chars")]) \
        .where(F.col("n_chars").isNotNull())
    return P.cut_equal_width(measured, "n_chars").select("sample_id", "n_chars", "bin_index", "length_bin")


def price_by_length_bin(spark: SparkSession, folder: str, measures: DataFrame | None = None) -> DataFrame:
    """Price mean, median, sample std and count per text-length bin."""
    rows = _priced_text(spark, folder, measures).where(F.col("has_text"))
    binned = P.cut_equal_width(rows.select("n_chars", "price"), "n_chars")
    return P.price_by_length_bin(binned, "price")


def price_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training products per right-closed price band, zeros kept."""
    t = _train(spark, folder, [parse_price(F.col("price")).alias("price")])
    return P.price_band_counts(t.where(F.col("price").isNotNull()), "price")


def log_price_target(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed price and the model target ln(1 + max(price, 1))."""
    t = _train(spark, folder, [parse_price(F.col("price")).alias("price")])
    return t.select("sample_id", "price", log_target(F.col("price")).alias("label"))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the training catalog: per-column type and non-null count."""
    return P.table_overview(_presence(spark, folder), TRAIN_SCHEMA)


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns ranked by missing values."""
    return P.missing_report(_presence(spark, folder))


def missingness_map(spark: SparkSession, folder: str, blocks: int = 100) -> DataFrame:
    """Missing rate per block of rows (in sample_id order) and column."""
    return P.missingness_map(_presence(spark, folder), "sample_id", blocks)


def describe_numeric(spark: SparkSession, folder: str, measures: DataFrame | None = None) -> DataFrame:
    """Count, mean, std, min, quartiles, max of price, length and word count."""
    rows = _priced_text(spark, folder, measures)
    return P.describe_numeric(rows, {"price": F.col("price"), "n_chars": F.col("n_chars"),
                                     "n_words": F.col("n_words")})


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct, most frequent value of the text columns."""
    return P.describe_categorical(_train(spark, folder), ["catalog_content", "image_link", "price"])


def price_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """min, max, IQR and deciles of the parsed training prices."""
    t = _train(spark, folder, [parse_price(F.col("price")).alias("price")])
    return P.quantile_profile(t, "price")


def price_histogram(spark: SparkSession, folder: str, bins: int = 50, measures: DataFrame | None = None) -> DataFrame:
    """Fifty equal-width bins of price, log price, length and word count."""
    rows = _priced_text(spark, folder, measures)
    lp = F.log1p(F.col("price"))
    finite_lp = F.when(~F.isnan(lp) & (F.abs(lp) != F.lit(float("inf"))), lp)
    return P.histogram(rows, {"price": F.col("price"), "log1p_price": finite_lp,
                              "n_chars": F.col("n_chars"), "n_words": F.col("n_words")}, bins)


def price_box_stats_by_length(spark: SparkSession, folder: str, measures: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics of price overall and per text-length bin."""
    rows = _priced_text(spark, folder, measures).where(F.col("has_text"))
    binned = P.cut_equal_width(rows.select("n_chars", "price"), "n_chars")
    grouped = binned.select(F.explode(F.array(F.lit("All"), F.col("length_bin"))).alias("group"), "price")
    return P.box_stats(grouped, "price", "group")


def text_length_stats(spark: SparkSession, folder: str, measures: DataFrame | None = None) -> DataFrame:
    """Mean/min/max characters and mean words over training texts."""
    rows = _priced_text(spark, folder, measures).where(F.col("has_text"))
    return P.text_stats(rows)


def price_text_correlations(spark: SparkSession, folder: str, measures: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of price, length and word count, all nine pairs."""
    rows = _priced_text(spark, folder, measures).select(
        F.col("price").alias("price"), F.col("n_chars").cast("double").alias("n_chars"),
        F.col("n_words").cast("double").alias("n_words"))
    return P.correlation_matrix(rows, ["price", "n_chars", "n_words"])


def length_price_density(spark: SparkSession, folder: str, bins: int = 50, measures: DataFrame | None = None) -> DataFrame:
    """Grid counts behind the length/price and words/price scatter plots."""
    rows = _priced_text(spark, folder, measures).where(F.col("has_text") & F.col("price").isNotNull())
    return P.scatter_density(rows, {"n_chars": F.col("n_chars"), "n_words": F.col("n_words")},
                             F.col("price"), bins)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Price deciles from a mergeable quantile sketch (rank error 1e-4 of n):
    fixed-size state per task, no sort of the prices."""
    t = _train(spark, folder, [parse_price(F.col("price")).alias("price")])
    qs = [k / 10 for k in range(1, 10)]
    est = t.agg(F.percentile_approx("price", qs, 10000).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.round((F.col("i") + 1) / 10.0, 1).alias("q"), "value")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n training rows in sample_id order.  Their ids are found
    first, so that only these rows' texts move."""
    first = _train(spark, folder, []).orderBy("sample_id").limit(n).withColumnRenamed("sample_id", "_first")
    rows = read_table(spark, folder, "train_products")
    return (rows.join(F.broadcast(first), F.col("sample_id").eqNullSafe(F.col("_first")), "left_semi")
            .dropDuplicates(["sample_id"]).orderBy("sample_id"))


def number_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 1..n row numbers of test products in sample_id order."""
    t = test_rows(spark, folder, [])
    return global_row_number(t, "sample_id").select("row_number", "sample_id")


# ---------------------------------------------------------------- attributes

def _flags(spark, folder) -> DataFrame:
    return _train(spark, folder, profile_attributes(F.col("catalog_content")))


def attribute_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Presence flags and lower-case values of weight, pack size and unit."""
    return _flags(spark, folder)


def attribute_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that state a weight, a pack size and a unit."""
    return _flags(spark, folder).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("has_weight").cast("bigint").alias("with_weight"),
        F.sum("has_pack").cast("bigint").alias("with_pack"),
        F.sum("has_unit").cast("bigint").alias("with_unit"))


def informative_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stated weights above 0 and pack sizes above 1, in long form."""
    f = _flags(spark, folder)
    entries = F.array(
        F.struct(F.lit("weight").alias("attribute"), F.col("weight_value").alias("value")),
        F.struct(F.lit("pack_size").alias("attribute"), F.col("pack_size").cast("double").alias("value")))
    long = f.select("sample_id", F.explode(entries).alias("e"))
    keep = ((F.col("e.attribute") == "weight") & (F.col("e.value") > 0)) | \
           ((F.col("e.attribute") == "pack_size") & (F.col("e.value") > 1))
    return long.where(keep).select(F.col("e.attribute").alias("attribute"), "sample_id",
                                   F.col("e.value").alias("value"))


def attribute_histograms(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of the stated weights and pack sizes; an attribute
    that no product states has none."""
    values = informative_attribute_values(spark, folder)
    found = P.histogram(values, {a: F.when(F.col("attribute") == a, F.col("value")) for a in ("weight", "pack_size")}, bins)
    return found.withColumnRenamed("measure", "attribute")


def describe_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of what texts state; the mean
    of a presence flag is the share of products that state the attribute."""
    return P.describe_numeric(_flags(spark, folder), {c: F.col(c) for c in ("has_weight", "weight_value", "has_pack", "pack_size", "has_unit")})


def top_units(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most common unit words (ties by code point), 'unknown' included."""
    counts = _flags(spark, folder).groupBy("unit_type").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "unit_type").limit(k)
    w = Window.orderBy(F.desc("n"), "unit_type")  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unit_type",
                      F.col("n").cast("bigint").alias("n"))


# ---------------------------------------------------------------- words

def tokenize_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Profiling words of each training product (letters, >= 3, no stop words)."""
    stop = stop_list(spark, folder, "profile")
    return _train(spark, folder, [alpha_words(F.col("catalog_content"), stop).alias("words")])


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent profiling words, ties by first appearance."""
    stop = stop_list(spark, folder, "profile")
    words = _train(spark, folder, [alpha_words(F.col("catalog_content"), stop).alias("tokens")])
    return top_k_tokens(words, k).select("rank", F.col("token").alias("word"), "n")


def profile_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every section of the exploratory report, by name.  The per-row text
    measures are computed and written once and shared by all sections."""
    m = _priced_text(spark, folder)
    return {
        "overview": table_overview(spark, folder),
        "missing": missing_report(spark, folder),
        "missingness_map": missingness_map(spark, folder),
        "numeric": describe_numeric(spark, folder, measures=m),
        "categorical": describe_categorical(spark, folder),
        "price_quantiles": price_quantile_profile(spark, folder),
        "histograms": price_histogram(spark, folder, measures=m),
        "box_stats": price_box_stats_by_length(spark, folder, measures=m),
        "text": text_length_stats(spark, folder, measures=m),
        "attributes": attribute_presence(spark, folder),
        "attribute_flags": describe_attributes(spark, folder),
        "attribute_histograms": attribute_histograms(spark, folder),
        "top_units": top_units(spark, folder),
        "top_words": top_words(spark, folder),
        "correlations": price_text_correlations(spark, folder, measures=m),
        "price_by_length": price_by_length_bin(spark, folder, measures=m),
        "price_bands": price_band_counts(spark, folder),
        "density": length_price_density(spark, folder, measures=m),
    }


def profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory report as one table: one row per result row of
    each section, with the section name and the row as JSON."""
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in profile_tables(spark, folder).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB, over views named like the tables) for queries whose
# result can be stated exactly; tests compare each query with its SQL.

TEXT_METRICS_SQL = f"""
SELECT sample_id, {n_chars_sql('catalog_content')} AS n_chars,
       {n_words_sql('catalog_content')} AS n_words
FROM {DISTINCT_TRAIN}
"""

TEXT_LENGTH_STATS_SQL = f"""
WITH m AS (
  SELECT {n_chars_sql('catalog_content')} AS n_chars, {n_words_sql('catalog_content')} AS n_words
  FROM {DISTINCT_TRAIN} WHERE catalog_content IS NOT NULL
)
SELECT count(*) AS n_texts, avg(n_chars) AS mean_chars, min(n_chars) AS min_chars,
       max(n_chars) AS max_chars, avg(n_words) AS mean_words
FROM m
"""

LOG_PRICE_TARGET_SQL = f"""
WITH p AS (SELECT sample_id, {parse_price_sql('price')} AS price FROM {DISTINCT_TRAIN})
SELECT sample_id, price, {log_target_sql('price')} AS label FROM p
"""

_TRAIN_COLUMNS = ["sample_id", "catalog_content", "image_link", "price"]

MISSING_REPORT_SQL = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRAIN}), per_column AS (
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, {i} AS pos, count(*) - count({c}) AS n_missing, count(*) AS n FROM t"
    for i, c in enumerate(_TRAIN_COLUMNS))}
)
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, pos) AS INTEGER) AS rank, column_name,
       n_missing, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * n_missing / n END AS pct_missing
FROM per_column
"""

_MEASURES = ["price", "n_chars", "n_words"]

PRICE_TEXT_CORRELATIONS_SQL = f"""
WITH m AS (
  SELECT {parse_price_sql('price')} AS price,
         CAST({n_chars_sql('catalog_content')} AS DOUBLE) AS n_chars,
         CAST({n_words_sql('catalog_content')} AS DOUBLE) AS n_words
  FROM {DISTINCT_TRAIN}
)
{' UNION ALL '.join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) AS n, "
    f"CASE WHEN count(*) < 2 OR var_pop({x}) = 0 OR var_pop({y}) = 0 THEN NULL ELSE corr({x}, {y}) END AS r "
    f"FROM m WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for x in _MEASURES for y in _MEASURES)}
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM {DISTINCT_TRAIN} ORDER BY sample_id LIMIT 5
"""

NUMBER_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY sample_id) AS row_number, sample_id FROM test_products
"""

LENGTH_BINS_SQL = f"""
WITH m AS (
  SELECT sample_id, {n_chars_sql('catalog_content')} AS n_chars
  FROM {DISTINCT_TRAIN} WHERE catalog_content IS NOT NULL
), e AS (
  SELECT min(n_chars) AS mn, max(n_chars) AS mx FROM m
), b AS (
  SELECT sample_id, n_chars, CAST(CASE WHEN mn = mx THEN 2 ELSE
    {' + '.join(f"CAST(n_chars > mn + (mx - mn) / 5.0 * {k} AS INTEGER)" for k in range(1, 5))}
  END AS INTEGER) AS bin_index FROM m CROSS JOIN e
)
SELECT sample_id, n_chars, bin_index,
       ['Very Short', 'Short', 'Medium', 'Long', 'Very Long'][bin_index + 1] AS length_bin
FROM b
"""

PRICE_BAND_COUNTS_SQL = f"""
WITH p AS (
  SELECT {parse_price_sql('price')} AS v FROM {DISTINCT_TRAIN}
), bands(band_index, band, lo, hi) AS (
  VALUES (0, '0-10', 0.0, 10.0), (1, '10-50', 10.0, 50.0), (2, '50-100', 50.0, 100.0),
         (3, '100-500', 100.0, 500.0), (4, '500+', 500.0, 'inf'::DOUBLE)
)
SELECT CAST(band_index AS INTEGER) AS band_index, band, count(p.v) AS n
FROM bands LEFT JOIN p ON p.v > bands.lo AND p.v <= bands.hi
GROUP BY band_index, band
"""

PRICE_BY_LENGTH_BIN_SQL = f"""
WITH m AS (
  SELECT {n_chars_sql('catalog_content')} AS n_chars, {parse_price_sql('price')} AS v
  FROM {DISTINCT_TRAIN} WHERE catalog_content IS NOT NULL
), e AS (
  SELECT min(n_chars) AS mn, max(n_chars) AS mx FROM m
), b AS (
  SELECT v, CAST(CASE WHEN mn = mx THEN 2 ELSE
    {' + '.join(f"CAST(n_chars > mn + (mx - mn) / 5.0 * {k} AS INTEGER)" for k in range(1, 5))}
  END AS INTEGER) AS bin_index FROM m CROSS JOIN e
), labels(bin_index, length_bin) AS (
  VALUES (0, 'Very Short'), (1, 'Short'), (2, 'Medium'), (3, 'Long'), (4, 'Very Long')
)
SELECT CAST(l.bin_index AS INTEGER) AS bin_index, l.length_bin, count(b.v) AS n,
       avg(b.v) AS mean_price, quantile_cont(b.v, 0.5) AS median_price, stddev_samp(b.v) AS std_price
FROM labels l LEFT JOIN b ON b.bin_index = l.bin_index
GROUP BY l.bin_index, l.length_bin
"""

PRICE_HISTOGRAM_SQL = f"""
WITH t AS (
  SELECT catalog_content, {parse_price_sql('price')} AS p FROM {DISTINCT_TRAIN}
), v AS (
  SELECT 'price' AS measure, p AS x FROM t
  UNION ALL SELECT 'log1p_price', CASE WHEN p > -1 AND isfinite(ln(1 + p)) THEN ln(1 + p) END FROM t
  UNION ALL SELECT 'n_chars', {n_chars_sql('catalog_content')} FROM t
  UNION ALL SELECT 'n_words', {n_words_sql('catalog_content')} FROM t
), x AS (
  SELECT measure, CAST(x AS DOUBLE) AS x FROM v WHERE x IS NOT NULL
), r AS (
  SELECT measure,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
  FROM x GROUP BY measure
), bins AS (
  SELECT measure, b AS bin, b * ((hi0 - lo0) / 50.0) + lo0 AS lo,
         CASE WHEN b = 49 THEN hi0 ELSE (b + 1) * ((hi0 - lo0) / 50.0) + lo0 END AS hi
  FROM r CROSS JOIN range(50) g(b)
), counted AS (
  SELECT bins.measure, bins.bin, count(*) AS n
  FROM x JOIN bins ON x.measure = bins.measure AND x.x >= bins.lo AND (x.x < bins.hi OR bins.bin = 49)
  GROUP BY bins.measure, bins.bin
)
SELECT bins.measure, CAST(bins.bin AS INTEGER) AS bin, bins.lo, bins.hi, coalesce(counted.n, 0) AS n
FROM bins LEFT JOIN counted ON counted.measure = bins.measure AND counted.bin = bins.bin
"""

ATTRIBUTE_FLAGS_SQL = f"""
SELECT sample_id, {profile_flags_sql('catalog_content')} FROM {DISTINCT_TRAIN}
"""

ATTRIBUTE_PRESENCE_SQL = f"""
WITH f AS (SELECT {profile_flags_sql('catalog_content')} FROM {DISTINCT_TRAIN})
SELECT count(*) AS n_rows, CAST(sum(has_weight) AS BIGINT) AS with_weight,
       CAST(sum(has_pack) AS BIGINT) AS with_pack, CAST(sum(has_unit) AS BIGINT) AS with_unit
FROM f
"""

TOP_UNITS_SQL = f"""
WITH f AS (SELECT {profile_flags_sql('catalog_content')} FROM {DISTINCT_TRAIN}),
c AS (SELECT unit_type, count(*) AS n FROM f GROUP BY unit_type)
SELECT CAST(row_number() OVER (ORDER BY n DESC, unit_type) AS INTEGER) AS rank, unit_type, n
FROM c ORDER BY n DESC, unit_type LIMIT 10
"""

_DECILES = [k / 10 for k in range(1, 10)]

PRICE_QUANTILE_PROFILE_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT {parse_price_sql('price')} AS v FROM {DISTINCT_TRAIN}) WHERE v IS NOT NULL
), s AS (
  SELECT count(*) AS n, min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q25,
         quantile_cont(v, 0.75) AS q75, quantile_cont(v, {_DECILES}) AS qs
  FROM v
)
SELECT 'min' AS stat, mn AS value FROM s WHERE n > 0
UNION ALL SELECT 'max', mx FROM s WHERE n > 0
UNION ALL SELECT 'iqr', q75 - q25 FROM s WHERE n > 0
UNION ALL SELECT 'p' || CAST(10 * i AS VARCHAR), qs[i] FROM s, range(1, 10) AS t(i) WHERE n > 0
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH m AS (
  SELECT {parse_price_sql('price')} AS price,
         CAST({n_chars_sql('catalog_content')} AS DOUBLE) AS n_chars,
         CAST({n_words_sql('catalog_content')} AS DOUBLE) AS n_words
  FROM {DISTINCT_TRAIN}
)
{' UNION ALL '.join(
    f"SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) < 2 THEN NULL ELSE stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c}) AS max FROM m"
    for c in _MEASURES)}
"""

MISSINGNESS_MAP_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (ORDER BY sample_id) AS r, count(*) OVER () AS n FROM {DISTINCT_TRAIN}
), b AS (
  SELECT *, CAST((r - 1) * 100 // n AS INTEGER) AS block FROM t
)
{' UNION ALL '.join(
    f"SELECT block, '{c}' AS column_name, count(*) AS n_rows, "
    f"(count(*) - count({c})) / count(*) AS missing_rate FROM b GROUP BY block"
    for c in _TRAIN_COLUMNS)}
"""

INFORMATIVE_ATTRIBUTE_VALUES_SQL = f"""
WITH f AS (SELECT sample_id, {profile_flags_sql('catalog_content')} FROM {DISTINCT_TRAIN})
SELECT 'weight' AS attribute, sample_id, weight_value AS value FROM f WHERE weight_value > 0
UNION ALL
SELECT 'pack_size' AS attribute, sample_id, CAST(pack_size AS DOUBLE) AS value FROM f WHERE pack_size > 1
"""

DESCRIBE_CATEGORICAL_SQL = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRAIN})
{' UNION ALL '.join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, "
    f"(SELECT count({c}) FROM t) AS count, (SELECT count(DISTINCT {c}) FROM t) AS n_distinct) "
    f"LEFT JOIN (SELECT {c} AS top, count(*) AS freq FROM t WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY freq DESC, top LIMIT 1) ON true"
    for c in ["catalog_content", "image_link", "price"])}
"""

PRICE_BOX_STATS_BY_LENGTH_SQL = f"""
WITH binned AS ({LENGTH_BINS_SQL}), priced AS (
  SELECT b.length_bin, p.price FROM binned b
  JOIN (SELECT sample_id, {parse_price_sql('price')} AS price FROM {DISTINCT_TRAIN}) p USING (sample_id)
  WHERE p.price IS NOT NULL
), g AS (
  SELECT 'All' AS "group", price FROM priced UNION ALL SELECT length_bin, price FROM priced
), q AS (
  SELECT "group", count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM g GROUP BY "group"
), w AS (
  SELECT q.*, (SELECT min(price) FROM g WHERE g."group" = q."group" AND price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         (SELECT max(price) FROM g WHERE g."group" = q."group" AND price <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q
)
SELECT w."group", n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM g WHERE g."group" = w."group" AND (price < whisker_low OR price > whisker_high)) AS n_outliers
FROM w
"""

TOKENIZE_ALPHA_SQL = f"""
SELECT sample_id, {tokens_sql('catalog_content', '[a-z]+', 3)} AS words
FROM {DISTINCT_TRAIN}, {stop_list_sql('profile')}
"""

TOP_WORDS_SQL = f"""
WITH w AS ({TOKENIZE_ALPHA_SQL}), occ AS (
  SELECT sample_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM w
), c AS (
  SELECT word, count(*) AS n, min(sample_id) AS first_id FROM occ GROUP BY word
), f AS (
  SELECT c.word, c.n, c.first_id, min(o.pos) AS first_pos
  FROM c JOIN occ o ON o.word = c.word AND o.sample_id = c.first_id GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_id, first_pos) AS INTEGER) AS rank, word, n
FROM f ORDER BY n DESC, first_id, first_pos LIMIT 20
"""

LENGTH_PRICE_DENSITY_SQL = f"""
WITH t AS (
  SELECT CAST({n_chars_sql('catalog_content')} AS DOUBLE) AS n_chars,
         CAST({n_words_sql('catalog_content')} AS DOUBLE) AS n_words, {parse_price_sql('price')} AS price
  FROM {DISTINCT_TRAIN} WHERE catalog_content IS NOT NULL
), v AS (
  SELECT row_number() OVER () AS rid, pair, x, price AS y FROM (
    SELECT 'n_chars' AS pair, n_chars AS x, price FROM t WHERE price IS NOT NULL
    UNION ALL SELECT 'n_words', n_words, price FROM t WHERE price IS NOT NULL)
), axes AS (
  SELECT pair, 'x' AS axis, x AS value, rid FROM v UNION ALL SELECT pair, 'y', y, rid FROM v
), r AS (
  SELECT pair, axis,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0
  FROM axes GROUP BY pair, axis
), bins AS (
  SELECT pair, axis, b AS bin, b * ((hi0 - lo0) / 50.0) + lo0 AS lo,
         CASE WHEN b = 49 THEN hi0 ELSE (b + 1) * ((hi0 - lo0) / 50.0) + lo0 END AS hi
  FROM r CROSS JOIN range(50) g(b)
), placed AS (
  SELECT axes.pair, axes.axis, axes.rid, bins.bin FROM axes JOIN bins
    ON axes.pair = bins.pair AND axes.axis = bins.axis
   AND axes.value >= bins.lo AND (axes.value < bins.hi OR bins.bin = 49)
)
SELECT px.pair, CAST(px.bin AS INTEGER) AS bx, CAST(py.bin AS INTEGER) AS by, count(*) AS n
FROM placed px JOIN placed py ON px.rid = py.rid AND px.axis = 'x' AND py.axis = 'y'
GROUP BY px.pair, px.bin, py.bin
"""

TABLE_OVERVIEW_SQL = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRAIN}), counts AS (
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) AS n_rows FROM t"
                    for c in _TRAIN_COLUMNS)}
), types AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
         CAST(count(*) OVER () AS INTEGER) AS n_columns
  FROM information_schema.columns WHERE table_name = 'train_products'
)
SELECT column_name, position, data_type, non_null, n_rows, n_columns FROM types JOIN counts USING (column_name)
"""
