"""Exploratory profile of a catalog: shape, missing values, distributions,
text statistics, correlations and price bands.

Charts are expressed as the tables behind them (histogram counts, box-plot
statistics, grid counts).  Every operator is a few aggregates: partial
aggregation runs map-side, and only bounded results (per column, per bin,
per group) reach a single task.  Quantiles come from the exact two-level
operator in :mod:`pricelens.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.ranking import exact_quantiles, global_row_number, quantile_columns

LENGTH_BIN_LABELS = ["Very Short", "Short", "Medium", "Long", "Very Long"]
# Right-closed price bands: (0,10], (10,50], (50,100], (100,500], above 500.
PRICE_BAND_EDGES = [0.0, 10.0, 50.0, 100.0, 500.0]
PRICE_BAND_LABELS = ["0-10", "10-50", "50-100", "100-500", "500+"]


def _spark(df: DataFrame):
    return df.sparkSession


def _labels_df(df: DataFrame, labels: Sequence[str], index_name: str, label_name: str) -> DataFrame:
    rows = [(i, lab) for i, lab in enumerate(labels)]
    schema = T.StructType([T.StructField(index_name, T.IntegerType()), T.StructField(label_name, T.StringType())])
    return _spark(df).createDataFrame(rows, schema)


# ---------------------------------------------------------------- shape

def table_overview(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """One row per column: position, SQL type, non-null count, table totals.
    ``schema`` gives the types to report where ``df`` holds stand-ins."""
    fields = (schema or df.schema).fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "_n").select(
        "e.column_name", F.col("e.position").cast("int").alias("position"), "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("_n").cast("bigint").alias("n_rows"), F.lit(len(fields)).cast("int").alias("n_columns"))


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column, most missing first (ties by
    column position)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(f.name).isNull()).alias(f"_m{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("pos"), F.col(f"_m{i}").alias("n_missing"))
               for i, f in enumerate(fields)]
    long = counts.select(F.explode(F.array(*entries)).alias("e"), "_n").select("e.*", "_n")
    # The window sees one row per column: a bounded, single-partition rank.
    w = Window.orderBy(F.desc("n_missing"), "pos")
    return long.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.coalesce(F.try_divide(F.col("n_missing") * 100.0, F.col("_n")), F.lit(0.0)).alias("pct_missing"))


def missingness_map(df: DataFrame, order_col: str, blocks: int = 100) -> DataFrame:
    """Missing rate per block of rows (rows numbered 1..n in ``order_col``
    order; row r is in block floor((r-1) * blocks / n)) and column."""
    fields = [f.name for f in df.schema.fields]
    numbered = global_row_number(df, order_col, name="_r")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    with_block = numbered.crossJoin(F.broadcast(total)).withColumn(
        "block", F.floor((F.col("_r") - 1) * blocks / F.col("_n")).cast("int"))
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.avg(F.col(c).isNull().cast("double")).alias(f"_m{i}") for i, c in enumerate(fields)]
    per_block = with_block.groupBy("block").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_rate"))
               for i, c in enumerate(fields)]
    return per_block.select("block", "n_rows", F.explode(F.array(*entries)).alias("e")).select(
        "block", "e.column_name", F.col("n_rows").cast("bigint").alias("n_rows"), "e.missing_rate")


# ---------------------------------------------------------------- distributions

def _long_measures(df: DataFrame, measures: dict) -> DataFrame:
    """Unpivot named numeric expressions into (measure, value)."""
    entries = [F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("value"))
               for name, expr in measures.items()]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.measure", "e.value")


def describe_numeric(df: DataFrame, measures: dict) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per measure; NULLs ignored."""
    long = _long_measures(df, measures).where(F.col("value").isNotNull())
    basic = long.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = quantile_columns(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["measure"])
    order = _labels_df(df, list(measures), "_pos", "measure")
    return (
        order.join(basic, "measure", "left").join(quart, "measure", "left")
        .select("measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                "min", "q25", "q50", "q75", "max")
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest by code
    point) and its frequency for each string column."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").cast("binary").alias("bin"), F.col("value").alias("v"))).alias("top"))
    order = _labels_df(df, list(cols), "_pos", "column_name")
    return order.join(stats, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("top.v").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq"))


def quantile_profile(df: DataFrame, col: str) -> DataFrame:
    """min, max, interquartile range and the nine deciles, in long form."""
    probs = [0.25, 0.75] + [k / 10 for k in range(1, 10)]
    names = ["q25", "q75"] + [f"p{k * 10}" for k in range(1, 10)]
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = quantile_columns(vals, "v", probs, names)
    mm = vals.agg(F.min("v").alias("min"), F.max("v").alias("max"), F.count("v").alias("_n"))
    stats = [("min", F.col("min")), ("max", F.col("max")), ("iqr", F.col("q75") - F.col("q25"))] + [
        (f"p{k * 10}", F.col(f"p{k * 10}")) for k in range(1, 10)]
    entries = [F.struct(F.lit(s).alias("stat"), e.alias("value")) for s, e in stats]
    return mm.crossJoin(q).where(F.col("_n") > 0).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _range_table(long: DataFrame, by: str = "measure") -> DataFrame:
    """Per group: the histogram range [lo, hi], widened by 0.5 each way when
    constant."""
    return long.groupBy(by).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx")).select(
        by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))


def _edge(lo, hi, b, bins: int):
    """Bin edge b of ``bins`` equal-width bins; the last edge is hi exactly."""
    w = (hi - lo) / F.lit(float(bins))
    return F.when(b >= bins, hi).otherwise(b * w + lo)


def _bin_index(x, lo, hi, bins: int):
    """Equal-width bin of x in [lo, hi]: left-closed bins, the last one
    closed on both sides, decided against the edges themselves."""
    raw = F.floor((x - lo) / (hi - lo) * F.lit(float(bins)))
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    down = F.when(x < _edge(lo, hi, b0, bins), b0 - 1).otherwise(b0)
    up = F.when((x >= _edge(lo, hi, down + 1, bins)) & (down != bins - 1), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, measures: dict, bins: int = 50) -> DataFrame:
    """Equal-width counts over [min, max] per measure, empty bins kept.
    Range and bin list are tiny tables; only the counts are aggregated."""
    long = _long_measures(df, measures).where(F.col("value").isNotNull())
    ranges = _range_table(long)
    counted = (
        long.join(F.broadcast(ranges), "measure")
        .withColumn("bin", _bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
        .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = ranges.select("measure", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counted, ["measure", "bin"], "left")
        .select("measure", F.col("bin").cast("int").alias("bin"),
                _edge(F.col("_lo"), F.col("_hi"), F.col("bin"), bins).alias("lo"),
                _edge(F.col("_lo"), F.col("_hi"), F.col("bin") + 1, bins).alias("hi"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def scatter_density(df: DataFrame, pairs: dict, y, bins: int = 50) -> DataFrame:
    """Counts on a bins x bins grid for each (x, y) pair; each axis is binned
    over its own [min, max] like :func:`histogram`.  Only occupied cells."""
    entries = [F.struct(F.lit(name).alias("pair"), x.cast("double").alias("x"), y.cast("double").alias("y"))
               for name, x in pairs.items()]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    rx = _range_table(long.select("pair", F.col("x").alias("value")), "pair").select(
        "pair", F.col("_lo").alias("_xlo"), F.col("_hi").alias("_xhi"))
    ry = _range_table(long.select("pair", F.col("y").alias("value")), "pair").select(
        "pair", F.col("_lo").alias("_ylo"), F.col("_hi").alias("_yhi"))
    return (
        long.join(F.broadcast(rx), "pair").join(F.broadcast(ry), "pair")
        .select("pair", _bin_index(F.col("x"), F.col("_xlo"), F.col("_xhi"), bins).alias("bx"),
                _bin_index(F.col("y"), F.col("_ylo"), F.col("_yhi"), bins).alias("by"))
        .groupBy("pair", "bx", "by").agg(F.count(F.lit(1)).alias("n"))
    )


def cut_equal_width(df: DataFrame, col: str, bins: int = 5, labels: Sequence[str] = LENGTH_BIN_LABELS,
                    index_name: str = "bin_index", label_name: str = "length_bin") -> DataFrame:
    """Equal-width right-closed bins over [min, max] with the minimum in the
    first bin: the index is the number of inner edges strictly below x.
    A constant column lands in the middle bin."""
    mm = df.agg(F.min(col).alias("_mn"), F.max(col).alias("_mx"))
    x = F.col(col)
    width = (F.col("_mx") - F.col("_mn")) / F.lit(float(bins))
    below = None
    for k in range(1, bins):
        term = F.when(x > F.col("_mn") + width * k, 1).otherwise(0)
        below = term if below is None else below + term
    idx = F.when(F.col("_mn") == F.col("_mx"), F.lit(bins // 2)).otherwise(below).cast("int")
    label = F.element_at(F.array(*[F.lit(lab) for lab in labels]), idx + 1)
    return (df.crossJoin(F.broadcast(mm)).withColumn(index_name, idx)
            .withColumn(label_name, label).drop("_mn", "_mx"))


def grouped_price_stats(binned: DataFrame, group: str, price: str, labels_df: DataFrame) -> DataFrame:
    """n, mean, median and sample std of ``price`` per group, every label kept."""
    priced = binned.where(F.col(price).isNotNull())
    basic = priced.groupBy(group).agg(
        F.count(price).alias("n"), F.avg(price).alias("mean_price"), F.stddev_samp(price).alias("std_price"))
    med = quantile_columns(priced, price, [0.5], ["median_price"], by=[group])
    return labels_df.join(basic, group, "left").join(med, group, "left")


def price_by_length_bin(binned: DataFrame, price: str = "price") -> DataFrame:
    labels = _labels_df(binned, LENGTH_BIN_LABELS, "bin_index", "length_bin")
    stats = grouped_price_stats(binned.select("bin_index", price), "bin_index", price, labels)
    n = F.coalesce(F.col("n"), F.lit(0))
    return stats.select(
        "bin_index", "length_bin", n.cast("bigint").alias("n"), "mean_price", "median_price",
        F.when(n >= 2, F.col("std_price")).alias("std_price")).orderBy("bin_index")


def price_band(price: Column) -> tuple[Column, Column]:
    """Number and label of a price's right-closed band; prices of 0 or less
    are in band 5, 'none', and a missing price in no band."""
    edges = range(len(PRICE_BAND_LABELS))
    above = F.lit(0)
    for i in edges:
        above = above + (price > PRICE_BAND_EDGES[i]).cast("int")
    number = F.when(above == 0, len(PRICE_BAND_LABELS)).otherwise(above - 1)
    return number, F.get(F.array(*map(F.lit, [*PRICE_BAND_LABELS, "none"])), number)


def price_band_counts(df: DataFrame, price: str = "price") -> DataFrame:
    """Counts per right-closed price band, in band order, zeros kept."""
    band = F.when(F.col(price) > 0, price_band(F.col(price))[0])
    counts = df.select(band.cast("int").alias("band_index")).where(F.col("band_index").isNotNull()) \
        .groupBy("band_index").agg(F.count(F.lit(1)).alias("n"))
    labels = _labels_df(df, PRICE_BAND_LABELS, "band_index", "band")
    return labels.join(counts, "band_index", "left").select(
        "band_index", "band", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")).orderBy("band_index")


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box,
    and the number of values outside the whiskers, per group."""
    vals = df.select(group, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = quantile_columns(vals, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=[group])
    fenced = vals.join(q, group).withColumn("_iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("_iqr")
    high_fence = F.col("q3") + 1.5 * F.col("_iqr")
    whiskers = fenced.groupBy(group, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("whisker_high"))
    # Second pass: count values outside the whiskers (a tiny broadcast table).
    outl = vals.join(F.broadcast(whiskers.select(group, "whisker_low", "whisker_high")), group).groupBy(group).agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("n_outliers"))
    return whiskers.join(outl, group).select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint").alias("n_outliers"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in long
    form; NULL with fewer than two rows or a zero variance."""
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            aggs += [F.count_if(both).alias(f"n_{i}_{j}"),
                     F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy_{i}_{j}"),
                     F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx_{i}_{j}"),
                     F.regr_syy(F.col(y), F.col(x)).alias(f"syy_{i}_{j}")]
            pairs.append((i, j))
    stats = df.agg(*aggs)
    entries = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if i <= j else (j, i)
            n = F.col(f"n_{a}_{b}")
            sxx, syy, sxy = F.col(f"sxx_{a}_{b}"), F.col(f"syy_{a}_{b}"), F.col(f"sxy_{a}_{b}")
            ok = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy))
            entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.cast("bigint").alias("n"),
                                    F.when(ok, r).alias("r")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def text_stats(df: DataFrame, n_chars: str = "n_chars", n_words: str = "n_words") -> DataFrame:
    """Count, mean/min/max characters and mean words of the given texts."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_texts"), F.avg(n_chars).alias("mean_chars"),
        F.min(n_chars).cast("int").alias("min_chars"), F.max(n_chars).cast("int").alias("max_chars"),
        F.avg(n_words).alias("mean_words"))


def exact_deciles(df: DataFrame, col: str) -> DataFrame:
    """Exact deciles in long form (q, value); helper for comparisons."""
    return exact_quantiles(df, col, [k / 10 for k in range(1, 10)]).select("q", "value")
