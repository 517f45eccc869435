"""Exact order statistics without funnelling a column through one task.

Spark's ``percentile`` aggregate is exact but merges every distinct value of
a group into a single buffer, and an unpartitioned window sorts a whole
table in one task.  The operators here use a two-level scheme instead:

1. Cut the value range into buckets whose boundaries are approximate
   quantiles (a bounded array, broadcast to every task).
2. Count rows per bucket (a tiny table) and turn the counts into running
   offsets.
3. Rank inside each bucket with a window partitioned by the bucket, then
   add the bucket's offset.

Every bucket holds about 1/B of the distinct values, so the work spreads
over B tasks, and a value repeated by a third of all rows collapses into a
single counted row before any shuffle.  The results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
_APPROX_ACCURACY = 10000


def seeded_hash(seed, key) -> Column:
    """Deterministic pseudo-random 32-bit integer from a seed and a key: the
    first eight hex digits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _bucketed(df: DataFrame, value: str, n_buckets: int, by: Sequence[str]) -> DataFrame:
    """Add ``_bucket``: the number of approximate-quantile boundaries strictly
    below the value.  Boundaries come from one bounded aggregate."""
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    fracs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.agg(
        F.percentile_approx(F.col(value).cast("double"), fracs, _APPROX_ACCURACY).alias("_bounds")
    )
    joined = df.crossJoin(F.broadcast(bounds))
    v = F.col(value).cast("double")
    bucket = F.size(F.filter(F.coalesce(F.col("_bounds"), F.array().cast("array<double>")), lambda b: b < v))
    return joined.withColumn("_bucket", bucket).drop("_bounds")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles at rank (n-1)q, like pandas/NumPy's
    default and DuckDB's quantile_cont.

    Returns ``by..., q, value, n`` with one row per group and probability;
    NULL values are ignored and groups without values give no rows.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    bucketed = _bucketed(counts, "_v", n_buckets, by)

    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("_c").alias("_bt"))
    w_prev = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bt").over(w_prev), F.lit(0)).alias("_before"),
        F.sum("_bt").over(w_all).alias("_n"),
    )
    w_in = Window.partitionBy(*by, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        bucketed.join(offsets, on=[*by, "_bucket"], how="inner")
        .withColumn("_end", F.col("_before") + F.sum("_c").over(w_in))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )
    qs = F.array(*[F.lit(p) for p in probs])
    exploded = ranked.select(*by, "_v", "_start", "_end", "_n", F.explode(qs).alias("q"))
    pos = (F.col("_n") - 1) * F.col("q")
    lo = F.floor(pos)
    hi = F.ceil(pos)
    hit_lo = (lo >= F.col("_start")) & (lo < F.col("_end"))
    hit_hi = (hi >= F.col("_start")) & (hi < F.col("_end"))
    picked = exploded.where(hit_lo | hit_hi).groupBy(*by, "q").agg(
        F.max(F.when(hit_lo, F.col("_v"))).alias("_a"),
        F.max(F.when(hit_hi, F.col("_v"))).alias("_b"),
        F.first("_n").alias("n"),
        F.first(pos - lo).alias("_t"),
    )
    a, b, t = F.col("_a"), F.col("_b"), F.col("_t")
    # NumPy's lerp: a + (b - a) t below t = 0.5, b - (b - a)(1 - t) above.
    interp = F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)
    return picked.select(*by, "q", F.when(a == b, a).otherwise(interp).alias("value"), "n")


def quantile_columns(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     by: Sequence[str] = (), n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles pivoted to one column per probability (``names``)."""
    by = list(by)
    long = exact_quantiles(df, value, probs, by, n_buckets)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(p)), F.col("value"))).alias(nm)
            for p, nm in zip(probs, names)]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)


def global_row_number(df: DataFrame, order_col: str, tiebreak: Sequence[str] = (),
                      name: str = "row_number", n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add a dense 1..n row number in ascending ``order_col`` (numeric), ties
    broken by ``tiebreak``.  Two-level: rows are ranked inside range buckets
    and the bucket offsets (one small table) are added."""
    bucketed = _bucketed(df, order_col, n_buckets, ())
    totals = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bt"))
    w_prev = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bt").over(w_prev), F.lit(0)).alias("_before"))
    w_in = Window.partitionBy("_bucket").orderBy(order_col, *tiebreak)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_before") + F.row_number().over(w_in)).cast("bigint"))
        .drop("_bucket", "_before")
    )
