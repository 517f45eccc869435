"""Prediction quality: SMAPE, log errors, calibration, model selection and
submission checks.  All are aggregates over (prediction, truth) pairs
joined by id; per-submission results are grouped by submission_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import LOG_CLAMP, clamp_log, log_target

SMAPE_EPS = 1e-5


def smape_expr(y, p, eps: float = SMAPE_EPS):
    """Per-pair SMAPE term |p - y| / ((|y| + |p|) / 2 + eps)."""
    return F.abs(p - y) / ((F.abs(y) + F.abs(p)) / 2 + F.lit(eps))


def _as_nan(c):
    """A missing price orders and compares like NaN (the largest double)."""
    return F.coalesce(c, F.lit(float("nan")))


def latest_predictions(sub: DataFrame) -> DataFrame:
    """One prediction per (submission_id, sample_id): the latest
    submitted_at, ties to the larger price (NaN or missing counts as largest)."""
    return sub.groupBy("submission_id", "sample_id").agg(
        F.max(F.struct("submitted_at", _as_nan(F.col("price")).alias("_o"), "price")).alias("_l"),
        F.min("submitted_at").alias("first_at")).select(
        "submission_id", "sample_id", F.col("_l.price").alias("price"), "first_at")


def scored_pairs(latest: DataFrame, truth: DataFrame) -> DataFrame:
    """Pairs with a non-null truth y and a non-NaN prediction p."""
    t = truth.select("sample_id", F.col("price").alias("y")).where(F.col("y").isNotNull())
    return (latest.join(t, "sample_id", "inner")
            .where(F.col("price").isNotNull() & ~F.isnan("price"))
            .select("submission_id", "sample_id", "y", F.col("price").alias("p")))


def smape_by_submission(latest: DataFrame, truth: DataFrame) -> DataFrame:
    pairs = scored_pairs(latest, truth)
    scored = pairs.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        (100 * F.avg(smape_expr(F.col("y"), F.col("p")))).alias("smape"))
    ids = latest.groupBy("submission_id").agg(F.count(F.lit(1)).alias("_ids"))
    return scored.join(ids, "submission_id").select(
        "submission_id", F.col("n_pairs").cast("bigint").alias("n_pairs"),
        (F.col("_ids") - F.col("n_pairs")).cast("bigint").alias("n_unscored"), "smape")


def log_errors_by_submission(latest: DataFrame, truth: DataFrame) -> DataFrame:
    d = log_target(F.col("p")) - log_target(F.col("y"))
    return scored_pairs(latest, truth).groupBy("submission_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"), F.avg(F.abs(d)).alias("mae"), F.avg(d * d).alias("mse"))


def fit_calibration(pairs: DataFrame, by: list[str], x, y) -> DataFrame:
    """Least-squares line y = a x + b per group; constant x gives a = 0 and
    b = mean(y)."""
    g = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.regr_slope(y, x).alias("_a"), F.regr_intercept(y, x).alias("_b"),
        F.regr_sxx(y, x).alias("_sxx"), F.avg(y).alias("_my"))
    const = F.col("_sxx").isNull() | (F.col("_sxx") == 0)
    return g.select(*by, "n_pairs",
                    F.when(const, F.lit(0.0)).otherwise(F.col("_a")).alias("a"),
                    F.when(const, F.col("_my")).otherwise(F.col("_b")).alias("b"))


def calibration_pairs(latest: DataFrame, truth: DataFrame) -> DataFrame:
    """x = clamped log prediction, y = log truth, per scored pair."""
    pairs = scored_pairs(latest, truth)
    x = F.least(F.greatest(log_target(F.col("p")), F.lit(-LOG_CLAMP)), F.lit(LOG_CLAMP))
    return pairs.select("submission_id", "sample_id", "y", "p", x.alias("x"), log_target(F.col("y")).alias("ly"))


def apply_calibration(pred: DataFrame, a: float, b: float, price: str = "price") -> DataFrame:
    """price = exp(a x + b) - 1 with x the clamped log prediction (NaN -> 0)."""
    p = F.col(price)
    lx = F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(log_target(p))
    x = clamp_log(lx)
    return pred.withColumn(price, F.expm1(F.lit(a) * x + F.lit(b)))


def rank_candidates(scores: DataFrame) -> DataFrame:
    """rank 1 for the lowest smape; ties by earliest time, then id."""
    w = Window.orderBy("smape", "candidate_time", "submission_id")  # one row per candidate
    return scores.select("submission_id", "smape", F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("is_best", F.col("rank") == 1)


def validate(sub: DataFrame, test_ids: DataFrame) -> DataFrame:
    """Per submission: missing, unknown and duplicated ids and bad prices."""
    n_test = test_ids.agg(F.count(F.lit(1)).alias("n_test_ids"))
    per_id = sub.groupBy("submission_id", "sample_id").agg(F.count(F.lit(1)).alias("_n"))
    known = test_ids.select("sample_id").withColumn("_known", F.lit(True))
    flagged = per_id.join(known, "sample_id", "left")
    counts = flagged.groupBy("submission_id").agg(
        F.count_if(F.col("_known").isNotNull()).alias("_known_ids"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        F.count_if(F.col("_n") >= 2).alias("n_duplicated"))
    p = F.col("price")
    bad = p.isNull() | F.isnan(p) | (F.abs(p) == F.lit(float("inf"))) | (p <= 0)
    bad_rows = sub.groupBy("submission_id").agg(F.count_if(bad).alias("n_bad_price"))
    out = counts.join(bad_rows, "submission_id").crossJoin(F.broadcast(n_test))
    n_missing = F.col("n_test_ids") - F.col("_known_ids")
    return out.select(
        "submission_id", F.col("n_test_ids").cast("bigint").alias("n_test_ids"),
        n_missing.cast("bigint").alias("n_missing"), F.col("n_unknown").cast("bigint").alias("n_unknown"),
        F.col("n_duplicated").cast("bigint").alias("n_duplicated"),
        F.col("n_bad_price").cast("bigint").alias("n_bad_price"),
        ((n_missing == 0) & (F.col("n_unknown") == 0) & (F.col("n_duplicated") == 0)
         & (F.col("n_bad_price") == 0)).alias("valid"))


def duplicate_predictions(sub: DataFrame) -> DataFrame:
    """(submission_id, sample_id) with two or more rows; NaN and missing
    prices count as one value."""
    return sub.groupBy("submission_id", "sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(_as_nan(F.col("price"))).alias("n_prices"),
        F.max(F.struct("submitted_at", _as_nan(F.col("price")).alias("_o"), "price")).alias("_l"),
    ).where(F.col("n_rows") >= 2).select(
        "submission_id", "sample_id", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_prices").cast("bigint").alias("n_prices"), F.col("_l.price").alias("last_price"))
