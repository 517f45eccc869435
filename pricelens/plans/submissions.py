"""Submission jobs: scoring validation submissions, calibration, model
selection, output checks and a random baseline."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.prices import inverse_target, parse_price
from pricelens.functions.sql_text import DISTINCT_TRAIN, bad_price_sql, is_nan_sql, log_target_sql, parse_price_sql
from pricelens.operators import metrics as M
from pricelens.operators.ranking import seeded_hash
from pricelens.session import fresh_path
from pricelens.sources.tables import read_table, test_rows, train_rows
from pricelens.sources.writers import write_predictions_csv

SEED = 42


def _latest(spark, folder) -> DataFrame:
    return M.latest_predictions(read_table(spark, folder, "submissions"))


def _truth(spark, folder) -> DataFrame:
    return train_rows(spark, folder, [parse_price(F.col("price")).alias("price")])


def submission_smape(spark: SparkSession, folder: str) -> DataFrame:
    """SMAPE of each submission against the parsed training prices."""
    return M.smape_by_submission(_latest(spark, folder), _truth(spark, folder))


def submission_log_errors(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and MSE on log prices per submission."""
    return M.log_errors_by_submission(_latest(spark, folder), _truth(spark, folder))


def fit_price_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares calibration line per validation submission."""
    pairs = M.calibration_pairs(_latest(spark, folder), _truth(spark, folder))
    return M.fit_calibration(pairs, ["submission_id"], F.col("x"), F.col("ly"))


def calibrate_submission(spark: SparkSession, folder: str, fit_on: str = "val-gbt-01",
                         apply_to: str = "test-gbt-01", report: str | None = None) -> DataFrame:
    """Prices of ``apply_to`` calibrated with the line fitted on ``fit_on``.
    The SMAPE of ``fit_on`` before and after calibration is written as a
    JSON report."""
    latest = _latest(spark, folder)
    truth = _truth(spark, folder)
    pairs = M.calibration_pairs(latest.where(F.col("submission_id") == fit_on), truth)
    line = M.fit_calibration(pairs, ["submission_id"], F.col("x"), F.col("ly")).first()
    a, b = (line.a, line.b) if line is not None else (1.0, 0.0)
    target = latest.where(F.col("submission_id") == apply_to).select("sample_id", "price")
    out = M.apply_calibration(target, a, b)
    before = M.smape_by_submission(latest.where(F.col("submission_id") == fit_on), truth).first()
    calibrated_fit = M.apply_calibration(latest.where(F.col("submission_id") == fit_on), a, b)
    after = M.smape_by_submission(calibrated_fit, truth).first()
    doc = {"fit_on": fit_on, "apply_to": apply_to, "a": a, "b": b,
           "smape_before": before.smape if before else None, "smape_after": after.smape if after else None}
    report = report or fresh_path(spark, "calibration_report")
    spark.createDataFrame([(json.dumps(doc),)], "report string").coalesce(1).write.mode("overwrite").text(report)
    return out


def select_best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates ranked by SMAPE; the earliest wins a tie."""
    latest = _latest(spark, folder)
    scores = M.smape_by_submission(latest, _truth(spark, folder))
    times = read_table(spark, folder, "submissions").groupBy("submission_id").agg(
        F.min("submitted_at").alias("candidate_time"))
    return M.rank_candidates(scores.join(times, "submission_id"))


def validate_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Output-rule violations per submission."""
    return M.validate(read_table(spark, folder, "submissions"), test_rows(spark, folder, []))


def inverse_log_price(spark: SparkSession, folder: str) -> DataFrame:
    """Safe inverse of the log target on stand-in outputs z = price / 10."""
    sub = read_table(spark, folder, "submissions")
    z = F.col("price") / 10
    return sub.select("submission_id", "sample_id", "submitted_at", z.alias("z"),
                      inverse_target(z).alias("price_out"))


def submission_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ids predicted more than once within a submission."""
    return M.duplicate_predictions(read_table(spark, folder, "submissions"))


def random_price_baseline(spark: SparkSession, folder: str, lo: float = 5.0, hi: float = 500.0,
                          seed: int = SEED, out: str | None = None) -> DataFrame:
    """A uniform random price in [lo, hi] per test product, seeded by id;
    written as a headered sample_id,price CSV."""
    ids = test_rows(spark, folder, [])
    u = seeded_hash(seed, "sample_id").cast("double") / F.lit(float(2 ** 32))
    pred = ids.select("sample_id", F.round(F.lit(lo) + F.lit(hi - lo) * u, 2).alias("price"))
    out = out or fresh_path(spark, "baseline")
    write_predictions_csv(pred, out)
    return spark.read.schema("sample_id bigint, price double").option("header", True).csv(out)


# Reference SQL (DuckDB, over views named like the tables) for queries whose
# result can be stated exactly; tests compare each query with its SQL.

# Latest row per (submission_id, sample_id), ties to the larger price with a
# NaN or missing price counted as the largest; pairs with the parsed truth.
_PAIRS = f"""
latest AS (
  SELECT submission_id, sample_id, price AS p FROM (
    SELECT *, row_number() OVER (
      PARTITION BY submission_id, sample_id
      ORDER BY submitted_at DESC, coalesce(price, 'NaN'::DOUBLE) DESC) AS rn
    FROM submissions) WHERE rn = 1
), truth AS (
  SELECT sample_id, {parse_price_sql('price')} AS y FROM {DISTINCT_TRAIN}
), pairs AS (
  SELECT l.submission_id, l.sample_id, l.p, t.y,
         {log_target_sql('l.p')} AS lp, {log_target_sql('t.y')} AS ly
  FROM latest l JOIN truth t USING (sample_id)
  WHERE t.y IS NOT NULL AND l.p IS NOT NULL AND NOT {is_nan_sql('l.p')}
)"""

SUBMISSION_SMAPE_SQL = f"""
WITH {_PAIRS}, ids AS (
  SELECT submission_id, count(*) AS n_ids FROM latest GROUP BY submission_id
)
SELECT s.submission_id, s.n_pairs, i.n_ids - s.n_pairs AS n_unscored, s.smape
FROM (SELECT submission_id, count(*) AS n_pairs,
             100 * avg(abs(p - y) / ((abs(y) + abs(p)) / 2 + 0.00001)) AS smape
      FROM pairs GROUP BY submission_id) s
JOIN ids i USING (submission_id)
"""

SUBMISSION_LOG_ERRORS_SQL = f"""
WITH {_PAIRS}
SELECT submission_id, count(*) AS n_pairs, avg(abs(lp - ly)) AS mae,
       avg((lp - ly) * (lp - ly)) AS mse
FROM pairs GROUP BY submission_id
"""

FIT_PRICE_CALIBRATION_SQL = f"""
WITH {_PAIRS}, xy AS (
  SELECT submission_id, least(greatest(lp, -20.0), 20.0) AS x, ly AS y FROM pairs
)
SELECT submission_id, count(*) AS n_pairs,
       CASE WHEN min(x) = max(x) THEN 0.0 ELSE regr_slope(y, x) END AS a,
       CASE WHEN min(x) = max(x) THEN avg(y) ELSE regr_intercept(y, x) END AS b
FROM xy GROUP BY submission_id
"""

VALIDATE_SUBMISSION_SQL = f"""
WITH ids AS (
  SELECT DISTINCT sample_id FROM test_products
), n AS (
  SELECT count(*) AS n_test_ids FROM ids
), per_id AS (
  SELECT submission_id, sample_id, count(*) AS n FROM submissions GROUP BY ALL
), counts AS (
  SELECT p.submission_id,
         count(*) FILTER (WHERE i.sample_id IS NULL) AS n_unknown,
         count(*) FILTER (WHERE i.sample_id IS NOT NULL) AS n_known,
         count(*) FILTER (WHERE p.n >= 2) AS n_duplicated
  FROM per_id p LEFT JOIN ids i USING (sample_id) GROUP BY p.submission_id
), bad AS (
  SELECT submission_id,
         count(*) FILTER (WHERE {bad_price_sql('price')}) AS n_bad_price
  FROM submissions GROUP BY submission_id
)
SELECT c.submission_id, n.n_test_ids, n.n_test_ids - c.n_known AS n_missing, c.n_unknown,
       c.n_duplicated, b.n_bad_price,
       (n.n_test_ids - c.n_known = 0 AND c.n_unknown = 0 AND c.n_duplicated = 0
        AND b.n_bad_price = 0) AS valid
FROM counts c JOIN bad b USING (submission_id) CROSS JOIN n
"""

SUBMISSION_DUPLICATES_SQL = """
SELECT submission_id, sample_id, count(*) AS n_rows, count(DISTINCT coalesce(price, 'NaN'::DOUBLE)) AS n_prices,
       first(price ORDER BY submitted_at DESC, coalesce(price, 'NaN'::DOUBLE) DESC) AS last_price
FROM submissions GROUP BY submission_id, sample_id HAVING count(*) >= 2
"""

SELECT_BEST_CANDIDATE_SQL = f"""
WITH {_PAIRS}, scores AS (
  SELECT submission_id, 100 * avg(abs(p - y) / ((abs(y) + abs(p)) / 2 + 0.00001)) AS smape
  FROM pairs GROUP BY submission_id
), times AS (
  SELECT submission_id, min(submitted_at) AS t FROM submissions GROUP BY submission_id
), ranked AS (
  SELECT s.submission_id, s.smape,
         CAST(row_number() OVER (ORDER BY s.smape, t.t, s.submission_id) AS INTEGER) AS rank
  FROM scores s JOIN times t USING (submission_id)
)
SELECT submission_id, smape, rank, rank = 1 AS is_best FROM ranked
"""

INVERSE_LOG_PRICE_SQL = f"""
WITH z AS (SELECT submission_id, sample_id, submitted_at, price / 10 AS z FROM submissions)
SELECT submission_id, sample_id, submitted_at, z,
       exp(least(greatest(CASE WHEN z IS NULL OR {is_nan_sql('z')} OR isinf(z) THEN 0.0 ELSE z END,
                          -20.0), 20.0)) - 1 AS price_out
FROM z
"""
