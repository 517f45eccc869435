"""Scoring jobs with user-supplied pricing functions and networks."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import predictors as PR
from pricelens.operators.vocab import DEFAULT_MAX_LEN, DEFAULT_VOCAB_SIZE
from pricelens.plans.features import model_inputs
from pricelens.session import fresh_path, materialize, ship_package
from pricelens.sources.tables import test_rows
from pricelens.sources.writers import write_predictions_csv

SEED = 42
# Shrinkage of per-token weights toward zero: a token seen k times keeps
# k / (k + ID_SHRINK) of its mean residual.
ID_SHRINK = 10.0


def apply_price_function(spark: SparkSession, folder: str, fn: PR.PredictorFn | None = None,
                         out: str | None = None) -> DataFrame:
    """Price every test product with a per-product function (by default the
    seeded placeholder price) and write the sample_id,price CSV."""
    ship_package(spark)
    fn = fn or PR.seeded_uniform_price(seed=SEED)
    priced = PR.apply_predictor(test_rows(spark, folder, ["catalog_content", "image_link"]), fn)
    out = out or fresh_path(spark, "function_submission")
    write_predictions_csv(priced, out)
    return spark.read.schema("sample_id bigint, price double").option("header", True).csv(out)


def fit_two_branch_network(train: DataFrame, vocab_entries: int, reg: float = 0.1) -> PR.LinearTwoBranchNetwork:
    """Fit the feature layer by regularised least squares (MLlib, distributed)
    and one weight per token id as the shrunk mean residual of the rows that
    contain it.  Only the weights (bounded by feature width and vocabulary
    size) reach the driver."""
    vec = train.withColumn("_fv", array_to_vector("features"))
    lin = LinearRegression(featuresCol="_fv", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           standardization=False).fit(vec)
    resid = lin.transform(vec).withColumn("_r", F.col("label") - F.col("prediction"))
    per_id = (resid.select(F.explode("encoded").alias("id"), "_r").where(F.col("id") > 0)
              .groupBy("id").agg(F.sum("_r").alias("s"), F.count(F.lit(1)).alias("k")))
    weights = [0.0] * vocab_entries
    for r in per_id.collect():
        if 0 <= r.id < vocab_entries:
            weights[r.id] = float(r.s) / (float(r.k) + ID_SHRINK)
    return PR.LinearTwoBranchNetwork(weights, list(lin.coefficients.toArray()), lin.intercept)


def score_with_network(spark: SparkSession, folder: str, network: PR.LinearTwoBranchNetwork | None = None) -> DataFrame:
    """Score every test product with a two-input network over token-id
    sequences and scaled features.  Without a network, a linear two-branch
    network is fitted on the model's training rows first."""
    ship_package(spark)
    inputs = materialize(model_inputs(spark, folder), "model_inputs")
    if network is None:
        network = fit_two_branch_network(inputs.where("split = 'train'"), DEFAULT_VOCAB_SIZE + 2)
    feats = inputs.where("split = 'test'")
    first = feats.select(F.size("features").alias("n")).first()
    n_features = first.n if first else 0
    net = network
    scored = PR.score_sequences(feats.select("sample_id", "encoded", "features"), lambda: net,
                                seq_len=DEFAULT_MAX_LEN, n_features=n_features)
    return scored.select("sample_id", "p_log", "price")
