"""User-supplied pricing functions and networks, applied in Arrow batches.

``apply_predictor`` runs a vectorised per-product function (pandas Series
in, prices out) as a pandas UDF.  ``score_sequences`` runs a two-input
network (fixed-length token ids and the scaled feature vector) with
``predict_batch_udf``, which builds the network once per Python worker and
feeds it NumPy batches.  Neither shuffles: scoring is a projection.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.prices import inverse_target

PredictorFn = Callable[[pd.Series, pd.Series, pd.Series], pd.Series]


def apply_predictor(df: DataFrame, fn: PredictorFn, out: str = "price") -> DataFrame:
    """Price every row with ``fn(sample_id, catalog_content, image_link)``."""
    @F.pandas_udf("double")
    def run(sample_id: pd.Series, text: pd.Series, link: pd.Series) -> pd.Series:
        return pd.Series(fn(sample_id, text, link), dtype="float64").reset_index(drop=True)

    return df.withColumn(out, run(F.col("sample_id"), F.col("catalog_content"), F.col("image_link")))


def seeded_uniform_price(lo: float = 5.0, hi: float = 500.0, seed: int = 42) -> PredictorFn:
    """Placeholder pricing function: a uniform price in [lo, hi] per id,
    rounded to cents, the same for an id on every run."""
    def fn(sample_id: pd.Series, text: pd.Series, link: pd.Series) -> pd.Series:
        rng = [np.random.default_rng([seed, int(i)]).uniform(lo, hi) for i in sample_id]
        return pd.Series(np.round(rng, 2))
    return fn


class LinearTwoBranchNetwork:
    """A two-input scorer: a bag-of-ids branch (one weight per token id,
    averaged over non-padding ids) plus a linear layer on the features."""

    def __init__(self, id_weights: list[float], feature_weights: list[float], bias: float):
        self.id_weights = np.asarray(id_weights, dtype=np.float64)
        self.feature_weights = np.asarray(feature_weights, dtype=np.float64)
        self.bias = float(bias)

    def __call__(self, ids: np.ndarray, feats: np.ndarray) -> np.ndarray:
        ids = ids.astype(np.int64)
        valid = (ids > 0) & (ids < len(self.id_weights))
        w = np.where(valid, self.id_weights[np.clip(ids, 0, len(self.id_weights) - 1)], 0.0)
        n = np.maximum(valid.sum(axis=1), 1)
        return self.bias + w.sum(axis=1) / n + feats.astype(np.float64) @ self.feature_weights


def score_sequences(df: DataFrame, make_network: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
                    seq_len: int, n_features: int, ids: str = "encoded", feats: str = "features",
                    batch_size: int = 256) -> DataFrame:
    """Log-price output of the network (``p_log``) and its safe inverse
    (``price``: non-finite -> 0, clamp to [-20, 20], expm1)."""
    def loader():
        net = make_network()

        def predict(id_batch: np.ndarray, feat_batch: np.ndarray) -> np.ndarray:
            return np.asarray(net(id_batch, feat_batch), dtype=np.float64).reshape(-1)
        return predict

    udf = predict_batch_udf(loader, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[seq_len], [n_features]])
    scored = df.withColumn("p_log", udf(F.col(ids).cast("array<int>"), F.col(feats).cast("array<double>")))
    return scored.withColumn("price", inverse_target(F.col("p_log")))
