"""Image vectors: packing wide per-position columns into one array column,
quality checks, and joins to the catalog.

Vectors travel as one ``array<float>`` column; 512 or 2048 separate
columns would make every plan slow to analyse and compile.  The wide form
exists only at the file boundary.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.ranking import exact_quantiles

_EMB = re.compile(r"^embedding_(\d+)$")


def embedding_columns(df: DataFrame, prefix: str = "embedding_") -> list[str]:
    """Per-position columns in numeric suffix order (2 before 10)."""
    pat = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    cols = [(int(m.group(1)), c) for c in df.columns if (m := pat.match(c))]
    return [c for _, c in sorted(cols)]


def _finite_or_null(x):
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("float")).otherwise(x)


def pack(df: DataFrame, key: str = "sample_id", prefix: str = "embedding_") -> DataFrame:
    """(key, embedding array<float>) with NaN and infinities as NULL elements."""
    cols = embedding_columns(df, prefix)
    if not cols:
        raise ValueError("no embedding_ columns")
    # One SQL expression instead of one Column object per position keeps
    # plan construction cheap for 512 or 2048 positions.
    arr = F.expr("array(" + ", ".join(f"CAST(`{c}` AS FLOAT)" for c in cols) + ")")
    return df.select(key, F.transform(arr, _finite_or_null).alias("embedding"))


def unique_vectors(packed: DataFrame, key: str = "sample_id") -> DataFrame:
    """One vector per key.  Copies collapse map-side; ``_n_versions`` counts
    different vectors of a key (by hash) so a conflict can be detected.  A
    hash skips missing positions, so they are hashed as NaN."""
    filled = F.transform("embedding", lambda x: F.coalesce(x, F.lit(float("nan")).cast("float")))
    return packed.groupBy(key).agg(
        F.first("embedding").alias("embedding"),
        F.count_distinct(F.xxhash64(filled)).alias("_n_versions"))


def check_unique(vectors: DataFrame, key: str = "sample_id") -> None:
    """Raise if a key has two different vectors."""
    bad = vectors.where(F.col("_n_versions") > 1).select(key).limit(1).collect()
    if bad:
        raise ValueError(f"{key} {bad[0][0]} has two different vectors")


def quality(wide: DataFrame, catalog_ids: DataFrame, key: str = "sample_id",
            prefix: str = "embedding_") -> DataFrame:
    """Per vector id: rows, non-finite positions (NaN, infinite or missing),
    all-zero flag, catalog owner."""
    cols = embedding_columns(wide, prefix)
    arr = F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in cols) + ")")
    per_row = wide.select(
        key,
        F.size(F.filter(arr, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))).alias("_nf"),
        F.forall(arr, lambda x: F.coalesce(x == 0, F.lit(False))).alias("_zero"))
    per_id = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("_nf").alias("n_nonfinite"), F.min(F.col("_zero").cast("int")).alias("_z"))
    owned = catalog_ids.select(key).distinct().withColumn("_in", F.lit(True))
    return per_id.join(owned, key, "left").select(
        key, F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_nonfinite").cast("int").alias("n_nonfinite"),
        (F.col("_z") == 1).alias("all_zero"), F.coalesce("_in", F.lit(False)).alias("in_catalog"))


def split_drift(vectors: DataFrame, reference: str = "train", other: str = "test",
                split: str = "split", vec: str = "embedding") -> DataFrame:
    """Per vector position: count, median and interquartile range of the
    finite values in the ``reference`` and ``other`` splits, and the shift of
    the other median in reference IQRs (divided by 1 where that IQR is 0).

    A shifted photo pipeline (new resize, new model) shows as many
    positions with a large shift.  Positions are groups of the exact
    distributed quantiles, so the work spreads over positions and value
    buckets rather than over one task per split."""
    long = (vectors.where(F.col(split).isin(reference, other))
            .select(split, F.posexplode(vec).alias("position", "v")).where(F.col("v").isNotNull()))
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=[split, "position"])

    def pick(side, prob, col="value"):
        return F.max(F.when((F.col(split) == side) & (F.col("q") == prob), F.col(col)))

    g = q.groupBy("position").agg(
        *[agg.alias(f"{name}_{stat}") for name, side in (("ref", reference), ("oth", other))
          for stat, agg in (("n", pick(side, 0.5, "n")), ("q1", pick(side, 0.25)),
                            ("med", pick(side, 0.5)), ("q3", pick(side, 0.75)))])
    ref_iqr = F.col("ref_q3") - F.col("ref_q1")
    scale = F.when(ref_iqr == 0, F.lit(1.0)).otherwise(ref_iqr)
    return g.select(
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("ref_n"), F.lit(0)).cast("bigint").alias(f"{reference}_n"),
        F.col("ref_med").alias(f"{reference}_median"), ref_iqr.alias(f"{reference}_iqr"),
        F.coalesce(F.col("oth_n"), F.lit(0)).cast("bigint").alias(f"{other}_n"),
        F.col("oth_med").alias(f"{other}_median"), (F.col("oth_q3") - F.col("oth_q1")).alias(f"{other}_iqr"),
        ((F.col("oth_med") - F.col("ref_med")) / scale).alias("median_shift"))
