"""Repeatable samples and splits that depend on a row's id alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several folds; a missing id to none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def stratified_sample(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, or all of a smaller one,
    chosen by a hash of the id."""
    counts = rows.groupBy(class_col).agg(F.count("*").alias("_count"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(counts), class_col).where(draw * F.col("_count") < per_class).drop("_count")
