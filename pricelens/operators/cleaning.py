"""Cleaning the priced catalog into the model's training rows.

Order matters and follows the training recipe: keep rows with text and a
price value, parse the price (unparseable rows are dropped and counted),
then trim outliers outside the 1%-99% quantile band before any log
transform.  Rows are removed, never capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.prices import parse_price
from pricelens.operators.ranking import quantile_columns


def complete_rows(df: DataFrame, cols=("catalog_content", "price")) -> DataFrame:
    """Rows where every listed column is non-null (empty strings are kept)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def with_parsed_price(df: DataFrame, raw: str = "price", out: str = "price") -> DataFrame:
    """Replace (or add) ``out`` with the parsed price; unparseable -> NULL."""
    return df.withColumn(out, parse_price(F.col(raw)))


def parse_prices(df: DataFrame, raw: str = "price") -> DataFrame:
    """Parsed prices, dropping rows whose price text does not parse."""
    return with_parsed_price(df, raw).where(F.col("price").isNotNull())


def unparsed_prices(df: DataFrame, raw: str = "price") -> DataFrame:
    """Rows whose non-null price text does not parse, with the raw text:
    the quarantine of an ingest."""
    return df.where(F.col(raw).isNotNull() & parse_price(F.col(raw)).isNull())


def price_bounds(df: DataFrame, col: str = "price", lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """One-row table of the interpolated ``lo`` and ``hi`` quantiles."""
    return quantile_columns(df.select(col), col, [lo, hi], ["_lo", "_hi"])


def quantile_trim(df: DataFrame, col: str = "price", lo: float = 0.01, hi: float = 0.99, of: DataFrame | None = None) -> DataFrame:
    """Keep rows with lo-quantile <= value <= hi-quantile (both inclusive) of
    the rows themselves or those of ``of``.  The bounds are a one-row table
    broadcast to every task."""
    bounds = price_bounds(df if of is None else of, col, lo, hi)
    return (df.crossJoin(F.broadcast(bounds))
            .where((F.col(col) >= F.col("_lo")) & (F.col(col) <= F.col("_hi")))
            .drop("_lo", "_hi"))
