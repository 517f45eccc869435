"""Attributes stated inside catalog text: weight value, pack size and unit.

Two flavours exist.  The model flavour matches case-sensitively on the raw
text (``Value:``, ``Pack of``, ``Unit:``) and leaves missing values NULL for
imputation.  The profiling flavour lower-cases the text first and returns
0/1 presence flags with defaults.  Both take the first place in the text
where the whole pattern matches, as a regular-expression search does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import WORD_RUN, WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_group(text: Column, pattern: str) -> Column:
    """First capture group of the first match, NULL when nothing matches.  The
    group is never empty, so one search of the text tells both."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _decimal(run: Column) -> Column:
    """A run of digits and points as a number; NULL if it is not one valid
    decimal, such as 1.2.3."""
    return run.try_cast("double")


def weight_run(text, label: str = "Value:") -> Column:
    return _first_group(_col(text), f"{label}{WS}*([0-9.]+)")


def pack_run(text, label: str = "Pack of ") -> Column:
    return _first_group(_col(text), f"{label}([0-9]+)")


def unit_run(text, label: str = "Unit:") -> Column:
    return _first_group(_col(text), f"{label}{WS}*({WORD_RUN})")


def model_weight(text) -> Column:
    """Stated weight as a double; NULL when absent or not one valid decimal."""
    return F.nullif(_decimal(weight_run(text)), F.lit(float("inf")))


def model_pack_size(text) -> Column:
    """Stated pack size as a double, 1.0 when absent."""
    return F.coalesce(pack_run(text).try_cast("double"), F.lit(1.0))


def model_unit(text) -> Column:
    """Stated unit word, case kept; 'Unknown' when absent."""
    return F.coalesce(unit_run(text), F.lit("Unknown"))


def model_attributes(text) -> list[Column]:
    """weight, pack_size, unit columns for the model (case-sensitive)."""
    return [
        model_weight(text).alias("weight"),
        model_pack_size(text).alias("pack_size"),
        model_unit(text).alias("unit"),
    ]


def profile_attributes(text) -> list[Column]:
    """Profiling flags on lower-cased text; NULL text reads as 'nan'."""
    low = F.lower(F.coalesce(_col(text), F.lit("nan")))
    w = _decimal(weight_run(low, "value:"))
    p = pack_run(low, "pack of ").try_cast("bigint")
    u = unit_run(low, "unit:")
    return [
        F.when(w.isNotNull(), 1).otherwise(0).cast("int").alias("has_weight"),
        F.coalesce(w, F.lit(0.0)).alias("weight_value"),
        F.when(p.isNotNull(), 1).otherwise(0).cast("int").alias("has_pack"),
        F.coalesce(p, F.lit(1).cast("bigint")).alias("pack_size"),
        F.when(u.isNotNull(), 1).otherwise(0).cast("int").alias("has_unit"),
        F.coalesce(u, F.lit("unknown")).alias("unit_type"),
    ]
