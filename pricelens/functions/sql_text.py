"""The column functions as DuckDB SQL text, for reference SQL of the queries.

Each helper takes a SQL expression and returns a SQL expression computing the
same value as its Spark counterpart (same white-space class, same decimal
pattern, same log target), so a query's reference SQL states its result in a
second engine without restating these rules by hand.
"""

from __future__ import annotations

from pricelens.functions.prices import DECIMAL_PATTERN
from pricelens.functions.text import NOT_WS, WORD_RUN, WS

# One valid decimal: digits with an optional fraction, or a fraction alone.
VALID_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_sql(expr: str) -> str:
    """Leading and trailing Unicode white space removed."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def n_chars_sql(expr: str) -> str:
    """Length in code points as INTEGER; NULL stays NULL."""
    return f"CAST(length({expr}) AS INTEGER)"


def n_words_sql(expr: str) -> str:
    """Runs of non-white-space characters as INTEGER; NULL stays NULL."""
    return f"CAST(len(regexp_extract_all({expr}, '{NOT_WS}+')) AS INTEGER)"


def parse_price_sql(expr: str) -> str:
    """Trimmed plain decimal with a finite value as DOUBLE, else NULL."""
    t = strip_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def is_nan_sql(expr: str) -> str:
    """True for NaN.  Tested on the text form: DuckDB may fold isnan() from
    Parquet column statistics, which do not record NaN values."""
    return f"(lower(CAST({expr} AS VARCHAR)) LIKE '%nan')"


def bad_price_sql(expr: str) -> str:
    """Missing (counted as NaN), NaN, infinite, zero or negative."""
    return f"({expr} IS NULL OR {is_nan_sql(expr)} OR isinf({expr}) OR {expr} <= 0)"


def log_target_sql(expr: str) -> str:
    """ln(1 + max(x, 1)); NULL stays NULL."""
    return f"(CASE WHEN ({expr}) IS NOT NULL THEN ln(1 + greatest({expr}, 1.0)) END)"


def _first_run_sql(text: str, pattern: str) -> str:
    """First capture group of the first match, NULL when nothing matches."""
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') THEN regexp_extract({text}, '{pattern}', 1) END)"


def profile_flags_sql(expr: str) -> str:
    """The profiling attribute columns (has_weight, weight_value, has_pack,
    pack_size, has_unit, unit_type) of lower-cased text; NULL reads as 'nan'."""
    low = f"lower(coalesce({expr}, 'nan'))"
    run = _first_run_sql(low, f"value:{WS}*([0-9.]+)")
    w = f"(CASE WHEN regexp_full_match({run}, '{VALID_DECIMAL}') THEN TRY_CAST({run} AS DOUBLE) END)"
    p = f"TRY_CAST({_first_run_sql(low, 'pack of ([0-9]+)')} AS BIGINT)"
    u = _first_run_sql(low, f"unit:{WS}*({WORD_RUN})")
    return (f"CAST({w} IS NOT NULL AS INTEGER) AS has_weight, coalesce({w}, 0.0) AS weight_value, "
            f"CAST({p} IS NOT NULL AS INTEGER) AS has_pack, coalesce({p}, CAST(1 AS BIGINT)) AS pack_size, "
            f"CAST({u} IS NOT NULL AS INTEGER) AS has_unit, coalesce({u}, 'unknown') AS unit_type")


def model_attributes_sql(expr: str) -> str:
    """The model attribute columns (weight, pack_size, unit), matched
    case-sensitively on the raw text."""
    run = _first_run_sql(expr, f"Value:{WS}*([0-9.]+)")
    w = f"(CASE WHEN regexp_full_match({run}, '{VALID_DECIMAL}') THEN TRY_CAST({run} AS DOUBLE) END)"
    p = f"TRY_CAST({_first_run_sql(expr, 'Pack of ([0-9]+)')} AS DOUBLE)"
    u = _first_run_sql(expr, f"Unit:{WS}*({WORD_RUN})")
    return f"{w} AS weight, coalesce({p}, 1.0) AS pack_size, coalesce({u}, 'Unknown') AS unit"


def stop_list_sql(list_name: str) -> str:
    """One-row relation with column ``stop``: the named stop list (possibly empty)."""
    return f"(SELECT coalesce(list(word), []) AS stop FROM stop_words WHERE list_name = '{list_name}')"


def tokens_sql(expr: str, run: str, min_len: int) -> str:
    """Runs of ``run`` in the lower-cased text, at least ``min_len`` long and
    not in the relation ``stop``; NULL text gives an empty list."""
    return (f"list_filter(regexp_extract_all(lower(coalesce({expr}, '')), '{run}'), "
            f"lambda t: length(t) >= {min_len} AND NOT list_contains(stop, t))")


# Distinct rows of the two catalogs, as the jobs read them.
DISTINCT_TRAIN = "(SELECT DISTINCT * FROM train_products)"
DISTINCT_TEST = "(SELECT DISTINCT * FROM test_products)"
