"""Price parsing and the model's log-price target, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent.  Currency signs, thousands separators,
# 'N/A' and 'inf' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The clamp applied to log outputs before they are exponentiated.
LOG_CLAMP = 20.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x) -> Column:
    """NaN and both infinities become NULL."""
    c = _col(x)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def parse_price(text) -> Column:
    """Parse price text into a double: trimmed text must be a plain decimal
    and its value finite, else NULL."""
    t = strip_ws(_col(text))
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return finite_or_null(parsed).cast("double")


def log_target(price) -> Column:
    """ln(1 + max(price, 1)); NULL stays NULL (greatest() would hide it)."""
    p = _col(price)
    return F.when(p.isNull(), F.lit(None)).otherwise(
        F.log1p(F.greatest(p, F.lit(1.0)))
    ).cast("double")


def clamp_log(z) -> Column:
    """A non-finite log output counts as 0, then clamp to [-20, 20]."""
    c = _col(z).cast("double")
    safe = F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)
    return F.least(F.greatest(safe, F.lit(-LOG_CLAMP)), F.lit(LOG_CLAMP))


def inverse_target(z) -> Column:
    """Back from log space safely: non-finite -> 0, clamp, then expm1."""
    return F.expm1(clamp_log(z))
