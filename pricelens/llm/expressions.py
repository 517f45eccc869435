"""Column expressions shared by the text operators that stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spaced_words(text: Column) -> Column:
    """Words separated by ASCII white space, as an array without blanks."""
    return F.array_remove(F.split(text, SPACES), "")


def indices(count: Column) -> Column:
    """0 to ``count`` - 1, empty for a count below one."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
