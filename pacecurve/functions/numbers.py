"""Numeric predicates and rounding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties to even, on the value's decimal form."""
    return F.bround(x, places)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def not_in(x: Column, values: Iterable) -> Column:
    """True unless ``x`` is one of ``values``; a NULL ``x`` is kept."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~F.coalesce(x.isin(values), F.lit(False))
