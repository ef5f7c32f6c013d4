"""Table-relative scores and heat cells for the published report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacecurve.functions.colours import HEAT_BIAS, HEAT_STOPS, heat_colour


def table_bounds(df: DataFrame, columns) -> dict[str, tuple]:
    """(min, max) of each column over the whole table.

    One global aggregate, combined map-side; only the two scalars per column
    reach the driver.
    """
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                 *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def minmax_scores(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``(v - min) / (max - min)`` for each ``{value column: score column}``.

    A score is NULL when the column is constant (or has no value), so it
    always lies on [0, 1].
    """
    bounds = table_bounds(df, list(columns))
    out = df
    for c, score in columns.items():
        lo, hi = bounds[c]
        if lo is None or hi is None or lo == hi:
            expr = F.lit(None).cast("double")
        else:
            expr = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
        out = out.withColumn(score, expr)
    return out


def heat_cells(df: DataFrame, cells: Mapping[str, tuple], stops=HEAT_STOPS,
               bias: float = HEAT_BIAS) -> DataFrame:
    """Add a colour column per ``{score column: (colour column, reversed)}``."""
    out = df
    for score, (colour, reverse) in cells.items():
        out = out.withColumn(colour, heat_colour(F.col(score), stops, bias, reverse))
    return out


def number_text(x, decimals: int):
    """Fixed-decimal text of ``x`` rounded half to even; NULL stays NULL."""
    if decimals == 0:
        return F.when(x.isNotNull(), F.bround(x, 0).cast("bigint").cast("string"))
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", F.bround(x, decimals)))
