"""Row and column filters that decide what is fit to publish."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacecurve.functions.numbers import is_finite, not_in


def keep_reportable(df: DataFrame, finite: Sequence[str] = (), not_null: Sequence[str] = (),
                    exclude: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Drop rows with a NULL, NaN or infinite ``finite`` column, a NULL
    ``not_null`` column, or an excluded value (NULL is never excluded)."""
    cond = F.lit(True)
    for c in finite:
        cond = cond & is_finite(F.col(c))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c, values in (exclude or {}).items():
        cond = cond & not_in(F.col(c), values)
    return df.where(cond)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one non-NULL field; repeats kept."""
    return df.dropna(how="all")


def drop_empty(df: DataFrame) -> DataFrame:
    """Rows with any value, and only the columns with a value on some row.

    Which columns survive depends on the data, so this runs one aggregate
    (a count per column, combined map-side) to decide the schema.
    """
    rows = drop_empty_rows(df)
    counts = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns]).first()
    keep = [c for c in rows.columns if counts[c] > 0]
    return rows.select(*[F.col(f"`{c}`") for c in keep])
