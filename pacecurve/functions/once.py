"""Expressions that are computed once per row, however often they are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, kept: Sequence[str], **computed: Column) -> DataFrame:
    """The ``kept`` columns and the ``computed`` ones.

    Spark copies a computed column's expression into every later use of it.
    The output of a generator is never copied, so costly expressions pass
    through one that yields a single row.
    """
    return rows.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in computed.items()]))))
