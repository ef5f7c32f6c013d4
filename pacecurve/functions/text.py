"""Text expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_all(x: Column, rewrites: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements of every occurrence, in order."""
    for old, new in rewrites:
        x = F.replace(x, F.lit(old), F.lit(new))
    return x


def trim_spaces(x: Column) -> Column:
    """Strip ASCII spaces at both ends; other white space such as U+00A0 stays."""
    return F.btrim(x, F.lit(" "))
