"""Published CSV files held as text, one row per file, read into typed rows.

Files of one feed may order their columns differently or lack some, so every
field is found by its file's header.  Fields are trimmed; empty ones and ``NA``
are missing.  A cell that can't be read as its column's type becomes NULL in
the typed rows and is listed by :func:`unreadable_cells`, with its place.

Lines are split and typed with Spark expressions inside the scan of the
files; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacecurve.functions.once import compute_once

# What a readable cell looks like, by type; text is always readable.
READABLE = {
    "bigint": r"^-?[0-9]+$",
    "double": r"^-?[0-9]+(\.[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def split_fields(line: Column, sep: str = ",") -> Column:
    """The trimmed fields of a CSV line; a field in double quotes may hold the separator.

    Lines without a quote are split at the separators.  In the others, each field
    is matched together with the separator before it, and quoted text is never
    gone back on, so a field may be of any length and the work grows with the
    line's length alone.
    """
    quoted = r' *"[^"]*+(?:""[^"]*+)*+" *'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{sep}({quoted}|[^{sep}]*+)"), F.lit(1))
    trimmed = lambda field: F.btrim(field, F.lit(" "))

    def clean(field: Column) -> Column:
        text = trimmed(field)
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text.rlike('^".*"$'), inner).otherwise(text)

    return F.when(line.contains('"'), F.transform(fields, clean)).otherwise(F.transform(F.split(line, sep), trimmed))


def file_lines(files: DataFrame, feed: str, sep: str = ",", **of_header: Column) -> DataFrame:
    """One row per data line of the feed's files: ``file``, ``line`` (the header is
    line 1), ``names`` (the header's fields) and ``cells`` (missing ones NULL).

    Columns ``of_header`` are computed from ``names`` once per file, not for
    every line.
    """
    whole = files.where(F.col("feed") == feed)
    whole = compute_once(whole, ["file"], _lines=F.split(F.regexp_replace("content", r"\n$", ""), "\n"))
    whole = compute_once(whole, ["file", "_lines"], names=split_fields(F.col("_lines")[0], sep))
    if of_header:
        whole = compute_once(whole, ["file", "_lines", "names"], **of_header)
    header = ["names", *of_header]
    rows = whole.select("file", *header, F.posexplode("_lines").alias("_at", "_text")).where("_at > 0")
    rows = rows.select("file", (F.col("_at") + 1).cast("bigint").alias("line"), *header, "_text")
    missing = lambda x: F.when((x == "") | (x == "NA"), F.lit(None)).otherwise(x)
    rows = compute_once(rows, ["file", "line", *header], _fields=split_fields(F.col("_text"), sep))
    return compute_once(rows, ["file", "line", *header], cells=F.transform("_fields", missing))


def read_cell(cell: Column, kind: str) -> Column:
    """The typed value of a cell, NULL if it is missing or unreadable."""
    if kind == "string":
        return cell
    return F.when(cell.rlike(READABLE[kind]), cell.try_cast(kind))


def cell_of(name: str) -> Column:
    """The cell under the header ``name``, NULL where the file has no such column."""
    at = F.array_position("names", F.lit(name))
    return F.when(at > 0, F.try_element_at("cells", F.greatest(at, F.lit(1)).cast("int")))


def typed_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """One typed row per line, with the columns of ``types`` in their order."""
    return lines.select(*[read_cell(cell_of(name), kind).alias(name) for name, kind in types.items()])


def unreadable_cells(lines: DataFrame, types: Mapping[str, str], other: str = "string") -> DataFrame:
    """Cells that are present but can't be read: ``file``, ``line``, ``column`` and ``value``.

    Headers not in ``types`` have the type ``other``.
    """
    kinds = {kind: [n for n, k in types.items() if k == kind] for kind in {*types.values(), other} - {"string"}}

    def bad(pair: Column) -> Column:
        name, cell = pair["names"], pair["cells"]
        out = F.lit(False)
        for kind, named in kinds.items():
            of_kind = name.isin(named)
            if kind == other:
                of_kind = of_kind | ~name.isin(list(types))
            out = out | (of_kind & read_cell(cell, kind).isNull())
        return cell.isNotNull() & out

    found = F.filter(F.arrays_zip("names", "cells"), bad)
    return (lines.select("file", "line", F.explode(found).alias("_c"))
            .select("file", "line", F.col("_c.names").alias("column"), F.col("_c.cells").alias("value")))
