"""Wide count feeds: one row per province, one running-total column per day.

The day columns are found from the header (the schema), never from the data,
and unpivoted with one ``inline`` generator over an array of (date, value)
structs.  Dates are literals, so the generator carries no per-row parsing,
and everything stays inside one whole-stage-codegen span with the scan.
Expressions over all day columns are written as one SQL expression, which
Spark parses in a single call however many columns the feed has.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date as Date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacecurve.functions.dates import HEADER_PATTERN, header_date

# Non-day columns of a wide count feed.
ID_COLUMNS = ("province_state", "country_region", "lat", "lon")


def header_table(spark: SparkSession, wide: DataFrame,
                 id_columns: Iterable[str] = ID_COLUMNS, pattern: str = HEADER_PATTERN) -> DataFrame:
    """One row per non-id column: ``header``, 1-based ``position``, parsed ``date``.

    ``pattern`` finds month, day and two-digit year in a header, for feeds
    that name their day columns in another way."""
    ids = set(id_columns)
    headers = [c for c in wide.columns if c not in ids]
    rows = [(h, i + 1) for i, h in enumerate(headers)]
    schema = T.StructType([T.StructField("header", T.StringType(), False),
                           T.StructField("position", T.IntegerType(), False)])
    df = spark.createDataFrame(rows, schema)
    return df.select("header", "position", header_date(F.col("header"), pattern).alias("date"))


_PARSED: dict = {}


def day_columns(spark: SparkSession, wide: DataFrame,
                id_columns: Iterable[str] = ID_COLUMNS,
                pattern: str = HEADER_PATTERN) -> tuple[list, list[str]]:
    """Day columns of ``wide`` as [(header, date)] in date order, plus rejected headers.

    The list is as long as the schema is wide, so it is safe to bring to the
    driver; it drives the literal dates of the unpivot.  Parsed headers are
    remembered per schema, since all feeds of a run share one header.
    """
    key = (tuple(wide.columns), tuple(id_columns), pattern)
    if key not in _PARSED:
        parsed = header_table(spark, wide, id_columns, pattern).collect()
        days = sorted(((r.header, r.date) for r in parsed if r.date is not None), key=lambda x: x[1])
        rejected = [r.header for r in parsed if r.date is None]
        _PARSED[key] = (days, rejected)
    days, rejected = _PARSED[key]
    return list(days), list(rejected)


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def date_sql(d: Date) -> str:
    return f"DATE'{d.isoformat()}'"


def cells_sql(days: list) -> str:
    """SQL array of the day cells as BIGINT, in date order."""
    return "array(" + ", ".join(f"CAST({quoted(h)} AS BIGINT)" for h, _ in days) + ")"


def dates_sql(days: list) -> str:
    """SQL array of the day columns' dates, in date order."""
    return "array(" + ", ".join(date_sql(d) for _, d in days) + ")"


def latest_cell_sql(days: list, default: int = 0) -> str:
    """SQL for the newest non-NULL day cell of a row, ``default`` if none."""
    return "coalesce(" + ", ".join(f"CAST({quoted(h)} AS BIGINT)" for h, _ in reversed(days)) \
        + f", CAST({default} AS BIGINT))"


def day_pairs(days: list, value: str = "cumulative") -> Column:
    """Generator of (date, cell) rows in date order: the dates are one folded
    literal array zipped with the row's cells, which keeps the expression
    tree (and the code Spark generates for it) small."""
    return F.expr(f"inline(arrays_zip({dates_sql(days)}, {cells_sql(days)})) AS (date, {quoted(value)})")


def unpivot_days(wide: DataFrame, ids: Mapping[str, Column], days: list,
                 value: str = "cumulative") -> DataFrame:
    """(ids..., date, value) rows, one per input row and day column; NULL cells kept.

    The rows are split as the scan splits them: store a feed in as many row
    groups as should be read at once.
    """
    return wide.select(*[c.alias(name) for name, c in ids.items()], day_pairs(days, value))


def long_counts(spark: SparkSession, feeds: Mapping[str, DataFrame],
                ids: Mapping[str, Column] | None = None, value: str = "cumulative",
                id_columns: Iterable[str] = ID_COLUMNS, pattern: str = HEADER_PATTERN) -> DataFrame:
    """Stack several wide feeds into one long table with a ``series`` tag.

    ``feeds`` maps a series name to its wide DataFrame.  ``ids`` maps output
    names to expressions over a feed row; the default keeps province and
    country.  Each feed is unpivoted before the union, so every branch keeps
    its own pushed-down scan.  ``pattern`` finds the date in a day
    column's header.
    """
    parts = []
    for series, wide in feeds.items():
        days, _ = day_columns(spark, wide, id_columns, pattern)
        cols = dict(ids) if ids else {"province": F.col("province_state"),
                                      "country": F.col("country_region")}
        cols = {"series": F.lit(series), **cols}
        parts.append(unpivot_days(wide, cols, days, value))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
