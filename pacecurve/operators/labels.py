"""Display labels: code-list names with overrides, dictionary translation, dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacecurve.functions.dates import day_month_text
from pacecurve.functions.text import trim_spaces


def label_entities(df: DataFrame, codes: DataFrame, code: str = "iso_code",
                   codes_key: str = "iso3c", codes_name: str = "un_name_es",
                   entity: str = "location", overrides: Mapping[str, str] | None = None,
                   out: str = "label") -> DataFrame:
    """Attach the code list's name to each row by code; ``overrides`` (keyed on
    the entity) win.  Code rows with a NULL code never match; exact repeats
    of code rows count once; a code with several names gives several rows."""
    names = (codes.where(F.col(codes_key).isNotNull())
             .select(F.col(codes_key).alias("_code"), F.col(codes_name).alias("_name")).distinct())
    joined = df.join(names, df[code] == names["_code"], "left")
    label = F.col("_name")
    if overrides:
        table = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        label = F.when(F.col(entity).isin(list(overrides)), F.element_at(table, F.col(entity))).otherwise(label)
    return joined.withColumn(out, label).drop("_code", "_name")


def reduce_dictionary(dictionary: DataFrame, key: str = "nombre_espanol",
                      value: str = "nombres_pt") -> DataFrame:
    """One row per key trimmed of ASCII spaces, keeping the smallest value."""
    return (dictionary.groupBy(trim_spaces(F.col(key)).alias("_key"))
            .agg(F.min(value).alias("_value")))


def translate(df: DataFrame, column: str, dictionary: DataFrame, key: str = "nombre_espanol",
              value: str = "nombres_pt", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``column`` by its dictionary value; NULL if absent.

    The dictionary is reduced to unique trimmed keys first, so the left join
    never adds rows.  Values are kept as stored, trailing spaces included.
    """
    d = reduce_dictionary(dictionary, key, value)
    joined = df.join(d, df[column] == d["_key"], "left")
    return joined.withColumn(out or column, F.col("_value")).drop("_key", "_value")


def localize_dates(df: DataFrame, column: str, language: str = "es",
                   out: str = "updated") -> DataFrame:
    """Add day-and-month text of ``column`` in ``language``."""
    return df.withColumn(out, day_month_text(F.col(column), language))
