"""Date expressions: wide-feed header dates and localized day-and-month text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case month names, January first, for day-and-month text.
MONTH_NAMES = {
    "es": ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
           "agosto", "septiembre", "octubre", "noviembre", "diciembre"],
    "pt": ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho",
           "agosto", "setembro", "outubro", "novembro", "dezembro"],
}

# Day-column headers of the wide feeds: "d_" + month, day and two-digit year,
# joined by "_", fields padded or not (d_1_22_20 is 2020-01-22).
HEADER_PATTERN = r"^d_([0-9]{1,2})_([0-9]{1,2})_([0-9]{2})$"

# Two-digit years below this pivot are 20xx, the rest 19xx.
CENTURY_PIVOT = 69


def header_date(header: Column, pattern: str = HEADER_PATTERN,
                pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a month/day/two-digit-year header into a date; NULL if it is no date.

    Impossible calendar days (February 30th) and any other text give NULL.
    Applied to a literal, Catalyst folds it to a constant.
    """
    month = F.regexp_extract(header, pattern, 1)
    day = F.regexp_extract(header, pattern, 2)
    yy = F.regexp_extract(header, pattern, 3)
    year = F.when(yy.cast("int") < pivot, yy.cast("int") + 2000).otherwise(yy.cast("int") + 1900)
    iso = F.format_string("%04d-%02d-%02d", year, month.cast("int"), day.cast("int"))
    return F.when(header.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def day_month_text(date: Column, language: str = "es") -> Column:
    """'05 de marzo' style text: zero-padded day, ' de ', lower-case month name."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES[language]])
    return F.concat(F.date_format(date, "dd"), F.lit(" de "), F.element_at(names, F.month(date)))
