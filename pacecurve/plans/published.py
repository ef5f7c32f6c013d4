"""Jobs over a publication's CSV files: typed tables, their faults, and the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.functions.dates import header_date
from pacecurve.functions.text import replace_all
from pacecurve.plans import inputs as I
from pacecurve.plans.editions import history_changes
from pacecurve.plans.progress import first_dose_pace
from pacecurve.plans.report import build_report
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.session import fresh_dir
from pacecurve.sources import tables as T
from pacecurve.sources.published import cell_of, file_lines, read_cell, typed_lines, unreadable_cells
from pacecurve.sources.sinks import read_report, write_report

# Column types of the progress feed, by header name.
PROGRESS_TYPES = {
    "location": "string", "iso_code": "string", "date": "date",
    "total_vaccinations": "bigint", "people_vaccinated": "bigint", "people_fully_vaccinated": "bigint",
    "total_boosters": "bigint", "daily_vaccinations_raw": "bigint", "daily_vaccinations": "bigint",
    "total_vaccinations_per_hundred": "double", I.FIRST: "double", I.FULL: "double", I.BOOSTERS: "double",
}
# Types of the count feeds' fixed columns; every other column is a day of whole numbers.
COUNT_TYPES = {"Province/State": "string", "Country/Region": "string", "Lat": "double", "Long": "double"}
DICTIONARY_TYPES = {"nombre_espanol": "string", "nombres_pt": "string"}
# Series by count feed.
COUNT_FEEDS = {"cases": "confirmed", "deaths": "deaths"}
# Day headers as published: month/day/two-digit year.
DAY_HEADER = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.PUBLISHED)


def published_progress(published: DataFrame) -> DataFrame:
    """All data lines of the published progress files as typed rows."""
    return typed_lines(file_lines(published, "progress"), PROGRESS_TYPES)


def csv_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published progress files as one typed progress table."""
    return published_progress(files(spark, data_dir))


def all_unreadable_cells(published: DataFrame) -> DataFrame:
    """Unreadable cells of the progress and count feeds, with their places."""
    parts = [unreadable_cells(file_lines(published, "progress"), PROGRESS_TYPES)]
    parts += [unreadable_cells(file_lines(published, f), COUNT_TYPES, other="bigint") for f in COUNT_FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def published_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that the publisher must mend: file, line, column and value."""
    return all_unreadable_cells(files(spark, data_dir))


def published_counts(published: DataFrame, entities: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Long (entity, series, date, cumulative) rows of the published count files.

    Lines of other countries than ``entities`` go before the day columns are
    turned into rows.  Copies of a province's line, which name the country alike,
    count once; lines under another spelling of its name are added.

    Day headers are read once per file and each cell once, before the cells
    become rows: Spark would repeat an expression over the rows in every later
    filter and sum.
    """
    parts = []
    dates = F.transform("names", lambda name: header_date(name, DAY_HEADER))
    counts = F.transform("cells", lambda cell: read_cell(cell, "bigint"))
    for series, feed in COUNT_FEEDS.items():
        rows = file_lines(published, feed, dates=dates).select(
            cell_of("Province/State").alias("province"), cell_of("Country/Region").alias("country"),
            replace_all(cell_of("Country/Region"), rules.feed_rewrites).alias("entity"), "dates", "cells")
        rows = rows.join(entities, rows["entity"] == entities["location"], "left_semi")
        rows = rows.select("province", "country", "entity", "dates", counts.alias("counts"))
        rows = rows.dropDuplicates(["province", "country"])
        parts.append(rows.select("entity", F.lit(series).alias("series"), F.inline(F.arrays_zip("dates", "counts")).alias("date", "cumulative"))
                     .where("date IS NOT NULL"))
    return reduce(DataFrame.unionByName, parts)


def publish_from_files(published: DataFrame, codes: DataFrame, out: str,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Build the report from published files and store it under ``out``.

    Beside ``report``, the folder gets ``unreadable`` (cells that could not be
    read), ``quarantine`` (progress lines without a location or date) and
    ``progress`` (the typed rows that the report used).
    """
    spark = published.sparkSession
    all_unreadable_cells(published).write.mode("overwrite").parquet(f"{out}/unreadable")
    rows = published_progress(published)
    placed = F.col("location").isNotNull() & F.col("date").isNotNull()
    rows.where(~placed).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows.where(placed).write.mode("overwrite").parquet(f"{out}/progress")
    progress = spark.read.parquet(f"{out}/progress").where(~F.col("location").isin(list(rules.excluded_entities)))
    curves = I.curves_of(published_counts(published, I.reported_entities(progress), rules), rules)
    dictionary = typed_lines(file_lines(published, "dictionary", sep=";"), DICTIONARY_TYPES)
    write_report(build_report(first_dose_pace(progress, rules), curves, codes, dictionary, rules), f"{out}/report")
    return read_report(spark, f"{out}/report")


def published_feeds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from published CSV files to the stored report."""
    return publish_from_files(files(spark, data_dir), I.codes(spark, data_dir), fresh_dir(spark, "published-report"))


def publication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-days that a publication adds to the stored progress table, revises or withdraws.

    Both sides shrink to one row per entity-day before they meet in one
    aggregate, so no join is needed.
    """
    sides = [("new", csv_feed_scan(spark, data_dir)), ("old", I.progress(spark, data_dir))]
    rows = reduce(DataFrame.unionByName, [
        df.where("location IS NOT NULL AND date IS NOT NULL").select(
            "location", "date", *[(F.col(c) if s == side else F.lit(None).cast("double")).alias(f"{s}_{n}")
                                  for s in ("old", "new") for n, c in (("first", I.FIRST), ("full", I.FULL))],
            *[F.lit(int(s == side)).alias(f"in_{s}") for s in ("old", "new")])
        for side, df in sides])
    values = [f"{s}_{n}" for n in ("first", "full") for s in ("old", "new")]
    days = rows.groupBy("location", "date").agg(*[F.max(c).alias(c) for c in (*values, "in_old", "in_new")])
    same = F.col("old_first").eqNullSafe(F.col("new_first")) & F.col("old_full").eqNullSafe(F.col("new_full"))
    change = (F.when(F.col("in_old") == 0, "added").when(F.col("in_new") == 0, "withdrawn").when(~same, "revised"))
    return days.select("location", "date", change.alias("change"), *values).where("change IS NOT NULL")


def pace_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past paces that a publication changes in hindsight: days added, withdrawn or revised."""
    new = csv_feed_scan(spark, data_dir).where("location IS NOT NULL AND date IS NOT NULL")
    return history_changes(I.progress(spark, data_dir), new)
