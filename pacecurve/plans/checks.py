"""Data-quality jobs: repeats, gaps, revisions and out-of-range values in the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacecurve.functions.once import compute_once
from pacecurve.plans import inputs as I
from pacecurve.plans.progress import MEASURES
from pacecurve.sources.wide import cells_sql, dates_sql, day_columns


def progress_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-days reported on more than one row, and how many differing versions."""
    df = I.progress(spark, data_dir)
    whole = F.struct(*[F.col(c) for c in df.columns])
    agg = df.groupBy("location", "date").agg(F.count(F.lit(1)).alias("copies"),
                                             F.count_distinct(whole).alias("distinct_versions"))
    return agg.where(F.col("copies") > 1)


def progress_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: reported days, days lacking each share, first and last day."""
    df = I.progress(spark, data_dir)
    days = df.groupBy("location", "date").agg(
        F.max(F.col(I.FIRST).isNotNull().cast("int")).alias("_f"),
        F.max(F.col(I.FULL).isNotNull().cast("int")).alias("_u"))
    return days.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(1 - F.col("_f")).cast("bigint").alias("first_missing"),
        F.sum(1 - F.col("_u")).cast("bigint").alias("full_missing"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"))


def coverage_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported shares below 0 or above 100 per hundred, once per entity, day and measure."""
    df = I.progress(spark, data_dir)
    items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("value"))
                      for m, c in MEASURES.items()])
    rows = df.select("location", "date", F.inline(items))
    bad = rows.where(F.col("value").isNotNull() & ((F.col("value") < 0) | (F.col("value") > 100)))
    return bad.dropDuplicates(["location", "date", "measure"])


def distinct_first_dose_days(df: DataFrame) -> DataFrame:
    """One row per entity and day with a first-dose share; copies combined map-side."""
    return (df.where(F.col(I.FIRST).isNotNull()).groupBy("location", "date")
            .agg(F.max(I.FIRST).alias("value")))


def coverage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the first-dose share fell below the previous reported value."""
    days = distinct_first_dose_days(I.progress(spark, data_dir))
    prev = F.lag("value").over(Window.partitionBy("location").orderBy("date"))
    out = days.withColumn("previous", prev).where(F.col("value") < F.col("previous"))
    return out.select("location", "date", "value", "previous",
                      (F.col("previous") - F.col("value")).alias("drop"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the longest run of days between first-dose reports."""
    days = distinct_first_dose_days(I.progress(spark, data_dir))
    prev = F.lag("date").over(Window.partitionBy("location").orderBy("date"))
    pairs = days.withColumn("_prev", prev)
    gap = F.datediff(F.col("date"), F.col("_prev"))
    longest = F.min(F.when(F.col("_prev").isNotNull(),
                           F.struct((-gap).alias("neg"), F.col("_prev").alias("start"))))
    agg = pairs.groupBy("location").agg(F.count(F.lit(1)).alias("observations"), longest.alias("_g"))
    return agg.where(F.col("observations") >= 2).select(
        "location", "observations", (-F.col("_g.neg")).cast("int").alias("longest_gap"),
        F.col("_g.start").alias("gap_start"))


def _feed_arrays(spark, data_dir):
    """Per feed row: series, country, province, the cells in date order and the dates."""
    parts = []
    for series, wide in I.wide_feeds(spark, data_dir).items():
        days, _ = day_columns(spark, wide)
        cells = F.expr(cells_sql(days))
        dates = F.expr(dates_sql(days))
        parts.append(wide.select(F.lit(series).alias("series"), F.col("country_region").alias("country"),
                                 F.col("province_state").alias("province"), cells.alias("cells"),
                                 dates.alias("dates")))
    return parts[0].unionByName(parts[1])


def _one_pass(rows: DataFrame, start: Column, step) -> DataFrame:
    """Fold each row's cells with ``step`` once; the fields of the state become columns."""
    return compute_once(rows, ["series", "country", "province", "dates"],
                        _state=F.aggregate("cells", start, step)).select("*", "_state.*")


def _long(value: int | None) -> Column:
    return F.lit(value).cast("bigint")


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and series: how often a running total falls, and the largest fall.

    One pass over each province's day cells that carries the previous value,
    the number of falls and the largest: no shuffle, no per-row Python.
    """
    start = F.struct(_long(None).alias("previous"), _long(0).alias("falls"), _long(None).alias("largest_fall"))

    def step(state: Column, cell: Column) -> Column:
        fall = state["previous"] - cell
        fell = F.coalesce(fall > 0, F.lit(False))
        return F.struct(F.coalesce(cell, state["previous"]).alias("previous"),
                        (state["falls"] + fell.cast("bigint")).alias("falls"),
                        F.greatest(state["largest_fall"], F.when(fell, fall)).alias("largest_fall"))

    out = _one_pass(_feed_arrays(spark, data_dir), start, step)
    return out.where(F.col("falls") > 0).select("series", "country", "province", "falls", "largest_fall")


def count_inner_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and series: zero or missing day cells after the onset.

    The onset's place is computed once per row; the cells after it are then
    counted in one more pass.
    """
    onset = F.array_position(F.transform("cells", lambda x: F.coalesce(x > 0, F.lit(False))), True)
    rows = compute_once(_feed_arrays(spark, data_dir), ["series", "country", "province", "dates", "cells"], at=onset)
    gaps = F.size(F.filter("cells", lambda x, i: (i >= F.col("at")) & (x.isNull() | (x == 0))))
    return rows.where(F.col("at") > 0).select("series", "country", "province",
                                              F.element_at("dates", F.col("at").cast("int")).alias("onset"),
                                              gaps.cast("bigint").alias("gaps"))
