"""Jobs over the wide count feeds: long form, roll-up, curves and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacecurve.functions.text import replace_all
from pacecurve.operators import series as S
from pacecurve.plans import inputs as I
from pacecurve.plans.rules import DEFAULT_RULES
from pacecurve.session import fresh_dir
from pacecurve.sources import tables as T
from pacecurve.sources.wide import day_columns, header_table, latest_cell_sql, long_counts, unpivot_days


def wide_header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day-column header of the confirmed feed with its position and date."""
    return header_table(spark, T.read_table(spark, data_dir, T.CONFIRMED))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long cumulative counts of both feeds for the reported entities."""
    return I.entity_counts(spark, data_dir, I.progress(spark, data_dir))


def load_count_feeds(spark: SparkSession, feeds: dict, out: str) -> tuple[DataFrame, list]:
    """Write both feeds' long form to ``out`` partitioned by series.

    Returns the stored table and the headers that are not day columns (they
    are left out of the long form and listed in ``out/_rejected_headers``).

    Each feed is written on its own: rows of one series need no sort by it, and
    a sort of the long form would spill many times the feed's size.
    """
    rejected = sorted({h for wide in feeds.values() for h in day_columns(spark, wide)[1]})
    mode = "overwrite"  # the first write replaces the whole table, also the partitions of feeds that this load lacks
    for series, wide in feeds.items():
        long_counts(spark, {series: wide}).write.mode(mode).option("partitionOverwriteMode", "static") \
            .partitionBy("series").parquet(out)
        mode = "append"
    spark.createDataFrame([(h,) for h in rejected], "header string").write.mode("overwrite") \
        .parquet(f"{out}/_rejected_headers")
    stored = spark.read.parquet(out).select("series", "province", "country", "date", "cumulative")
    return stored, rejected


def count_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one stored long table: (series, province, country, date, cumulative)."""
    stored, _ = load_count_feeds(spark, I.wide_feeds(spark, data_dir), fresh_dir(spark, "count_feeds"))
    return stored


def subregion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity totals per series and day over provinces, zero and missing cells dropped."""
    return S.rollup_series(wide_to_long(spark, data_dir))


def total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synthetic World series summed over all reported entities."""
    return S.total_series(subregion_rollup(spark, data_dir), label=DEFAULT_RULES.total_label)


def onset_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and World series numbered from onset with seven-row weeks."""
    return I.aligned_counts(spark, data_dir, I.progress(spark, data_dir))


def daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """New counts per entity, series and day; downward revisions counted positive."""
    return I.daily_counts(spark, data_dir, I.progress(spark, data_dir))


def daily_increments_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """New counts per entity, series and day; downward revisions kept negative."""
    return I.daily_counts(spark, data_dir, I.progress(spark, data_dir), revisions="signed")


def weekly_totals_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sums, keeping weeks with six daily rows over both series together."""
    return I.weekly_pooled(spark, data_dir, I.progress(spark, data_dir))


def weekly_totals_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sums, keeping weeks with six daily rows in their own series."""
    daily = I.daily_counts(spark, data_dir, I.progress(spark, data_dir))
    return S.period_totals(daily, count_by=("entity", "series"),
                           min_rows=DEFAULT_RULES.min_week_rows)


def weekly_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity with its weekly case and death curves."""
    return I.curves(spark, data_dir, I.progress(spark, data_dir))


def latest_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest running total and its date per entity and series, World included."""
    onset = onset_alignment(spark, data_dir)
    return onset.groupBy("entity", "series").agg(
        F.max("date").alias("date"), F.max_by("cumulative", "date").alias("cumulative"),
        F.count(F.lit(1)).alias("days"))


def top_entities_by_cases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` entities with the largest latest confirmed total (World aside).

    Only the confirmed feed is read.

    The limit is the report itself; Spark computes it as a distributed top-k
    (each partition keeps its best ``k``) and ranks only those rows.
    """
    onset = I.aligned_counts(spark, data_dir, I.progress(spark, data_dir), series=["cases"])
    cases = (onset.where(F.col("entity") != DEFAULT_RULES.total_label).groupBy("entity")
             .agg(F.max_by("cumulative", "date").alias("cumulative")))
    top = cases.orderBy(F.col("cumulative").desc(), F.col("entity")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cumulative").desc(), F.col("entity")))
    return top.select("entity", "cumulative", rank.cast("int").alias("rank"))


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week of the largest weekly total per entity and series; ties to the earlier week."""
    pooled = weekly_totals_pooled(spark, data_dir)
    best = F.min(F.struct((-F.col("total")).alias("neg"), F.col("week_index").alias("week")))
    agg = pooled.groupBy("entity", "series").agg(best.alias("_b"), F.count(F.lit(1)).alias("weeks"))
    return agg.select("entity", "series", F.col("_b.week").alias("peak_week"),
                      (-F.col("_b.neg")).alias("peak_total"), "weeks")


def weekly_death_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly deaths per weekly case, per entity and week since onset."""
    pooled = weekly_totals_pooled(spark, data_dir)
    agg = pooled.groupBy("entity", "week_index").agg(
        F.max(F.when(F.col("series") == "cases", F.col("total"))).alias("cases"),
        F.max(F.when(F.col("series") == "deaths", F.col("total"))).alias("deaths"))
    both = agg.where(F.col("cases").isNotNull() & F.col("deaths").isNotNull())
    return both.withColumn("ratio", F.try_divide(F.col("deaths").cast("double"),
                                                 F.col("cases").cast("double")))


def world_curve_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and week: World's total minus the sum of the entities' totals."""
    world = DEFAULT_RULES.total_label
    pooled = weekly_totals_pooled(spark, data_dir)
    is_world = F.col("entity") == world
    agg = pooled.groupBy("series", "week_index").agg(
        F.sum(F.when(is_world, F.col("total"))).alias("world_total"),
        F.max(is_world.cast("int")).alias("_has_world"),
        F.coalesce(F.sum(F.when(~is_world, F.col("total"))), F.lit(0)).cast("bigint").alias("entities_sum"))
    out = agg.where(F.col("_has_world") == 1)
    return out.select("series", "week_index", "world_total", "entities_sum",
                      (F.col("world_total") - F.col("entities_sum")).alias("gap"))


def weekly_totals_quantiles_approx(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weekly totals across entities.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    groups are summarised map-side; each answer is an actual total, within
    ``1/accuracy`` of the exact rank.
    """
    pooled = weekly_totals_pooled(spark, data_dir).where(F.col("entity") != DEFAULT_RULES.total_label)
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    agg = pooled.groupBy("series", "week_index").agg(F.count(F.lit(1)).alias("entities"), q.alias("_q"))
    return agg.select("series", "week_index", "entities", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def provinces_per_country_approx(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct provinces per feed country, and its exact row count.

    An HLL sketch per country (mergeable, a few KiB each) instead of a
    distinct set, so a country with very many provinces costs no more memory;
    small counts are held exactly in the sketch's list mode.
    """
    wide = T.read_table(spark, data_dir, T.CONFIRMED)
    agg = wide.groupBy("country_region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("province_state", lg_k)).alias("provinces"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select(F.col("country_region").alias("country"), "provinces", "rows")


def country_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed country (as spelled), series and day: the sum of non-NULL cells."""
    parts = []
    for series, wide in I.wide_feeds(spark, data_dir).items():
        days, _ = day_columns(spark, wide)
        parts.append(unpivot_days(wide, {"country": F.col("country_region"),
                                         "series": F.lit(series)}, days))
    cells = parts[0].unionByName(parts[1]).where(F.col("cumulative").isNotNull())
    return cells.groupBy("country", "series", "date").agg(F.sum("cumulative").alias("total"))


def daily_new_from_totals(totals: DataFrame) -> DataFrame:
    """Signed day-over-day change where the previous calendar day has a total."""
    w = Window.partitionBy("country", "series").orderBy("date")
    prev_total = F.lag("total").over(w)
    prev_date = F.lag("date").over(w)
    out = totals.select("country", "series", "date", prev_total.alias("_pt"), prev_date.alias("_pd"),
                        "total")
    out = out.where(F.col("_pd") == F.date_sub(F.col("date"), 1))
    return out.select("country", "series", "date", (F.col("total") - F.col("_pt")).alias("new"))


def country_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed daily new cases and deaths per feed country and calendar day."""
    return daily_new_from_totals(country_day_totals(spark, data_dir))


def seven_day_average_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of daily new counts; missing days left out."""
    daily = country_daily_new_cases(spark, data_dir)
    w = (Window.partitionBy("country", "series").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-6, 0))
    return daily.select("country", "series", "date", F.avg("new").over(w).alias("avg7"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days"))


def province_case_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's share of its country's latest confirmed total.

    The latest value is a row-local coalesce over the day columns (newest
    first).  Country totals are a map-side-combined aggregate joined back;
    adaptive execution broadcasts them when small or splits a hot country's
    partition when not.
    """
    wide = T.read_table(spark, data_dir, T.CONFIRMED)
    days, _ = day_columns(spark, wide)
    last = F.expr(latest_cell_sql(days))
    rows = wide.select(F.col("country_region").alias("country"), F.col("province_state").alias("province"),
                       last.alias("last"))
    totals = rows.groupBy(F.col("country").alias("_c")).agg(F.sum("last").alias("_total"))
    joined = rows.join(totals, rows["country"] == totals["_c"], "left")
    return joined.select("country", "province", "last",
                         F.try_divide(F.col("last").cast("double"),
                                      F.col("_total").cast("double")).alias("share"))


def death_ratio_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per case at each level of first-dose coverage, over all countries and days.

    A country's coverage on a day is its newest share up to that day; counts
    and shares meet as one row per country and day, and a window carries the
    newest share forward.
    """
    shares = (I.progress(spark, data_dir).where(F.col(I.FIRST).isNotNull())
              .groupBy(F.col("location").alias("country"), "date").agg(F.max(I.FIRST).alias("share")))
    new = country_daily_new_cases(spark, data_dir).withColumn("country", replace_all(F.col("country"), DEFAULT_RULES.feed_rewrites))
    counts = new.groupBy("country", "date").agg(*[
        F.coalesce(F.sum(F.when(F.col("series") == s, F.col("new"))), F.lit(0)).alias(s) for s in ("cases", "deaths")])
    counts = counts.join(shares.select("country").distinct(), "country", "left_semi")
    days = counts.join(shares, ["country", "date"], "full")
    newest = F.last("share", ignorenulls=True).over(Window.partitionBy("country").orderBy("date"))
    band = F.coalesce((F.floor(newest / 10) * 10).cast("int"), F.lit(-1))
    return (days.withColumn("band", band).where("cases IS NOT NULL").groupBy("band")
            .agg(F.count("*").alias("country_days"), F.sum("cases").alias("new_cases"), F.sum("deaths").alias("new_deaths"))
            .withColumn("deaths_per_case", F.when(F.col("new_cases") > 0, F.col("new_deaths") / F.col("new_cases"))))
