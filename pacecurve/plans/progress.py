"""Jobs over the progress feed: forecasts, their variants and derived dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.functions.numbers import is_finite, round_half_even
from pacecurve.operators import pace as P
from pacecurve.operators import phases
from pacecurve.operators.matching import enrich
from pacecurve.operators.ranking import competition_rank
from pacecurve.plans import inputs as I
from pacecurve.plans.rules import DEFAULT_RULES
from pacecurve.session import fresh_dir


def first_dose_pace(progress_df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return P.pace_to_target(progress_df, ["location"], "date", I.FIRST, carry=["iso_code"],
                            last_n=rules.last_n, target=rules.target, period=rules.period,
                            out_value="first_pct")


def full_dose_pace(progress_df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return P.pace_to_target(progress_df, ["location"], "date", I.FULL, carry=["iso_code"],
                            last_n=rules.last_n, target=rules.target, period=rules.period,
                            out_value="full_pct")


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven newest first-dose observations of every entity, rank 1 newest."""
    df = I.progress(spark, data_dir)
    top = P.latest_n(df, ["location"], "date", I.FIRST, n=DEFAULT_RULES.last_n, carry=["iso_code"])
    return top.select("location", "iso_code", "date", F.col(I.FIRST).alias("first_pct"),
                      F.col("rank").cast("int").alias("rank"))


def pace_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: latest first-dose share, weekly pace over the last seven
    observations, and weeks left to 100 at that pace."""
    return first_dose_pace(I.progress(spark, data_dir))


def pace_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forecast for the fully vaccinated share."""
    return full_dose_pace(I.progress(spark, data_dir))


def pace_boosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forecast for the booster share."""
    df = I.progress(spark, data_dir)
    return P.pace_to_target(df, ["location"], "date", I.BOOSTERS, out_value="boosters_pct")


def pace_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-dose forecast as it stood on each observed day."""
    df = I.progress(spark, data_dir)
    return P.pace_history(df, ["location"], "date", I.FIRST, out_value="first_pct")


def coverage_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities ranked by latest first-dose share; ties share a rank."""
    stored = fresh_dir(spark, "latest-coverage")  # ranking reads the few rows three times, the feed once
    pace_first(spark, data_dir).select("location", "first_pct").write.parquet(stored)
    return competition_rank(spark.read.parquet(stored), "first_pct").orderBy("rank", "location")


def forecast_accuracy(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Per entity: how far coverage projected ``weeks`` ahead was from what was then reported."""
    df = I.progress(spark, data_dir)
    forecast = pace_history(spark, data_dir).where("weekly_rate IS NOT NULL").select(
        "location", F.date_add("date", 7 * weeks).alias("date"),
        (F.col("first_pct") + weeks * F.col("weekly_rate")).alias("_forecast"))
    reported = P.distinct_days(df, ["location"], "date", I.FIRST)
    error = F.col("_forecast") - F.col(I.FIRST)
    return forecast.join(reported, ["location", "date"]).groupBy("location").agg(
        F.count("*").alias("comparisons"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"))


def pace_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's campaign split into phases of steady first-dose pace."""
    daily = P.distinct_days(I.progress(spark, data_dir), ["location"], "date", I.FIRST)
    return phases.pace_phases(daily, "location", "date", I.FIRST)


def weeks_to_target_range(spark: SparkSession, data_dir: str, days: int = 29) -> DataFrame:
    """A likely range for each entity's weekly pace, and for the weeks left to 100 at such paces."""
    newest = P.latest_n(I.progress(spark, data_dir), ["location"], "date", I.FIRST, n=days).drop("rank")
    left = lambda rate: F.when(F.col(rate) > 1e-6, (F.lit(DEFAULT_RULES.target) - F.col(I.FIRST)) / F.col(rate))
    return phases.rate_range(newest, "location", "date", I.FIRST).select(
        "location", "date", F.col(I.FIRST).alias("first_pct"), "low_rate", "high_rate",
        left("high_rate").alias("fewest_weeks"), left("low_rate").alias("most_weeks"))


def stalled_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities without a usable forecast: one observation, or no movement."""
    pace = pace_first(spark, data_dir)
    stalled = pace.where(F.col("weekly_rate").isNull() | (F.col("weekly_rate") == 0))
    reason = F.when(F.col("weekly_rate").isNull(), F.lit("single")).otherwise(F.lit("flat"))
    return stalled.select("location", "date", "first_pct", reason.alias("reason"))


def projected_completion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day each entity reaches 100% at its current positive pace."""
    pace = pace_first(spark, data_dir)
    moving = pace.where((F.col("weekly_rate") > 0) & F.col("weeks_to_target").isNotNull())
    days = F.greatest(F.lit(0), round_half_even(F.col("weeks_to_target") * F.lit(7.0), 0).cast("int"))
    return moving.select("location", "date", "weeks_to_target",
                         F.date_add(F.col("date"), days).alias("completion"))


def reportable_forecasts(pace: DataFrame) -> DataFrame:
    return (pace.where(is_finite(F.col("weekly_rate")) & is_finite(F.col("weeks_to_target")))
            .withColumn("first_pct", round_half_even(F.col("first_pct"), 2))
            .withColumn("weeks_to_target",
                        round_half_even(F.col("weeks_to_target"), 0).cast("bigint")))


def reportable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-dose forecasts fit to publish, rounded as the report shows them."""
    return reportable_forecasts(pace_first(spark, data_dir)).select(
        "location", "iso_code", "date", "first_pct", "weekly_rate", "weeks_to_target")


def paired_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-dose forecast with the vaccines list and, when both forecasts end on
    the same day, the full-dose forecast."""
    df = I.progress(spark, data_dir)
    first = first_dose_pace(df).withColumnsRenamed(
        {"weekly_rate": "first_weekly_rate", "weeks_to_target": "first_weeks"})
    first = enrich(first, I.locations(spark, data_dir), ["location", "iso_code"], ["vaccines"])
    full = full_dose_pace(df).withColumnsRenamed(
        {"weekly_rate": "full_weekly_rate", "weeks_to_target": "full_weeks"})
    out = enrich(first, full, ["location", "iso_code", "date"],
                 ["full_pct", "full_weekly_rate", "full_weeks"])
    return out.select("location", "iso_code", "date", "vaccines", "first_pct",
                      "first_weekly_rate", "first_weeks", "full_pct", "full_weekly_rate",
                      "full_weeks")


def enrich_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every progress row with its entity's vaccines list; NULL codes match."""
    df = I.progress(spark, data_dir).select("location", "iso_code", "date", I.FIRST, I.FULL)
    return enrich(df, I.locations(spark, data_dir), ["location", "iso_code"], ["vaccines"])


def dose_gap_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest first-dose and newest full-dose shares and the gap between them."""
    df = I.progress(spark, data_dir)
    first_day = F.when(F.col(I.FIRST).isNotNull(), F.col("date"))
    full_day = F.when(F.col(I.FULL).isNotNull(), F.col("date"))
    agg = df.groupBy("location").agg(
        F.max(first_day).alias("first_date"), F.max_by(I.FIRST, first_day).alias("first_pct"),
        F.max(full_day).alias("full_date"), F.max_by(I.FULL, full_day).alias("full_pct"))
    both = agg.where(F.col("first_date").isNotNull() & F.col("full_date").isNotNull())
    return both.select("location", "first_date", "first_pct", "full_date", "full_pct",
                       (F.col("first_pct") - F.col("full_pct")).alias("gap"))


MEASURES = {"first": I.FIRST, "full": I.FULL}
MILESTONES = (50, 70)


def milestone_rows(df: DataFrame) -> DataFrame:
    """(location, measure, threshold, date) for every value at or above a threshold."""
    items = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(t).alias("threshold"),
                               F.col(c).alias("value"))
                      for m, c in MEASURES.items() for t in MILESTONES])
    rows = df.select("location", "date", F.inline(items))
    return rows.where(F.col("value") >= F.col("threshold"))


def coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day each entity's first-dose and full shares reached 50 and 70."""
    rows = milestone_rows(I.progress(spark, data_dir))
    return (rows.groupBy("location", "measure", "threshold").agg(F.min("date").alias("reached"))
            .select("location", "measure", F.col("threshold").cast("int"), "reached"))


def vaccine_product_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vaccine product: entities listing it and their mean latest first-dose share."""
    locs = I.locations(spark, data_dir).select("location", "vaccines").distinct()
    listed = (locs.select("location", F.explode(F.split("vaccines", ",")).alias("product"))
              .select("location", F.btrim("product", F.lit(" ")).alias("product")).distinct())
    pace = pace_first(spark, data_dir).select(F.col("location").alias("_loc"), "first_pct")
    joined = listed.join(pace, listed["location"] == pace["_loc"], "left")
    return joined.groupBy("product").agg(F.count(F.lit(1)).alias("entities"),
                                         F.avg("first_pct").alias("mean_first_pct"))
