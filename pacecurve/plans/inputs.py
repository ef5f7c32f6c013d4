"""Inputs shared by the jobs: the stored tables and what Spark derives from them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.functions.text import replace_all
from pacecurve.operators import series as S
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.sources import tables as T
from pacecurve.sources.wide import day_columns, unpivot_days

FIRST = "people_vaccinated_per_hundred"
FULL = "people_fully_vaccinated_per_hundred"
BOOSTERS = "total_boosters_per_hundred"


def progress(spark: SparkSession, data_dir: str, exclude=()) -> DataFrame:
    df = T.read_table(spark, data_dir, T.PROGRESS)
    if exclude:
        df = df.where(~F.col("location").isin(list(exclude)))
    return df


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.LOCATIONS)


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.CODES)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.DICTIONARY)


def wide_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """{series: wide feed}: 'cases' from the confirmed feed, 'deaths' from deaths."""
    return {s: T.read_table(spark, data_dir, name) for s, name in T.WIDE_FEEDS.items()}


def reported_entities(progress_df: DataFrame, value: str = FIRST) -> DataFrame:
    """Distinct entities with some non-NULL first-dose share: those with a forecast."""
    return progress_df.where(F.col(value).isNotNull()).select("location").distinct()


def entity_counts(spark: SparkSession, data_dir: str, progress_df: DataFrame,
                  rules: ReportRules = DEFAULT_RULES, series: Iterable[str] = tuple(T.WIDE_FEEDS)) -> DataFrame:
    """Long (entity, series, date, cumulative) rows of the count feeds' rows whose
    rewritten country is a reported entity; NULL cells kept.  Only the feeds of
    the wanted ``series`` are read.

    The semi join runs on the wide rows, before the unpivot multiplies them
    by the number of day columns.
    """
    entities = reported_entities(progress_df)
    parts = []
    for name in series:
        wide = T.read_table(spark, data_dir, T.WIDE_FEEDS[name])
        days, _ = day_columns(spark, wide)
        rows = wide.withColumn("_entity", replace_all(F.col("country_region"), rules.feed_rewrites))
        rows = rows.join(entities, rows["_entity"] == entities["location"], "left_semi")
        parts.append(unpivot_days(rows, {"entity": F.col("_entity"), "series": F.lit(name)}, days))
    return reduce(DataFrame.unionByName, parts)


def align_counts(counts: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Entity and total series aligned on their onset, clustered by entity.

    Shuffles: the roll-up (combined map-side, the total in the same
    aggregate) and one repartition on the entity; every later per-entity
    step reuses it.
    """
    rollup = S.rollup_with_total(counts, label=rules.total_label)
    clustered = S.cluster_by_entity(rollup)
    return S.align_to_onset(clustered, period=rules.period)


def aligned_counts(spark: SparkSession, data_dir: str, progress_df: DataFrame,
                   rules: ReportRules = DEFAULT_RULES, series: Iterable[str] = tuple(T.WIDE_FEEDS)) -> DataFrame:
    return align_counts(entity_counts(spark, data_dir, progress_df, rules, series), rules)


def daily_of(counts: DataFrame, rules: ReportRules = DEFAULT_RULES, revisions: str = "abs") -> DataFrame:
    """New counts per entity, series and day of long cumulative ``counts``."""
    return (S.increments(align_counts(counts, rules), revisions=revisions)
            .select("entity", "series", "date", "week_index", "increment"))


def curves_of(counts: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Weekly curves of long cumulative ``counts``, one row per entity."""
    return S.to_curves(S.period_totals(daily_of(counts, rules), count_by=("entity",), min_rows=rules.min_week_rows))


def daily_counts(spark, data_dir, progress_df, rules=DEFAULT_RULES, revisions="abs") -> DataFrame:
    return daily_of(entity_counts(spark, data_dir, progress_df, rules), rules, revisions)


def weekly_pooled(spark, data_dir, progress_df, rules=DEFAULT_RULES) -> DataFrame:
    daily = daily_counts(spark, data_dir, progress_df, rules)
    return S.period_totals(daily, count_by=("entity",), min_rows=rules.min_week_rows)


def curves(spark, data_dir, progress_df, rules=DEFAULT_RULES) -> DataFrame:
    return curves_of(entity_counts(spark, data_dir, progress_df, rules), rules)
