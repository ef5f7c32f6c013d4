"""The report job and the jobs built on it: stored report, scores, heat cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.functions.colours import HEAT_STOPS, HEAT_STOPS_ES
from pacecurve.functions.dates import day_month_text
from pacecurve.functions.numbers import round_half_even
from pacecurve.functions.text import replace_all
from pacecurve.operators.labels import label_entities, translate
from pacecurve.operators.matching import enrich
from pacecurve.operators.quality import keep_reportable
from pacecurve.operators.ranking import competition_rank
from pacecurve.operators.scoring import heat_cells, minmax_scores as add_scores, number_text
from pacecurve.plans import inputs as I
from pacecurve.plans.progress import first_dose_pace, full_dose_pace
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.session import fresh_dir
from pacecurve.sources.sinks import read_report, write_report

REPORT_COLUMNS = ("label", "updated", "first_pct", "weekly_rate", "weeks_to_target", "cases", "deaths")


def build_report(pace: DataFrame, curves: DataFrame, codes: DataFrame, dictionary: DataFrame,
                 rules: ReportRules = DEFAULT_RULES, share: str = "first_pct",
                 sort_by: str | None = None, kept: Sequence[str] = ()) -> DataFrame:
    """Compose forecasts, curves and labels into the published, sorted rows.

    ``pace`` is one row per entity (a forecast whose coverage column is
    ``share``), ``curves`` one row per entity with ``cases`` and ``deaths``
    arrays.  Rows come with the largest value of ``sort_by`` first (by default
    the coverage; or ``weekly_rate`` or ``weeks_to_target``), then by label.
    Columns of ``pace`` that are ``kept`` come first; those that the curves have
    too must match.
    """
    shared = [k for k in kept if k in curves.columns]
    c = curves.select(F.col("entity").alias("location"), *shared, "cases", "deaths")
    rows = pace.join(c, ["location", *shared], "left")
    rows = label_entities(rows, codes, overrides=rules.label_overrides)
    rows = keep_reportable(rows, finite=["weekly_rate", "weeks_to_target"],
                           exclude={"label": rules.excluded_labels})
    rows = rows.withColumn("label", replace_all(F.col("label"), rules.label_rewrites))
    rows = keep_reportable(rows, not_null=["label"], exclude={"label": rules.dropped_labels})
    rows = translate(rows, "label", dictionary)
    out = rows.select(
        *kept, "label",
        day_month_text(F.col("date"), rules.month_language).alias("updated"),
        round_half_even(F.col(share), 2).alias(share),
        "weekly_rate",
        round_half_even(F.col("weeks_to_target"), 0).cast("bigint").alias("weeks_to_target"),
        "cases", "deaths")
    return out.orderBy(F.col(sort_by or share).desc_nulls_last(), F.col("label").asc_nulls_last())


def report_inputs(spark: SparkSession, data_dir: str, rules: ReportRules = DEFAULT_RULES):
    """(forecasts, curves) over the progress feed without the excluded entities."""
    progress = I.progress(spark, data_dir, exclude=rules.excluded_entities)
    return first_dose_pace(progress, rules), I.curves(spark, data_dir, progress, rules)


def report_rows(spark: SparkSession, data_dir: str, rules: ReportRules = DEFAULT_RULES,
                sort_by: str | None = None) -> DataFrame:
    """The report's rows as a lazy, sorted DataFrame (nothing written)."""
    pace, curves = report_inputs(spark, data_dir, rules)
    return build_report(pace, curves, I.codes(spark, data_dir), I.dictionary(spark, data_dir), rules, sort_by=sort_by)


def publish_report(spark: SparkSession, data_dir: str, out: str,
                   rules: ReportRules = DEFAULT_RULES, sort_by: str | None = None) -> DataFrame:
    """Write the report to ``out`` (replacing an earlier write) and read it back.

    The stored report keeps the order of ``sort_by``."""
    write_report(report_rows(spark, data_dir, rules, sort_by), out)
    return read_report(spark, out)


def progress_report(spark: SparkSession, data_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One published row per reportable entity: coverage, pace, weeks to 100%,
    weekly case and death curves; sorted by coverage, then label.

    The report is stored as Parquet (arrays and row order kept) in a new
    folder under the shared folder and returned as read back from it.
    """
    return publish_report(spark, data_dir, fresh_dir(spark, "report"), rules)


def report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, computed once, written twice to one new folder and read back
    in order: the second write replaces the first."""
    report = stored_report(spark, data_dir)
    out = fresh_dir(spark, "report")
    write_report(report, out)
    write_report(report, out)
    return read_report(spark, out)


def report_sort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report row's position by coverage, by pace and by weeks left, largest first."""
    ranked = stored_report(spark, data_dir).select("label", "first_pct", "weekly_rate", "weeks_to_target",
                                                   F.round("weekly_rate", 6).alias("_pace"))
    for value, position in (("first_pct", "by_coverage"), ("_pace", "by_pace"), ("weeks_to_target", "by_weeks")):
        ranked = competition_rank(ranked, value, out=position)
    return ranked.drop("_pace")


def full_dose_report(spark: SparkSession, data_dir: str,
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The report driven by the fully vaccinated share: its coverage, pace and
    weeks to 100%, with the same curves, labels, filters and order."""
    progress = I.progress(spark, data_dir, exclude=rules.excluded_entities)
    pace = full_dose_pace(progress, rules)
    curves = I.curves(spark, data_dir, progress, rules)
    return build_report(pace, curves, I.codes(spark, data_dir), I.dictionary(spark, data_dir), rules,
                        share="full_pct")


def scored_report(report: DataFrame) -> DataFrame:
    return add_scores(report, {"weeks_to_target": "time_score", "weekly_rate": "pace_score"})


def stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report stored once in the shared folder and read back.

    Scoring reads the report twice (table bounds, then rows); reading the
    stored copy computes the feeds once and cuts the lineage.
    """
    return progress_report(spark, data_dir)


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with table-relative scores for weeks to target and weekly pace."""
    return scored_report(stored_report(spark, data_dir)).select(
        "label", "weeks_to_target", "weekly_rate", "time_score", "pace_score")


def heat_table(spark: SparkSession, data_dir: str, stops=HEAT_STOPS) -> DataFrame:
    """Report rows with heat colours and display text for weeks and pace.

    Scores run along ``stops`` (low weeks-to-target takes the first colour);
    for pace the ramp runs the other way.
    """
    scored = scored_report(stored_report(spark, data_dir))
    cells = heat_cells(scored, {"time_score": ("time_colour", False), "pace_score": ("pace_colour", True)},
                       stops=stops)
    return cells.select("label", "time_colour", "pace_colour",
                        number_text(F.col("weeks_to_target"), 0).alias("time_text"),
                        number_text(F.col("weekly_rate"), 2).alias("pace_text"))


def heat_table_es(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat table of the Spanish page: the same rows and text, coloured on
    its teal, off-white and orange ramp."""
    return heat_table(spark, data_dir, stops=HEAT_STOPS_ES)


def load_progress_feed(progress: DataFrame, locations: DataFrame, out: str, quarantine: str,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Validate, deduplicate and enrich the progress feed, and store it.

    Rows without a location or date go to ``quarantine``; exact repeats of an
    entity-day collapse; excluded entities are dropped; the vaccines list is
    attached with NULL codes matching.  Returns the stored table.
    """
    spark = progress.sparkSession
    valid = F.col("location").isNotNull() & F.col("date").isNotNull()
    progress.where(~valid).write.mode("overwrite").parquet(quarantine)
    clean = (progress.where(valid & ~F.col("location").isin(list(rules.excluded_entities)))
             .groupBy("location", "iso_code", "date")
             .agg(F.max(I.FIRST).alias("first_pct"), F.max(I.FULL).alias("full_pct")))
    clean = enrich(clean, locations, ["location", "iso_code"], ["vaccines"])
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def progress_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The progress feed as a stored, validated entity-day table with vaccines."""
    root = fresh_dir(spark, "progress_feed")
    return load_progress_feed(I.progress(spark, data_dir), I.locations(spark, data_dir),
                              f"{root}/clean", f"{root}/quarantine")
