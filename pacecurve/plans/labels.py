"""Jobs that name entities: code-list labels, translations, date text, code list hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.functions.text import trim_spaces
from pacecurve.operators.labels import label_entities, localize_dates, translate
from pacecurve.operators.quality import drop_empty as drop_empty_table
from pacecurve.plans import inputs as I
from pacecurve.plans.progress import first_dose_pace, pace_first
from pacecurve.plans.rules import DEFAULT_RULES


def labelled_forecasts(pace: DataFrame, codes: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return label_entities(pace, codes, overrides=rules.label_overrides)


def entity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish display label of each forecast entity: code-list name or fixed override."""
    pace = pace_first(spark, data_dir)
    return labelled_forecasts(pace, I.codes(spark, data_dir)).select("location", "iso_code", "label")


def translated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese label of each labelled entity through the trimmed dictionary."""
    labels = entity_labels(spark, data_dir).where(F.col("label").isNotNull())
    return translate(labels, "label", I.dictionary(spark, data_dir), out="label_pt") \
        .select("location", "label", "label_pt")


def _localized(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    pace = first_dose_pace(I.progress(spark, data_dir))
    return localize_dates(pace, "date", language).select("location", "date", "updated")


def localized_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report day of each forecast entity as Spanish day-and-month text."""
    return _localized(spark, data_dir, "es")


def localized_dates_pt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report day of each forecast entity as Portuguese day-and-month text."""
    return _localized(spark, data_dir, "pt")


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code list without all-empty rows and all-empty columns."""
    return drop_empty_table(I.codes(spark, data_dir))


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes (the NULL code as one group) carrying more than one Spanish name."""
    codes = I.codes(spark, data_dir)
    agg = codes.groupBy("iso3c").agg(F.array_sort(F.collect_set("un_name_es")).alias("names"))
    return agg.where(F.size("names") > 1)


def dictionary_trim_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary keys equal once trimmed, with their competing translations."""
    d = I.dictionary(spark, data_dir)
    agg = d.groupBy(trim_spaces(F.col("nombre_espanol")).alias("key")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("nombres_pt")).alias("values"),
        F.min("nombres_pt").alias("chosen"))
    return agg.where(F.col("entries") >= 2)
