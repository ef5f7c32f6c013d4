"""Stored input tables, one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the stored inputs of the report.
PROGRESS = "vax_progress"
LOCATIONS = "vax_locations"
CODES = "country_codes"
DICTIONARY = "label_translations"
CONFIRMED = "confirmed_wide"
DEATHS = "deaths_wide"
PUBLISHED = "published_files"

# Series tag of each wide count feed.
WIDE_FEEDS = {"cases": CONFIRMED, "deaths": DEATHS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored as Parquet under ``data_dir``.

    Only the columns and rows a job uses are scanned: Catalyst prunes the
    read schema and pushes filters into the Parquet reader.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
