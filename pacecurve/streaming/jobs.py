"""Streaming jobs: progress ingest, pace, milestones, daily counts and curves.

All jobs read a folder of Parquet files as a stream (all that have arrived in one
micro-batch, unless ``max_files`` bounds it), write to durable folders and keep a checkpoint.  Run with
``available_now=True`` they process what has arrived and stop; run again
with the same folders they resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacecurve.functions.text import replace_all
from pacecurve.operators import series as S
from pacecurve.plans import inputs as I
from pacecurve.plans.counts import daily_new_from_totals
from pacecurve.plans.progress import first_dose_pace, milestone_rows
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.session import fresh_dir
from pacecurve.streaming.changelog import changelog_writer, current

# What identifies a row of each job's changelog.
PACE_KEYS = ["location", "iso_code", "date"]
MILESTONE_KEYS = ["location", "measure", "threshold"]
COUNTRY_KEYS = ["country", "series", "date"]
ENTITY_KEYS = ["entity", "series", "date"]

PROGRESS_COLUMNS = ["location", "iso_code", "date", I.FIRST, I.FULL]


def _stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- progress ingest -----------------------------------------------------------------

def ingest_progress(spark: SparkSession, source: str, schema: T.StructType, table: str,
                    quarantine: str, checkpoint: str, max_files: int | None = None,
                    available_now: bool = True):
    """Append each new entity-day of the progress feed to ``table`` once.

    Repeats within or across batches are dropped by the streaming
    de-duplication state (keyed by entity and day, held in the checkpoint);
    late rows are applied whenever they arrive.  Rows without a location or
    day go to ``quarantine``.  Both sinks are exactly-once file sinks.

    The state holds one key per entity-day seen, however old, so that no row
    is lost for arriving late.
    """
    rows = _stream(spark, source, schema, max_files)
    valid = F.col("location").isNotNull() & F.col("date").isNotNull()
    q1 = _run(rows.where(~valid).writeStream.format("parquet").option("path", quarantine),
              f"{checkpoint}/quarantine", available_now)
    clean = rows.where(valid).select(*PROGRESS_COLUMNS).dropDuplicates(["location", "date"])
    q2 = _run(clean.writeStream.format("parquet").option("path", table).outputMode("append"),
              f"{checkpoint}/table", available_now)
    return q1, q2


# --- first-dose pace -------------------------------------------------------------------

def stream_pace(spark: SparkSession, source: str, schema: T.StructType, changes: str,
                checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Keep each entity-day's first-dose share current as progress rows arrive.

    A built-in aggregate, combined before the shuffle, so an entity whose rows
    fill a batch sends one row per day from each task.  Arrival order and
    repeats don't matter.  :func:`current_pace` computes the forecast on read.
    """
    rows = _stream(spark, source, schema, max_files).where(F.col(I.FIRST).isNotNull() & F.col("date").isNotNull())
    agg = rows.groupBy("location", "iso_code", "date").agg(F.max(I.FIRST).alias(I.FIRST))
    return _run(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)),
                checkpoint, available_now)


def current_pace(spark: SparkSession, changes: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    days = current(spark, changes, PACE_KEYS)
    return first_dose_pace(days, rules).select(
        "location", "iso_code", "date", "first_pct", "weekly_rate", "weeks_to_target")


# --- coverage milestones --------------------------------------------------------------------

def stream_milestones(spark: SparkSession, source: str, schema: T.StructType, changes: str,
                      checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Earliest day each share reached 50 and 70, updated as rows arrive; a late
    earlier day lowers the answer."""
    rows = milestone_rows(_stream(spark, source, schema, max_files))
    agg = rows.groupBy("location", "measure", "threshold").agg(F.min("date").alias("reached"))
    return _run(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)),
                checkpoint, available_now)


def current_milestones(spark: SparkSession, changes: str) -> DataFrame:
    return (current(spark, changes, MILESTONE_KEYS)
            .select("location", "measure", F.col("threshold").cast("int"), "reached"))


# --- daily new counts per feed country -----------------------------------------------------

def stream_country_totals(spark: SparkSession, source: str, schema: T.StructType, changes: str,
                          checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Per feed country, series and day: the running sum of non-NULL cells and
    their count, updated in the changelog as long count rows arrive."""
    rows = _stream(spark, source, schema, max_files)
    agg = rows.groupBy("country", "series", "date").agg(
        F.sum("cumulative").alias("total"), F.count("cumulative").alias("cells"))
    return _run(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)),
                checkpoint, available_now)


def current_daily_new(spark: SparkSession, changes: str) -> DataFrame:
    totals = current(spark, changes, COUNTRY_KEYS)
    return daily_new_from_totals(totals.where(F.col("cells") > 0).select("country", "series", "date", "total"))


# --- weekly curves ------------------------------------------------------------------------

def stream_entity_totals(spark: SparkSession, source: str, schema: T.StructType,
                         progress: DataFrame, changes: str, checkpoint: str,
                         rules: ReportRules = DEFAULT_RULES, max_files: int | None = None,
                         available_now: bool = True):
    """Per reported entity, series and day: the roll-up of non-zero province cells,
    kept current in the changelog as long count rows arrive.

    The reported entities are stored once per run; micro-batches join to
    that short list, not to the progress feed."""
    stored = fresh_dir(spark, "reported-entities")
    I.reported_entities(progress).write.parquet(stored)
    entities = spark.read.parquet(stored)
    rows = _stream(spark, source, schema, max_files)
    rows = rows.withColumn("entity", replace_all(F.col("country"), rules.feed_rewrites))
    rows = rows.join(entities, rows["entity"] == entities["location"], "left_semi")
    agg = S.rollup_series(rows.select("entity", "series", "date", "cumulative"))
    return _run(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)),
                checkpoint, available_now)


def current_curves(spark: SparkSession, changes: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    rollup = current(spark, changes, ENTITY_KEYS)
    total = S.total_series(rollup, label=rules.total_label)
    onset = S.align_to_onset(S.cluster_by_entity(rollup.unionByName(total)), period=rules.period)
    daily = S.increments(onset).select("entity", "series", "date", "week_index", "increment")
    return S.to_curves(S.period_totals(daily, count_by=("entity",), min_rows=rules.min_week_rows))
