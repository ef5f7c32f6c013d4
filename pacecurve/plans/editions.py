"""Editions of stored results: the report as of every month's end, and what differs between two editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacecurve.operators import pace as P
from pacecurve.operators import series as S
from pacecurve.plans import inputs as I
from pacecurve.plans.report import REPORT_COLUMNS, build_report
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.session import fresh_dir
from pacecurve.sources.sinks import ORDER_COLUMN

BUCKETS = 64


def month_ends(progress: DataFrame) -> Column:
    """The last days of all months in which something was reported, as a fixed array."""
    months = progress.where("date IS NOT NULL").select(F.last_day("date")).distinct().collect()
    return F.array(*[F.lit(r[0]) for r in sorted(months)]).cast("array<date>")


def archive_reports(spark: SparkSession, data_dir: str, out: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Store the report as it would have been published at every month's end, one folder per edition.

    A forecast holds from its day until the entity's next observation, so the
    history of forecasts gives each edition's with one pass over the feed.
    Provinces are added up once; the days of the entities that an edition knows
    are then dealt out to it.
    """
    ends = month_ends(I.progress(spark, data_dir))
    progress = I.progress(spark, data_dir, exclude=rules.excluded_entities)
    history = P.pace_history(progress, ["location"], "date", I.FIRST, rules.last_n, rules.target, rules.period, "first_pct", carry=["iso_code"])
    following = F.lead("date").over(Window.partitionBy("location").orderBy("date"))
    pace = (history.withColumn("_next", following)
            .withColumn("edition", F.explode(F.filter(ends, lambda e: (e >= F.col("date")) & (F.col("_next").isNull() | (e < F.col("_next"))))))
            .drop("_next"))

    known = progress.where(F.col(I.FIRST).isNotNull()).groupBy(F.col("location").alias("entity")).agg(F.min("date").alias("_since"))
    daily = S.rollup_series(I.entity_counts(spark, data_dir, progress, rules)).join(known, "entity")
    dealt = daily.select(F.explode(F.filter(ends, lambda e: e >= F.greatest("date", "_since"))).alias("edition"),
                         "entity", "series", "date", "cumulative")
    total = dealt.groupBy("edition", "series", "date").agg(F.sum("cumulative").alias("cumulative"))
    both = dealt.unionByName(total.withColumn("entity", F.lit(rules.total_label)))
    # each edition's entity is an entity of its own to the steps of a curve
    own = both.select(F.struct("edition", "entity").alias("entity"), "series", "date", "cumulative")
    steps = S.increments(S.align_to_onset(S.cluster_by_entity(own), period=rules.period))
    curves = S.to_curves(S.period_totals(steps, count_by=("entity",), min_rows=rules.min_week_rows)).select("entity.*", "cases", "deaths")

    rows = build_report(pace, curves, I.codes(spark, data_dir), I.dictionary(spark, data_dir), rules, kept=["edition"])
    (rows.orderBy("edition", F.col("first_pct").desc_nulls_last(), F.col("label").asc_nulls_last())
     .withColumn(ORDER_COLUMN, F.monotonically_increasing_id()).write.partitionBy("edition").mode("overwrite").parquet(out))
    return spark.read.parquet(out).orderBy("edition", ORDER_COLUMN).select("edition", *REPORT_COLUMNS)


def report_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's archive: every month's end with the data known by then."""
    return archive_reports(spark, data_dir, fresh_dir(spark, "report-archive"))


def store_history(history: DataFrame, out: str) -> None:
    """Store an edition of the pace history with checksums of its entities, in buckets by entity."""
    bucket = F.pmod(F.xxhash64("location"), F.lit(BUCKETS)).cast("int")
    history.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{out}/days")
    values = [x for c in ("first_pct", "weekly_rate") for x in (F.col(c).isNull(), F.round(c, 6))]
    (history.groupBy(bucket.alias("bucket"), "location").agg(F.bit_xor(F.xxhash64("date", *values)).alias("checksum"))
     .write.parquet(f"{out}/entities"))


def changed_history(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Days that differ between two stored editions of the pace history.

    Checksums lead the way down: from buckets to the entities in them, and to
    the days of those that differ.  Nothing else is read or joined.
    """
    sums = {side: spark.read.schema("bucket int, location string, checksum long").parquet(f"{path}/entities")
            for side, path in (("old", old), ("new", new))}
    roots = [s.groupBy("bucket").agg(F.bit_xor(F.xxhash64("location", "checksum")).alias(side)) for side, s in sums.items()]
    buckets = [r[0] for r in roots[0].join(roots[1], "bucket", "full").where("NOT old <=> new").select("bucket").collect()]
    inside = F.col("bucket").isin(buckets)
    sides = [s.where(inside).select("location", F.col("checksum").alias(side)) for side, s in sums.items()]
    entities = sides[0].join(sides[1], "location", "full").where("NOT old <=> new").select("location")
    days = [spark.read.schema("location string, date date, first_pct double, weekly_rate double, bucket int").parquet(f"{path}/days")
            .where(inside).join(entities, "location", "left_semi")
            .select("location", "date", F.col("first_pct").alias(f"{side}_pct"), F.col("weekly_rate").alias(f"{side}_rate"), F.lit(True).alias(side))
            for side, path in (("old", old), ("new", new))]
    both = days[0].join(days[1], ["location", "date"], "full")
    same = F.lit(True)
    for c in ("pct", "rate"):
        same &= F.round(f"old_{c}", 6).eqNullSafe(F.round(f"new_{c}", 6))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").when(~same, "revised")
    return both.select("location", "date", change.alias("change"), "old_pct", "new_pct", "old_rate", "new_rate").where("change IS NOT NULL")


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Past paces that differ between two progress tables, by way of their stored histories."""
    spark = old.sparkSession
    paths = [fresh_dir(spark, "pace-history") for _ in range(2)]
    for progress, path in zip((old, new), paths):
        store_history(P.pace_history(progress, ["location"], "date", I.FIRST, out_value="first_pct").drop("weeks_to_target"), path)
    return changed_history(spark, *paths)
