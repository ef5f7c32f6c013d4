"""The stored report, brought up to date after a publication by rewriting only what it changes.

The report lies in buckets by entity, each a folder that is never changed once
written.  A list of the folders that make up the report is stored last, as a new
edition: readers see either the old report or the new one, and a run that stops
early leaves the old one.

Beside the rows, the store keeps a fingerprint of each entity's observations and
all curves.  A refresh compares fingerprints, works out the forecasts of changed
entities alone, and reads the count feeds again only if entities joined or left,
since they make up the total.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.operators import pace as P
from pacecurve.plans import inputs as I
from pacecurve.plans.progress import first_dose_pace
from pacecurve.plans.report import REPORT_COLUMNS, build_report
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.session import fresh_dir

BUCKETS = 64
ROWS = ("entity string, label string, updated string, first_pct double, weekly_rate double, weeks_to_target bigint, "
        "cases array<bigint>, deaths array<bigint>")


def fingerprints(progress: DataFrame) -> DataFrame:
    """One number per entity that changes with any of its observations, but not with copies or order."""
    days = P.distinct_days(progress, ["location"], "date", I.FIRST, carry=["iso_code"])
    return days.groupBy("location").agg(F.bit_xor(F.xxhash64("date", I.FIRST, F.coalesce("iso_code", F.lit("")))).alias("print"))


def current_parts(spark: SparkSession, out: str) -> dict[str, str]:
    """The folders of the newest edition by name; none if nothing is stored."""
    try:
        listed = spark.read.schema("edition int, name string, path string").parquet(f"{out}/editions")
        newest = listed.where(F.col("edition") == listed.agg(F.max("edition")).first()[0]).collect()
    except AnalysisException:
        return {}
    return {r["name"]: r["path"] for r in newest} | {"edition": str(newest[0]["edition"])}


def stored_rows(spark: SparkSession, parts: dict[str, str], buckets: set[int] | None = None) -> DataFrame:
    """The report's rows with their entity, from all buckets or some."""
    paths = [p for n, p in parts.items() if n.isdigit() and (buckets is None or int(n) in buckets)]
    return spark.read.schema(ROWS).parquet(*paths) if paths else spark.createDataFrame([], ROWS)


def _content() -> Column:
    """A row's values as one text, with the pace to 6 decimals."""
    return F.to_json(F.struct(*[F.round(c, 6).alias(c) if c == "weekly_rate" else F.col(c) for c in REPORT_COLUMNS]),
                     {"ignoreNullFields": "false"})


def _bucket(entity: str = "entity") -> Column:
    return F.pmod(F.xxhash64(entity), F.lit(BUCKETS)).cast("int")


def refresh_report(spark: SparkSession, data_dir: str, progress: DataFrame, out: str,
                   rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Make the report under ``out`` that of ``progress`` and return it in its order, with ``changed``.

    ``changed`` is false where the stored report held an equal row.  The first
    call stores the whole report.  The other tables in ``data_dir`` must be the
    ones that the stored report was made from.
    """
    parts = current_parts(spark, out)
    progress = progress.where(~F.col("location").isin(list(rules.excluded_entities)))
    work, run = fresh_dir(spark, "refresh"), fresh_dir(spark, "edition").rpartition("-")[2]
    fingerprints(progress).write.parquet(f"{work}/prints")
    now = spark.read.parquet(f"{work}/prints")
    before = spark.read.parquet(parts["prints"]) if parts else now.limit(0)
    (now.join(before.withColumnRenamed("print", "old"), "location", "full").where("NOT print <=> old")
     .select("location", F.expr("print IS NULL OR old IS NULL").alias("moved")).write.parquet(f"{work}/affected"))
    affected = spark.read.parquet(f"{work}/affected")
    unchanged = lambda df: df.withColumn("changed", F.lit(False))
    if parts and affected.isEmpty():
        return _in_order(unchanged(stored_rows(spark, parts)))

    if not parts or not affected.where("moved").isEmpty():
        parts["curves"] = f"{out}/curves-{run}"
        I.curves(spark, data_dir, progress, rules).write.parquet(parts["curves"])
        total = spark.createDataFrame([(rules.total_label, False)], "location string, moved boolean")
        affected = affected.unionByName(total)  # its curves follow from those of all entities
    names = affected.select("location").distinct()
    pace = first_dose_pace(progress.join(names, "location", "left_semi"), rules)
    report = build_report(pace, spark.read.parquet(parts["curves"]), I.codes(spark, data_dir), I.dictionary(spark, data_dir),
                          rules, kept=["location"])
    report.withColumnRenamed("location", "entity").write.parquet(f"{work}/rows")
    fresh = spark.read.schema(ROWS).parquet(f"{work}/rows")

    # buckets in which some entity has other rows than before
    names = names.withColumnRenamed("location", "entity")
    held = lambda df, name: df.groupBy("entity").agg(F.array_sort(F.collect_list(_content())).alias(name))
    old = stored_rows(spark, parts)
    differ = held(fresh, "new").join(held(old.join(names, "entity", "left_semi"), "old"), "entity", "full").where("NOT new <=> old")
    dirty = {r[0] for r in differ.select(_bucket()).distinct().collect()}
    kept = unchanged(stored_rows(spark, parts, set(range(BUCKETS)) - dirty))
    contents = old.select(_content().alias("_row")).distinct()
    if dirty:
        inside = _bucket().isin(sorted(dirty))
        rows = stored_rows(spark, parts, dirty).join(names, "entity", "left_anti").unionByName(fresh.where(inside))
        rows.withColumn("bucket", _bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{out}/rows-{run}")
        filled = {r[0] for r in rows.select(_bucket()).distinct().collect()}
        parts = {n: p for n, p in parts.items() if not n.isdigit() or int(n) not in dirty}
        parts |= {str(b): f"{out}/rows-{run}/bucket={b}" for b in filled}
    parts["prints"] = f"{out}/prints-{run}"
    now.write.parquet(parts["prints"])
    edition = int(parts.pop("edition", 0)) + 1
    (spark.createDataFrame([(edition, n, p) for n, p in parts.items()], "edition int, name string, path string").coalesce(1)
     .write.mode("append").parquet(f"{out}/editions"))
    written = stored_rows(spark, parts, dirty).withColumn("_now", _content())
    compared = written.join(contents, F.col("_now") == F.col("_row"), "left").withColumn("changed", F.col("_row").isNull())
    return _in_order(kept.unionByName(compared.drop("_now", "_row")))


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("first_pct").desc_nulls_last(), F.col("label").asc_nulls_last()).select(*REPORT_COLUMNS, "changed")
