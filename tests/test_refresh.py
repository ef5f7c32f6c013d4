"""Refreshing the stored report against building it anew, and what a refresh leaves alone."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from pacecurve.plans import inputs as I
from pacecurve.plans.progress import first_dose_pace
from pacecurve.plans.refresh import current_parts, refresh_report
from pacecurve.plans.report import build_report
from pacecurve.plans.rules import DEFAULT_RULES
from pacecurve.session import fresh_dir


def whole_report(spark, folder, progress):
    progress = progress.where(~F.col("location").isin(list(DEFAULT_RULES.excluded_entities)))
    return [tuple(r) for r in build_report(first_dose_pace(progress), I.curves(spark, folder, progress), I.codes(spark, folder),
                                           I.dictionary(spark, folder)).collect()]


def files(out):
    root = Path(out.removeprefix("file:"))
    return {str(p): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_refreshes_equal_a_whole_build(spark, odd_dir):
    folder = odd_dir
    out, progress = fresh_dir(spark, "refreshed"), I.progress(spark, folder).cache()
    first = refresh_report(spark, folder, progress, out).collect()
    assert [tuple(r)[:-1] for r in first] == whole_report(spark, folder, progress)
    assert first and all(r["changed"] for r in first)
    stored = files(out)

    # the same rows in another order, some repeated: nothing is written
    again = refresh_report(spark, folder, progress.unionAll(progress.limit(50)).repartition(3), out).collect()
    assert [r[:-1] for r in again] == [r[:-1] for r in first] and not any(r["changed"] for r in again)
    assert files(out) == stored

    # one entity's newest share is revised: only its bucket is written
    entity = first_dose_pace(progress).where("weeks_to_target > 0 AND iso_code IS NOT NULL AND location NOT LIKE '%World%'")
    labelled = I.codes(spark, folder).where("un_name_es IS NOT NULL").select(F.col("iso3c").alias("iso_code"))
    entity, day = entity.join(labelled, "iso_code", "left_semi").orderBy("location").select("location", "date").first()
    revised = progress.withColumn(I.FIRST, F.when((F.col("location") == entity) & (F.col("date") == day), F.col(I.FIRST) + 3)
                                  .otherwise(F.col(I.FIRST)))
    before = current_parts(spark, out)
    changed = refresh_report(spark, folder, revised, out).collect()
    assert [tuple(r)[:-1] for r in changed] == whole_report(spark, folder, revised)
    old = {str(r[:-1]) for r in first}
    assert [r["changed"] for r in changed] == [str(r[:-1]) not in old for r in changed]
    after = current_parts(spark, out)
    assert sum(after[n] != before.get(n) for n in after if n.isdigit()) <= 1 and after["curves"] == before["curves"]
    assert all(files(out)[f] == t for f, t in stored.items())

    # an entity leaves: the total's curves change with it
    fewer = revised.where(F.col("location") != entity)
    left = refresh_report(spark, folder, fewer, out).collect()
    assert [tuple(r)[:-1] for r in left] == whole_report(spark, folder, fewer)
    assert not any(r["changed"] for r in refresh_report(spark, folder, fewer, out).collect())
    progress.unpersist()
