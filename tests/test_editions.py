"""Archived reports against reports over tables cut at the edition, and history changes against plain Python."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from pacecurve.plans import inputs as I
from pacecurve.plans.editions import archive_reports
from pacecurve.plans.progress import pace_history
from pacecurve.plans.published import csv_feed_scan, pace_history_changes
from pacecurve.plans.report import report_rows
from pacecurve.session import fresh_dir
from pacecurve.sources import tables as T
from pacecurve.sources.wide import day_columns
from tests.conftest import data_root


def cut_tables(spark, folder, edition):
    """The stored tables without anything dated after the edition."""
    out = fresh_dir(spark, "cut-tables")
    I.progress(spark, folder).where(F.col("date") <= edition).write.parquet(f"{out}/{T.PROGRESS}.parquet")
    for name in T.WIDE_FEEDS.values():
        wide = T.read_table(spark, folder, name)
        wide.drop(*[c for c, d in day_columns(spark, wide)[0] if d > edition]).write.parquet(f"{out}/{name}.parquet")
    for name in (T.CODES, T.DICTIONARY):
        T.read_table(spark, folder, name).write.parquet(f"{out}/{name}.parquet")
    return out


def test_editions_equal_reports_over_what_was_known(spark, sf_dir):
    out = fresh_dir(spark, "archive")
    got = {}
    for r in archive_reports(spark, sf_dir, out).collect():
        got.setdefault(r["edition"], []).append(tuple(r)[1:])
    months = I.progress(spark, sf_dir).select(F.last_day("date")).distinct().collect()
    assert got.keys() <= {r[0] for r in months} and len(got) > len(months) - 3
    for edition in (date(2020, 12, 31), date(2021, 7, 31), max(got)):
        want = [tuple(r) for r in report_rows(spark, cut_tables(spark, sf_dir, edition)).collect()]
        assert got.get(edition, []) == want
    alone = spark.read.parquet(f"{out}/edition=2021-07-31").orderBy("_row_order").drop("_row_order").collect()
    assert [tuple(r) for r in alone] == got[date(2021, 7, 31)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_changes(spark, name):
    folder = os.path.join(data_root(), name)
    published = fresh_dir(spark, "published-tables")
    csv_feed_scan(spark, folder).where("location IS NOT NULL AND date IS NOT NULL").write.parquet(f"{published}/{T.PROGRESS}.parquet")
    old, new = ({(r["location"], r["date"]): (r["first_pct"], r["weekly_rate"]) for r in pace_history(spark, x).collect()} for x in (folder, published))
    near = lambda v: tuple(None if x is None else round(x, 6) + 0.0 for x in v)
    want = {k: "withdrawn" if k not in new else "added" if k not in old else "revised" for k in old.keys() | new.keys()
            if k not in old or k not in new or near(old[k]) != near(new[k])}
    got = {(r["location"], r["date"]): r for r in pace_history_changes(spark, folder).collect()}
    assert want and {k: r["change"] for k, r in got.items()} == want
    for k, r in got.items():
        assert (r["old_pct"], r["old_rate"]) == pytest.approx(old.get(k, (None, None)))
        assert (r["new_pct"], r["new_rate"]) == pytest.approx(new.get(k, (None, None)))
