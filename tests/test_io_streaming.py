"""Report sink round trip, CSV feeds and the streaming jobs on built rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from pacecurve.plans.counts import load_count_feeds
from pacecurve.plans.merge import merge_snapshot
from pacecurve.session import fresh_dir
from pacecurve.sources.csv_feeds import read_feed
from pacecurve.sources.sinks import read_report, write_report
from pacecurve.streaming import jobs as J
from pacecurve.streaming.changelog import changelog_writer, compact, current

PROGRESS_SCHEMA = ("location string, iso_code string, date date, "
                   "people_vaccinated_per_hundred double, people_fully_vaccinated_per_hundred double")


def test_report_round_trip_keeps_arrays_nulls_and_order(spark):
    df = spark.createDataFrame(
        [("b", 2.0, [1, 2]), ("a", 9.0, None), ("c", 1.0, []), (None, 5.0, [3])],
        "label string, v double, cases array<bigint>").orderBy(F.col("v").desc())
    path = fresh_dir(spark, "sink-test")
    write_report(df, path)
    write_report(df, path)
    back = read_report(spark, path)
    assert back.columns == df.columns
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_csv_feed_trims_and_reads_na(spark, tmp_path):
    p = tmp_path / "feed.csv"
    p.write_text("location,iso_code,value\n A ,NA, 1.5\nB,,x\n", encoding="utf-8")
    rows = read_feed(spark, str(p), {"value": "double"}).collect()
    assert [tuple(r) for r in rows] == [("A", None, 1.5), ("B", None, None)]


def test_count_feeds_are_stored_without_a_sort_and_replace_the_old_table(spark):
    feed = lambda *rows: spark.createDataFrame(rows, "province_state string, country_region string, d_1_22_20 long, note string")
    out = fresh_dir(spark, "count-feeds")
    load_count_feeds(spark, {"old": feed(("p", "A", 9, "x"))}, out)

    def runs():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        done = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {(run := done.apply(i)).executionId(): run.physicalPlanDescription() for i in range(done.size())}

    before = runs()
    stored, rejected = load_count_feeds(spark, {"cases": feed(("p", "A", 1, "x"), (None, "B", None, "x")),
                                                "deaths": feed(("p", "A", 0, "x"))}, out)
    day = date(2020, 1, 22)
    assert rejected == ["note"]
    assert sorted(map(tuple, stored.collect()), key=str) == [
        ("cases", "p", "A", day, 1), ("cases", None, "B", day, None), ("deaths", "p", "A", day, 0)]
    writes = [plan for run, plan in runs().items() if run not in before and "WriteFiles" in plan and "Generate" in plan]
    assert writes and not any("Sort" in p for p in writes)


def test_merge_snapshot_replaces_and_adds(spark):
    stored = spark.createDataFrame([("A", date(2021, 1, 1), 1.0), ("A", date(2021, 1, 2), 2.0)],
                                   "location string, date date, v double")
    incoming = spark.createDataFrame([("A", date(2021, 1, 2), 2.5), ("A", date(2021, 1, 3), 3.0),
                                      ("A", date(2021, 1, 3), 3.0)],
                                     "location string, date date, v double")
    out = sorted(tuple(r) for r in merge_snapshot(stored, incoming).collect())
    assert out == [("A", date(2021, 1, 1), 1.0), ("A", date(2021, 1, 2), 2.5), ("A", date(2021, 1, 3), 3.0)]


def _progress_rows(n_days=12):
    rows = []
    for e, start in (("A", 10.0), ("B", 40.0)):
        for d in range(n_days):
            rows.append((e, "X" + e, date(2021, 5, 1) + timedelta(days=d), start + 2 * d, start / 2 + d))
    return rows


def test_pace_and_ingest_streams_survive_restart_and_late_rows(spark):
    rows = _progress_rows()
    root = fresh_dir(spark, "stream-test")
    src = f"{root}/source"
    newest_first = sorted(rows, key=lambda r: r[2], reverse=True)
    # first delivery: the newest days; second: older (late) days plus repeats
    first, second = newest_first[:10], newest_first[10:] + newest_first[:4]
    schema = spark.createDataFrame(rows, PROGRESS_SCHEMA).schema
    for part in (first, second):
        spark.createDataFrame(part, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        J.stream_pace(spark, src, schema, f"{root}/changes", f"{root}/ckpt")
        J.ingest_progress(spark, src, schema, f"{root}/table", f"{root}/quarantine", f"{root}/ckpt2")
    pace = {r["location"]: r for r in J.current_pace(spark, f"{root}/changes").collect()}
    assert pace["A"]["weekly_rate"] == 14.0 and pace["A"]["date"] == date(2021, 5, 12)
    assert pace["B"]["first_pct"] == 62.0
    table = spark.read.parquet(f"{root}/table")
    assert table.count() == len(rows)
    assert table.select("location", "date").distinct().count() == len(rows)


def test_rows_of_any_age_reach_the_table_or_quarantine(spark):
    rows = _progress_rows(3)
    late = [("A", "XA", date(2020, 1, d), 1.0, None) for d in (1, 2)] + [(None, "X", date(2020, 1, 1), 1.0, None)]
    root = fresh_dir(spark, "stream-late")
    src = f"{root}/source"
    schema = spark.createDataFrame(rows, PROGRESS_SCHEMA).schema
    for part in (rows, late + rows[:3]):
        spark.createDataFrame(part, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        J.ingest_progress(spark, src, schema, f"{root}/table", f"{root}/q", f"{root}/ckpt")
    found = sorted((r["location"], r["date"]) for r in spark.read.parquet(f"{root}/table").collect())
    assert found == sorted((r[0], r[2]) for r in rows + late[:2])
    assert spark.read.parquet(f"{root}/q").count() == 1


def test_compaction_keeps_the_newest_rows_and_spares_old_batches(spark):
    path = f"{fresh_dir(spark, 'changelog')}/changes"
    write = changelog_writer(path)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v long")
    write(batch(("a", 1), ("b", 1)), 0)
    write(batch(("a", 2)), 1)
    assert compact(spark, path, ["k"]) == compact(spark, path, ["k"]) == 1  # a repeated compaction changes nothing
    write(batch(("c", 3), ("b", 3)), 2)
    now = current(spark, path, ["k"])
    assert sorted(map(tuple, now.collect())) == [("a", 2), ("b", 3), ("c", 3)]
    plan = now._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "PartitionFilters: [isnotnull(batch_id" in plan
    assert compact(spark, path, ["k"]) == 2
    assert sorted(map(tuple, current(spark, path, ["k"]).collect())) == [("a", 2), ("b", 3), ("c", 3)]


def test_a_compacted_changelog_is_read_as_it_is_stored(spark):
    path = f"{fresh_dir(spark, 'changelog')}/changes"
    write = changelog_writer(path)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v long")
    write(batch(("a", 1), (None, 1), ("b", None)), 0)
    write(batch(("a", 2), (None, 2)), 1)
    merged = current(spark, path, ["k"])
    found = sorted(map(tuple, merged.collect()), key=str)
    assert found == [("a", 2), ("b", None), (None, 2)]
    compact(spark, path, ["k"])
    stored = current(spark, path, ["k"])
    assert stored.schema == merged.schema and sorted(map(tuple, stored.collect()), key=str) == found
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Aggregate" not in plan and "Exchange" not in plan
    write(batch(), 2)  # a batch without rows
    for _ in range(2):
        assert sorted(map(tuple, current(spark, path, ["k"]).collect()), key=str) == found
        compact(spark, path, ["k"])
