"""Roll-up, onset alignment, increments, weekly totals and curves on built series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from pacecurve.operators import series as S

D0 = date(2020, 3, 1)


def long_rows(spark, spec):
    """spec: [(entity, series, [cumulative, ...])] on consecutive days."""
    rows = [(e, s, D0 + timedelta(days=i), None if v is None else int(v))
            for e, s, values in spec for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "entity string, series string, date date, cumulative bigint")


def curves_of(spark, spec, count_by=("entity",), with_total=False):
    rollup = S.rollup_series(long_rows(spark, spec))
    if with_total:
        rollup = rollup.unionByName(S.total_series(rollup))
    onset = S.align_to_onset(S.cluster_by_entity(rollup))
    daily = S.increments(onset).select("entity", "series", "date", "week_index", "increment")
    totals = S.period_totals(daily, count_by=count_by)
    return {r["entity"]: (r["cases"], r["deaths"]) for r in S.to_curves(totals).collect()}


def test_late_onset(spark):
    spec = [("A", "cases", [10 * i for i in range(1, 18)]),
            ("A", "deaths", [0] * 8 + list(range(1, 10)))]
    assert curves_of(spark, spec)["A"] == ([60, 70], [6, 2])
    assert curves_of(spark, spec, count_by=("entity", "series"))["A"] == ([60, 70], [6])


def test_three_plus_three(spark):
    spec = [("A", "cases", [10 * i for i in range(1, 11)]), ("A", "deaths", list(range(1, 11)))]
    assert curves_of(spark, spec)["A"] == ([60, 30], [6, 3])
    assert curves_of(spark, spec, count_by=("entity", "series"))["A"] == ([60], [6])


def test_revision_and_inner_zero(spark):
    spec = [("A", "cases", [5, 8, 6, 6, 0, 9, 10, 12])]
    onset = S.align_to_onset(S.rollup_series(long_rows(spark, spec)))
    inc = [r["increment"] for r in S.increments(onset).orderBy("date").collect()]
    assert inc == [3, 2, 0, 3, 1, 2]
    assert curves_of(spark, spec)["A"] == ([11], None)


def test_provinces_and_world(spark):
    spec = [("D", "cases", [1, 2, 3, 4, 5, 6, 7]), ("E", "cases", [0, 0, 0, 10, 10, 10, 10]),
            ("D", "cases", [0, 0, 0, 10, 10, 10, 10])]
    got = curves_of(spark, spec)
    assert got["D"] == ([16], None)
    two = [("D", "cases", [1, 2, 3, 4, 5, 6, 7]), ("E", "cases", [0, 0, 0, 10, 10, 10, 10])]
    got = curves_of(spark, two, with_total=True)
    assert got["D"] == ([6], None)
    assert "E" not in got
    assert got["World"] == ([16], None)


def test_long_series_has_no_week_cap(spark):
    spec = [("A", "cases", list(range(1, 848)))]
    cases, _ = curves_of(spark, spec)["A"]
    assert len(cases) == 121 and cases[0] == 6 and set(cases[1:]) == {7}


def test_signed_increments_sum_to_last_minus_first(spark):
    values = [5, 8, 6, 6, 9, 3, 12]
    onset = S.align_to_onset(S.rollup_series(long_rows(spark, [("A", "cases", values)])))
    total = S.increments(onset, revisions="signed").agg(F.sum("increment")).first()[0]
    assert total == values[-1] - values[0]


def test_total_weeks_and_week_index(spark):
    onset = S.align_to_onset(S.rollup_series(long_rows(spark, [("A", "cases", range(1, 12))])))
    rows = onset.orderBy("date").collect()
    assert [r["week_index"] for r in rows] == [1] * 7 + [2] * 4
    assert rows[0]["total_weeks"] == 2
