"""Pace to target on small hand-built series, including odd rows."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from pacecurve.operators.pace import latest_n, pace_history, pace_to_target
from pacecurve.operators.quality import keep_reportable
from pacecurve.functions.numbers import round_half_even
from pyspark.sql import functions as F

D0 = date(2021, 3, 1)


def series(name, values, days=None):
    days = days or list(range(len(values)))
    return [(name, "X" + name, D0 + timedelta(days=d), v) for d, v in zip(days, values)]


@pytest.fixture(scope="module")
def progress(spark):
    rows = []
    rows += series("steady", [0, 11, 12, 13, 14, 15, 16, 17])
    rows += series("gappy", [10, None, 20], [1, 5, 11])
    rows += series("single", [5])
    rows += series("flat", [5, 5, 5])
    rows += series("falling", [31, 30])
    rows += series("over", [106, 107])
    rows += series("done", [99, 100])
    rows += series("tie", [63, 65])
    rows += series("empty", [None])
    # a repeated entity-day must count once
    rows += series("copies", [10, 20, 20], [0, 1, 1])
    return spark.createDataFrame(
        [(a, b, c, None if v is None else float(v)) for a, b, c, v in rows],
        "location string, iso_code string, date date, v double")


def by_location(df):
    return {r["location"]: r for r in df.collect()}


def test_forecasts(progress):
    out = by_location(pace_to_target(progress, ["location"], "date", "v", carry=["iso_code"]))
    assert out["steady"]["weekly_rate"] == pytest.approx(7)
    assert out["steady"]["weeks_to_target"] == pytest.approx(83 / 7)
    assert out["gappy"]["weekly_rate"] == pytest.approx(70)
    assert out["gappy"]["weeks_to_target"] == pytest.approx(8 / 7)
    assert out["single"]["weekly_rate"] is None and out["single"]["weeks_to_target"] is None
    assert out["flat"]["weekly_rate"] == 0 and out["flat"]["weeks_to_target"] is None
    assert out["falling"]["weekly_rate"] == pytest.approx(-7)
    assert out["falling"]["weeks_to_target"] == pytest.approx(-10)
    assert out["over"]["weeks_to_target"] == pytest.approx(-1)
    assert out["done"]["weeks_to_target"] == pytest.approx(0)
    assert out["tie"]["weeks_to_target"] == pytest.approx(2.5)
    assert out["copies"]["weekly_rate"] == pytest.approx(70)
    assert "empty" not in out
    assert out["steady"]["iso_code"] == "Xsteady"


def test_reportable_rounding(progress):
    pace = pace_to_target(progress, ["location"], "date", "v")
    kept = keep_reportable(pace, finite=["weekly_rate", "weeks_to_target"])
    weeks = {r["location"]: r["w"] for r in
             kept.select("location", round_half_even(F.col("weeks_to_target"), 0).alias("w")).collect()}
    assert weeks == {"steady": 12, "gappy": 1, "falling": -10, "over": -1, "done": 0, "tie": 2,
                     "copies": 1}


def test_latest_n_keeps_distinct_days(progress):
    top = latest_n(progress, ["location"], "date", "v", n=7)
    steady = sorted(r["v"] for r in top.where("location = 'steady'").collect())
    assert steady == [11, 12, 13, 14, 15, 16, 17]
    assert top.where("location = 'copies'").count() == 2


def test_history_matches_forecast_on_last_day(progress):
    hist = pace_history(progress, ["location"], "date", "v")
    last = {r["location"]: r for r in hist.groupBy("location").agg(
        F.max_by(F.struct("weekly_rate", "weeks_to_target"), "date").alias("s")).collect()}
    now = by_location(pace_to_target(progress, ["location"], "date", "v"))
    for loc, r in now.items():
        assert last[loc]["s"]["weekly_rate"] == r["weekly_rate"]


def test_plan_uses_group_limit_and_no_python(progress):
    plan = pace_to_target(progress, ["location"], "date", "v")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_hot_entity_of_copies_collapses_before_shuffle(spark):
    # one entity holds most rows, nearly all copies of its nine days
    rows = [("hot", "XH", D0 + timedelta(days=d % 9), float(d % 9)) for d in range(3000)]
    rows += [("cold", "XC", D0 + timedelta(days=d), float(2 * d)) for d in range(3)]
    df = spark.createDataFrame(rows, "location string, iso_code string, date date, v double") \
        .repartition(8)
    out = by_location(pace_to_target(df, ["location"], "date", "v", carry=["iso_code"]))
    # brute force: the newest seven distinct days hold 2..8, one per day
    assert out["hot"]["weekly_rate"] == pytest.approx(7)
    assert out["hot"]["weeks_to_target"] == pytest.approx(92 / 7)
    assert out["hot"]["iso_code"] == "XH"
    assert out["cold"]["weekly_rate"] == pytest.approx(14)
    top = latest_n(df, ["location"], "date", "v", n=7)
    assert sorted(r["v"] for r in top.where("location = 'hot'").collect()) == [2, 3, 4, 5, 6, 7, 8]
    plan = pace_to_target(df, ["location"], "date", "v")._jdf.queryExecution() \
        .executedPlan().toString()
    # the copies are combined map-side: a partial aggregate lies below every exchange
    assert plan.rindex("partial_max(v") > plan.rindex("Exchange hashpartitioning")
