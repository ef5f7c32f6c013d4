"""Joins, labels, dates, scores and colours on small built tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pacecurve.functions.colours import HEAT_STOPS_ES, heat_colour
from pacecurve.functions.dates import day_month_text, header_date
from pacecurve.operators.labels import translate
from pacecurve.operators.quality import drop_empty, keep_reportable
from pacecurve.operators.ranking import competition_rank
from pacecurve.operators.scoring import minmax_scores, number_text


def test_exclusion_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    kept = {r[0] for r in keep_reportable(df, exclude={"x": ["a"]}).collect()}
    assert kept == {"b", None}


def test_drop_empty(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    out = drop_empty(df)
    assert out.columns == ["a"] and out.count() == 1


def test_dictionary_trimmed_keys_never_add_rows(spark):
    # made-up dictionary entries for the test
    d = spark.createDataFrame([("k ", "B"), ("k", "A"), ("m", "M ")],
                              "nombre_espanol string, nombres_pt string")
    labels = spark.createDataFrame([("k",), ("z",), ("m",)], "label string")
    out = {r["label"]: r["pt"] for r in translate(labels, "label", d, out="pt").collect()}
    assert out == {"k": "A", "z": None, "m": "M "}


def test_header_dates(spark):
    df = spark.createDataFrame([("d_1_22_20",), ("d_1_22_95",), ("d_2_30_21",), ("d_01_02_20",), ("lat",)],
                               "h string")
    got = [r[0] for r in df.select(header_date(F.col("h"))).collect()]
    assert got == [date(2020, 1, 22), date(1995, 1, 22), None, date(2020, 1, 2), None]


def test_day_month_text(spark):
    df = spark.createDataFrame([(date(2021, 3, 5),)], "d date")
    row = df.select(day_month_text(F.col("d"), "es"), day_month_text(F.col("d"), "pt")).first()
    assert tuple(row) == ("05 de marzo", "05 de março")


def test_minmax_scores(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 3.0), (10.0, 3.0)], "a double, b double")
    out = minmax_scores(df, {"a": "sa", "b": "sb"}).orderBy("a").collect()
    assert [r["sa"] for r in out] == [0.0, 0.25, 1.0]
    assert [r["sb"] for r in out] == [None, None, None]


def test_heat_colours(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (0.75,), (1.0,), (None,)], "s double")
    got = [r[0] for r in df.select(heat_colour(F.col("s"))).collect()]
    assert got == ["#D5E9C1", "#EDDED2", "#F4D9E0", "#E0DDEA", "#CCE1F4", None]
    rev = [r[0] for r in df.select(heat_colour(F.col("s"), reverse=True)).collect()]
    assert rev[0] == "#CCE1F4" and rev[4] == "#D5E9C1"


def test_heat_colours_on_the_spanish_ramp(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (0.75,), (1.0,), (None,)], "s double")
    got = [r[0] for r in df.select(heat_colour(F.col("s"), HEAT_STOPS_ES)).collect()]
    assert got == ["#3ADCC6", "#AEEFE4", "#F6E9E0", "#F2B9A1", "#EF8A62", None]
    rev = [r[0] for r in df.select(heat_colour(F.col("s"), HEAT_STOPS_ES, reverse=True)).collect()]
    assert rev == ["#EF8A62", "#F4D0BE", "#D9F6F0", "#89E9DB", "#3ADCC6", None]


def test_number_text(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(number_text(F.col("x"), 2)).collect()]
    assert got[1] == "0.12" and got[2] is None


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_competition_rank_matches_brute_force(spark, ranges):
    values = [5.0, 3.0, 5.0, 9.0, None, 1.0, 3.0, 3.0, 7.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rank"] for r in competition_rank(df, "v", ranges=ranges).collect()}
    for i, v in enumerate(values):
        want = None if v is None else 1 + sum(1 for w in values if w is not None and w > v)
        assert got[i] == want
