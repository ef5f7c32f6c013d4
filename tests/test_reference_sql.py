"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pacecurve.plans.catalog import JOBS
from pacecurve.plans.sql import available, reference_sql
from tests.conftest import duck_for, rows_of_duck, rows_of_spark, sort_key

ORDERED = {"progress_report", "report_round_trip", "coverage_rank", "full_dose_report"}


@pytest.fixture(scope="module")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


def compare(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duck(con, reference_sql(name))
    if name in ORDERED:
        assert got == want
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
    assert len(df.columns) == len(con.execute(reference_sql(name)).description)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf_dir, duck, name):
    compare(spark, sf_dir, duck, name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    compare(spark, odd_dir, odd_duck, name)
