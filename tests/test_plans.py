"""Plan shapes: no Python in batch jobs, no cartesian joins, one shuffle per step."""

from __future__ import annotations

import re

import pytest

from pacecurve.plans.catalog import JOBS
from pacecurve.plans.merge import merge_snapshot

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")
# Jobs that solve a small problem per series with numpy; all others run without Python.
NUMPY_JOBS = {"repaired_totals", "death_lag", "weekly_incidence", "similar_curves", "pace_phases", "weeks_to_target_range"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_jobs_stay_in_the_jvm(spark, sf_dir, name):
    plan = plan_of(JOBS[name](spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in plan
    assert name in NUMPY_JOBS or "InArrow" not in plan


def test_curves_shuffle_once_after_the_rollup(spark, sf_dir):
    plan = plan_of(JOBS["weekly_curves"](spark, sf_dir))
    assert plan.count("REPARTITION_BY_COL") == 1
    # the roll-up and the World total share one grouping-sets aggregate
    assert "spark_grouping_id" in plan
    assert len(re.findall(r"Generate inline", plan)) == 2


def test_pace_collapses_copies_then_limits_each_entity_before_the_shuffle(spark, sf_dir):
    plan = plan_of(JOBS["pace_first"](spark, sf_dir))
    assert plan.count("WindowGroupLimit") == 2
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    # entity-day copies are combined map-side, below the entity-day shuffle
    assert any("date" in e for e in exchanges)
    assert plan.rindex("partial_max(") > plan.rindex("Exchange hashpartitioning")
    # the shuffle by entity carries at most seven rows per entity from each task
    entity_exchange = re.search(r"Exchange hashpartitioning\(location#\d+, \d+\)", plan).end()
    entity_day_exchange = re.search(r"Exchange hashpartitioning\(location#\d+, [^)]*date", plan).start()
    assert entity_exchange < plan.index("WindowGroupLimit", entity_exchange) < entity_day_exchange


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(JOBS["pace_first"](spark, sf_dir))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "people_fully_vaccinated_per_hundred" not in schema
    assert "total_vaccinations" not in schema


def test_merging_a_snapshot_uses_hash_aggregates_only(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/vax_progress.parquet").select(
        "location", "iso_code", "date", "people_vaccinated_per_hundred")
    plan = plan_of(merge_snapshot(feed, feed))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
