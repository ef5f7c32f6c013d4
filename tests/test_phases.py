"""Phases and likely ranges of the pace against exhaustive search."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from pacecurve.operators.phases import cheapest_phases, drawn_rates, pace_phases
from pacecurve.plans import progress
from tests.conftest import data_root


def cost_of(days, rises, cuts, cost=14):
    total = 0
    for a, b in zip(cuts, cuts[1:]):
        pace = 7 * sum(rises[a:b]) / sum(days[a:b])
        total += cost + sum(d * (7 * r / d - pace) ** 2 for d, r in zip(days[a:b], rises[a:b]))
    return total


def test_phases_cost_least_of_all_cuts():
    draw = random.Random(6)
    for _ in range(60):
        n = draw.randrange(1, 10)
        days = [draw.choice([1, 1, 2, 7]) for _ in range(n)]
        rises = [draw.choice([0, 0.1, 0.5, 1.5, -0.2]) * d for d in days]
        every = (cost_of(days, rises, [0, *inner, n]) for k in range(n) for inner in itertools.combinations(range(1, n), k))
        assert cost_of(days, rises, cheapest_phases(np.array(days), np.array(rises), 14, 7)) == pytest.approx(min(every), abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def series(folder):
    out = defaultdict(dict)
    for r in pq.read_table(f"{folder}/vax_progress.parquet", columns=["location", "date", "people_vaccinated_per_hundred"]).to_pylist():
        if r["people_vaccinated_per_hundred"] is not None:
            out[r["location"]][r["date"]] = r["people_vaccinated_per_hundred"]
    return {k: sorted(v.items()) for k, v in out.items()}


def test_phases_of_the_stored_entities(spark, folder, series):
    got = defaultdict(list)
    for r in sorted(progress.pace_phases(spark, folder).collect(), key=lambda r: (r["location"], r["phase"])):
        got[r["location"]].append(r)
    assert got.keys() == {k for k, v in series.items() if len(v) > 1}
    for name, phases in got.items():
        share = dict(series[name])
        assert [p["phase"] for p in phases] == list(range(1, len(phases) + 1))
        assert (phases[0]["from_date"], phases[-1]["to_date"]) == (series[name][0][0], series[name][-1][0])
        assert all(a["to_date"] == b["from_date"] for a, b in zip(phases, phases[1:]))
        for p in phases:
            days = (p["to_date"] - p["from_date"]).days
            assert p["weekly_pace"] == pytest.approx(7 * (share[p["to_date"]] - share[p["from_date"]]) / days)


def test_planted_change_of_pace_starts_a_phase(spark):
    day = date(2021, 1, 1)
    rows = [("A", day + timedelta(i), 0.2 * min(i, 50) + 1.5 * max(i - 50, 0)) for i in range(80)] + [("B", day, 1.0)]
    found = pace_phases(spark.createDataFrame(rows, "k string, d date, v double"), "k", "d", "v").collect()
    assert [(r["k"], r["from_date"], r["to_date"], round(r["weekly_pace"], 6)) for r in sorted(found, key=lambda r: r["phase"])] == [
        ("A", day, day + timedelta(50), 1.4), ("A", day + timedelta(50), day + timedelta(79), 10.5)]


def test_rates_are_quantiles_of_all_draws():
    draw = np.random.default_rng(9)
    for n in (7, 8, 12):
        steps = draw.normal(0.3, 0.5, n)
        runs = [steps[i:i + 7] for i in range(n - 6)]
        rates = [7 * np.mean(np.concatenate(x)) for x in itertools.product(runs, repeat=4)]
        low, high = drawn_rates(steps)
        assert np.quantile(rates, 0.04) - 1e-6 <= low <= np.quantile(rates, 0.06) + 1e-6
        assert np.quantile(rates, 0.94) - 1e-6 <= high <= np.quantile(rates, 0.96) + 1e-6


def test_ranges_of_the_stored_entities(spark, folder, series):
    got = {r["location"]: r for r in progress.weeks_to_target_range(spark, folder).collect()}
    assert got.keys() == {k for k, v in series.items() if len(v) > 7}
    for name, r in got.items():
        newest = series[name][-29:]
        low, high = drawn_rates(np.diff([v for _, v in newest]))
        assert (r["date"], r["first_pct"]) == newest[-1] and (r["low_rate"], r["high_rate"]) == pytest.approx((low, high))
        for weeks, rate in ((r["fewest_weeks"], high), (r["most_weeks"], low)):
            assert weeks == (pytest.approx((100 - r["first_pct"]) / rate) if rate > 1e-6 else None)
