"""Repaired totals, lags, incidence and similar courses against plain Python over the stored tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from pacecurve.operators.monotone import rising_fit
from pacecurve.operators.warping import similar_curves, warped_distances
from pacecurve.plans import epidemic
from tests.conftest import data_root

FEEDS = {"cases": "confirmed_wide", "deaths": "deaths_wide"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def nearest_rising(values):
    """Least squares by the min-max formula, which looks at every stretch."""
    total = [0, *np.cumsum(values)]
    mean = lambda i, j: (total[j + 1] - total[i]) / (j + 1 - i)
    n = len(values)
    return [max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)]


def plain_repaired(folder):
    """{(series, country, province): (cells, repaired from the first reported day, days)} of every feed row."""
    out = {}
    for series, name in FEEDS.items():
        for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
            days = []
            for c, v in r.items():
                if c.startswith("d_"):
                    m, d, y = map(int, c[2:].split("_"))
                    days.append((date(2000 + y, m, d), v))
            days.sort()
            reported = [v for _, v in days if v and v > 0]
            fitted, at, values = rising_fit(np.array(reported)), -1, []
            for _, v in days:
                at += bool(v and v > 0)
                values.append(fitted[at] if at >= 0 else None)
            out[series, r["country_region"], r["province_state"]] = days, values
    return out


def plain_new(folder, rename=lambda c: c):
    totals, days = {}, None
    for (series, country, _), (cells, values) in plain_repaired(folder).items():
        days = [d for d, _ in cells]
        total = totals.setdefault(rename(country), {}).setdefault(series, np.zeros(len(days)))
        total += [v or 0 for v in values]
    return {c: {s: np.diff(t) for s, t in both.items()} for c, both in totals.items()}, days[1:]


def test_rising_fit_is_the_nearest_in_squares():
    draw = random.Random(2)
    for _ in range(300):
        values = [draw.randrange(1, 12) for _ in range(draw.randrange(1, 14))]
        assert list(rising_fit(np.array(values))) == pytest.approx(nearest_rising(values), abs=1e-9)
    assert list(rising_fit(np.array([5, 5, 9]))) == [5, 5, 9] and len(rising_fit(np.array([], int))) == 0


def test_repaired_totals(spark, folder):
    got = defaultdict(dict)
    for r in epidemic.repaired_totals(spark, folder).collect():
        got[r["series"], r["country"], r["province"]][r["date"]] = (r["cumulative"], r["repaired"])
    want = {k: {d: (v, f) for (d, v), f in zip(days, values) if f is not None} for k, (days, values) in plain_repaired(folder).items()}
    want = {k: v for k, v in want.items() if v}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k].keys() == want[k].keys()
        assert all(got[k][d][0] == v and got[k][d][1] == pytest.approx(f) for d, (v, f) in want[k].items())


def test_death_lag(spark, folder):
    got = {r["country"]: r for r in epidemic.death_lag(spark, folder).collect()}
    new, _ = plain_new(folder)
    for country, both in new.items():
        best = None
        if len(both) == 2:
            x, y = both["cases"], both["deaths"]
            for lag in range(61):
                a, b = x[:len(x) - lag], y[lag:]
                if np.ptp(a) >= 1e-6 and np.ptp(b) >= 1e-6:
                    r = ((a - a.mean()) * (b - b.mean())).sum() / math.sqrt(((a - a.mean()) ** 2).sum() * ((b - b.mean()) ** 2).sum())
                    if best is None or round(r, 9) > round(best[1], 9):
                        best = lag, r, b.sum() / a.sum()
        if best is None:
            assert country not in got
        else:
            assert tuple(got.pop(country))[1:] == pytest.approx(best)
    assert not got


def test_planted_lag_is_found():
    draw = np.random.default_rng(4)
    cases = draw.gamma(2, 50, 400)
    deaths = np.concatenate([np.zeros(17), 0.02 * cases[:-17]])
    lag, correlation, ratio = epidemic.best_lag(cases, deaths)
    assert (lag, round(correlation, 9), round(ratio, 9)) == (17, 1, 0.02)
    assert epidemic.best_lag(cases, np.zeros(400)) is None


def plain_incidence(folder):
    best = {}
    for r in pq.read_table(f"{folder}/vax_progress.parquet").to_pylist():
        if (r["people_vaccinated"] or 0) > 0 and (r["people_vaccinated_per_hundred"] or 0) > 0:
            best[r["location"]] = max(best.get(r["location"], (0,)), (r["people_vaccinated"], r["date"], r["people_vaccinated_per_hundred"]))
    new, days = plain_new(folder, lambda c: c.replace("UV", "United Veranthia"))
    out = {}
    for country in new.keys() & best.keys():
        population = 100 * best[country][0] / best[country][2]
        for i, day in enumerate(days[:-6]):
            if day.weekday() == 0:
                out[country, day] = [new[country][s][i:i + 7].sum() / population * 1e5 if s in new[country] else None for s in FEEDS]
    return out


def test_weekly_incidence_and_similar_courses(spark, folder):
    want = plain_incidence(folder)
    got = {(r["country"], r["week_start"]): [r["cases_per_100k"], r["deaths_per_100k"]] for r in epidemic.weekly_incidence(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
    curves = defaultdict(list)
    for (country, _), (cases, _) in sorted(want.items()):
        curves[country].append(cases)
    curves = {c: np.array(x) / sum(x) for c, x in curves.items() if None not in x and sum(x) > 0}
    near = {(r["country"], r["rank"]): (r["neighbour"], r["distance"]) for r in epidemic.similar_curves(spark, folder).collect()}
    assert {k: v[0] for k, v in near.items()} == {k: v[0] for k, v in plain_neighbours(curves, 3).items()}
    assert all(near[k][1] == pytest.approx(d, abs=1e-9) for k, (_, d) in plain_neighbours(curves, 3).items())


def warped(a, b):
    row = [0.0] + [math.inf] * len(b)
    for x in a:
        row, last = [math.inf], row
        for j, y in enumerate(b, 1):
            row.append(abs(x - y) + min(last[j], last[j - 1], row[-1]))
    return row[-1]


def plain_neighbours(curves, top):
    out = {}
    for a in curves:
        near = sorted((round(warped(curves[a], curves[b]), 9), b) for b in curves if b != a)[:top]
        out |= {(a, r): (b, d) for r, (d, b) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [4, 1000])
def test_nearest_curves_are_exact_in_any_blocks(spark, block):
    """Made-up curves of several lengths, some alike, so that there are ties."""
    draw = np.random.default_rng(8)
    curves = {f"c{i:02}": draw.gamma(1 + i % 5, 0.1, int(draw.integers(1, 15))) for i in range(40)}
    curves |= {"same": curves["c07"], "flat": np.zeros(5)}
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in curves.items()], "name string, curve array<double>")
    got = {(r["name"], r["rank"]): (r["neighbour"], round(r["distance"], 9)) for r in similar_curves(rows, 3, block).collect()}
    want = plain_neighbours(curves, 3)
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=2e-9) for k in want)


def test_warping_distance_of_padded_rows():
    draw = np.random.default_rng(3)
    lengths = draw.integers(1, 9, 20)
    others, one = draw.random((20, 8)), draw.random(6)
    assert list(warped_distances(one, others, lengths)) == pytest.approx([warped(one, o[:n]) for o, n in zip(others, lengths)])


def test_a_feed_that_ends_earlier_is_matched_by_date(spark, sf_dir, tmp_path):
    feeds = {name: spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("confirmed_wide", "deaths_wide")}
    for folder, shortened in (("both", feeds), ("one", ["deaths_wide"])):
        for name, feed in feeds.items():
            kept = feed.drop(*feed.columns[-3:]) if name in shortened else feed
            kept.write.parquet(str(tmp_path / folder / f"{name}.parquet"))
    both, one = ({tuple(r) for r in epidemic.death_lag(spark, str(tmp_path / folder)).collect()} for folder in ("both", "one"))
    rounded = lambda rows: {(c, lag, round(r, 6)) for c, lag, r, _ in rows}
    assert both and len(rounded(both) & rounded(one)) >= 0.9 * len(both)  # later revisions may change repaired days
