"""Jobs over repaired running totals: incidence, the lag of deaths, similar courses.

Every province's totals are repaired on their own, so that no day has a
negative count, and then added up per country.  A country's days are as many as
the feeds' day columns, so whatever is gathered per country has that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.functions.text import replace_all
from pacecurve.operators.monotone import repair_series
from pacecurve.operators.warping import similar_curves as curves_like
from pacecurve.plans import inputs as I
from pacecurve.plans.rules import DEFAULT_RULES
from pacecurve.sources.tables import WIDE_FEEDS
from pacecurve.sources.wide import cells_sql, dates_sql, day_columns


def repaired_counts(spark: SparkSession, data_dir: str, country: Column) -> DataFrame:
    """Both feeds' repaired totals, one row per feed row and day from its first reported one."""
    parts = []
    for series, wide in I.wide_feeds(spark, data_dir).items():
        days, _ = day_columns(spark, wide)
        rows = wide.select(F.lit(series).alias("series"), country.alias("country"), F.col("province_state").alias("province"),
                           F.expr(cells_sql(days)).alias("cumulative"))
        parts.append(repair_series(rows, "cumulative").select(
            "series", "country", "province", F.inline(F.arrays_zip(F.expr(dates_sql(days)).alias("date"), "cumulative", "repaired"))))
    return reduce(DataFrame.unionByName, parts).where("repaired IS NOT NULL")


def repaired_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's running totals, repaired so that none falls and no reported day is missing."""
    return repaired_counts(spark, data_dir, F.col("country_region"))


def new_counts(spark: SparkSession, data_dir: str, country: Column) -> tuple[DataFrame, list]:
    """Each country's new ``cases`` and ``deaths``, an array with a number per day but the first; and those days.

    Days are those for which both feeds have a column.  A feed that lacks a country gives null.
    """
    feeds = I.wide_feeds(spark, data_dir)
    reached = [{d for _, d in day_columns(spark, wide)[0]} for wide in feeds.values()]
    days = sorted(set.intersection(*reached))
    counts = repaired_counts(spark, data_dir, country)
    if set.union(*reached) != set(days):  # one feed may be published later than the other
        counts = counts.where(F.col("date").isin(days))
    totals = counts.groupBy("country", "series", "date").agg(F.sum("repaired").alias("total"))
    listed = [wide.select(country.alias("country")).distinct().withColumn("series", F.lit(s)) for s, wide in feeds.items()]
    rows = totals.unionByName(reduce(DataFrame.unionByName, listed), allowMissingColumns=True)

    def increments(series: str) -> Column:
        own = F.col("series") == series
        found = F.array_sort(F.collect_list(F.when(own & F.col("date").isNotNull(), F.struct("date", "total"))))
        # before the first reported day the total is zero
        padded = F.concat(F.array_repeat(F.lit(0.0), F.lit(len(days)) - F.size(found)), F.transform(found, lambda x: x["total"]))
        return F.when(F.count_if(own) > 0, padded).alias(series)

    both = rows.groupBy("country").agg(*map(increments, WIDE_FEEDS))
    rise = lambda x: F.zip_with(F.slice(x, 2, len(days)), F.slice(x, 1, len(days) - 1), lambda now, before: now - before)
    return both.select("country", *(rise(F.col(s)).alias(s) for s in WIDE_FEEDS)), days[1:]


def best_lag(cases: np.ndarray, deaths: np.ndarray, longest: int = 60) -> tuple[int, float, float] | None:
    """The lag at which deaths follow cases most closely, the correlation, and deaths per case; none if neither varies."""
    found = []
    for lag in range(min(longest, len(cases) - 2) + 1):
        x, y = cases[:len(cases) - lag], deaths[lag:]
        if np.ptp(x) >= 1e-6 and np.ptp(y) >= 1e-6:
            found.append((lag, float(np.corrcoef(x, y)[0, 1]), float(y.sum() / x.sum())))
    return max(found, key=lambda r: (round(r[1], 9), -r[0]), default=None)


def death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, how many days deaths follow cases, and the deaths per case at that lag."""
    counts, _ = new_counts(spark, data_dir, F.col("country_region"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(c, best_lag(np.array(x), np.array(y))) for c, x, y in zip(*(batch.column(n).to_pylist() for n in ("country", *WIDE_FEEDS)))]
            rows = [(c, *r) for c, r in rows if r]
            kinds = [pa.string(), pa.int32(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 4, kinds)],
                                             names=["country", "lag_days", "correlation", "deaths_per_case"])

    return counts.dropna().mapInArrow(measure, "country string, lag_days int, correlation double, deaths_per_case double")


def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths per 100,000 inhabitants, for each country and whole week from Monday to Sunday.

    The population follows from the largest number of people vaccinated and
    their share of all.
    """
    counts, days = new_counts(spark, data_dir, replace_all(F.col("country_region"), DEFAULT_RULES.feed_rewrites))
    vaccinated = I.progress(spark, data_dir).where(F.col(I.FIRST) > 0).where("people_vaccinated > 0")
    population = (vaccinated.groupBy(F.col("location").alias("country"))
                  .agg(F.max_by(F.struct("people_vaccinated", I.FIRST), F.struct("people_vaccinated", "date")).alias("p"))
                  .select("country", (100 * F.col("p.people_vaccinated") / F.col(f"p.{I.FIRST}")).alias("population")))
    first = next((i for i, d in enumerate(days) if d.weekday() == 0), len(days))
    weeks = [(i + 1, days[i]) for i in range(first, len(days) - 6, 7)]
    if not weeks:
        return spark.createDataFrame([], "country string, week_start date, cases_per_100k double, deaths_per_100k double")
    week = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.lit(d).alias("week_start")) for i, d in weeks]))
    rate = lambda s: F.aggregate(F.slice(s, F.col("w.at"), F.lit(7)), F.lit(0.0), lambda a, x: a + x) / F.col("population") * 100_000
    return counts.join(population, "country").withColumn("w", week).select(
        "country", "w.week_start", *(rate(s).alias(f"{s}_per_100k") for s in WIDE_FEEDS))


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, the three others whose epidemic took the most similar course, whatever their size and timing."""
    weekly = F.array_sort(F.collect_list(F.struct("week_start", "cases_per_100k")))
    curves = (weekly_incidence(spark, data_dir).where("cases_per_100k IS NOT NULL").groupBy(F.col("country").alias("name"))
              .agg(F.sum("cases_per_100k").alias("all"), weekly.alias("weeks")).where("all > 0")
              .select("name", F.transform("weeks", lambda w: w["cases_per_100k"] / F.col("all")).alias("curve")))
    return curves_like(curves).select(F.col("name").alias("country"), "rank", "neighbour", "distance")
