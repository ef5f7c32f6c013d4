"""Pace to a target: recent weekly pace of a coverage share and weeks left.

Per entity, the newest ``last_n`` observations with a value are kept (copies
of one entity-day count once).  Each kept row counts as one step whatever the
calendar gap, so the mean step is ``(newest - oldest) / (n - 1)``; the weekly
pace is ``period`` steps and the weeks left are ``((target - newest) / step) /
period``.  One observation, or no movement, leaves the forecast NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _forecast(newest: Column, oldest: Column, n: Column, target: float, period: int):
    step = F.try_divide(newest - oldest, (n - F.lit(1)).cast("double"))
    weekly = step * F.lit(float(period))
    weeks = F.try_divide(F.lit(float(target)) - newest, step) / F.lit(float(period))
    return weekly, weeks


def distinct_days(df: DataFrame, keys: Sequence[str], date: str, value: str,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, carry, date) with a non-NULL ``value``; copies collapse.

    ``carry`` columns are fixed per entity-day, so they join the grouping
    key; the only aggregated column is the numeric value, which keeps the
    aggregate a hash aggregate.  It is combined map-side: however many copies
    one entity-day has, each map task sends at most one row of it through the
    shuffle, and every later per-entity step sees one row per day.
    """
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, *carry, date)
            .agg(F.max(value).alias(value)))


def latest_n(df: DataFrame, keys: Sequence[str], date: str, value: str, n: int = 7,
             rank: str = "rank", carry: Sequence[str] = ()) -> DataFrame:
    """The newest ``n`` distinct dates per key with a non-NULL ``value``:
    ``keys``, ``date``, ``value``, ``carry`` and ``rank`` (1 is the newest).

    Copies are collapsed first (:func:`distinct_days`), so the dates are
    unique and ``row_number`` is the rank.  Catalyst turns the rank filter
    into a ``WindowGroupLimit`` applied before the shuffle on ``keys`` as
    well as after it, so at most ``n`` rows per key leave each task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    days = distinct_days(df, keys, date, value, carry)
    return days.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def pace_to_target(df: DataFrame, keys: Sequence[str], date: str, value: str,
                   carry: Sequence[str] = (), last_n: int = 7, target: float = 100.0,
                   period: int = 7, out_value: str | None = None) -> DataFrame:
    """One row per key with a value: ``keys``, ``carry``, ``date``, newest value,
    ``weekly_rate`` and ``weeks_to_target``.

    ``carry`` columns are taken from the newest row.  After the map-side
    collapse of copies, the rank window and the aggregate share one
    partitioning on ``keys``.
    """
    top = latest_n(df, keys, date, value, n=last_n, rank="_rank", carry=carry)
    agg = top.groupBy(*keys).agg(
        F.max("_rank").alias("_n"),
        F.max(date).alias(date),
        F.max_by(value, date).alias("_newest"),
        F.min_by(value, date).alias("_oldest"),
        *[F.max_by(c, date).alias(c) for c in carry])
    weekly, weeks = _forecast(F.col("_newest"), F.col("_oldest"), F.col("_n"), target, period)
    return agg.select(*keys, *carry, date, F.col("_newest").alias(out_value or value),
                      weekly.alias("weekly_rate"), weeks.alias("weeks_to_target"))


def pace_history(df: DataFrame, keys: Sequence[str], date: str, value: str,
                 last_n: int = 7, target: float = 100.0, period: int = 7,
                 out_value: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """The forecast as it stood on every observed day, from data up to that day.

    Copies are collapsed first with a map-side-combined aggregate, so a hot
    entity-day cannot inflate one window partition; a sliding frame of
    ``last_n`` rows then gives each day's newest and oldest values.
    """
    daily = distinct_days(df, keys, date, value, carry)
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(-(last_n - 1), 0)
    n = F.count(F.lit(1)).over(w)
    oldest = F.first(value).over(w)
    weekly, weeks = _forecast(F.col(value), oldest, n, target, period)
    return daily.select(*keys, *carry, date, F.col(value).alias(out_value or value),
                        weekly.alias("weekly_rate"), weeks.alias("weeks_to_target"))
