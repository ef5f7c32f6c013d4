"""Phases of steady pace, and the range of paces that recent steps allow.

Both work on one entity's observations in order of time, which are as many as
its days at most.  Spark gathers them per entity after copies are collapsed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_phases(days: np.ndarray, rises: np.ndarray, cost: float, period: int) -> list[int]:
    """Where phases begin and the last one ends, so that their total cost is least.

    A phase costs ``cost`` plus the squared distance of each step's pace from
    the phase's, times the step's days.
    """
    pace = period * rises / days
    time, way, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (days, period * rises, days * pace**2))
    best, came = np.zeros(len(days) + 1), np.zeros(len(days) + 1, int)
    for j in range(1, len(days) + 1):
        spread = square[j] - square[:j] - (way[j] - way[:j]) ** 2 / (time[j] - time[:j])
        total = best[:j] + cost + np.maximum(spread, 0)
        came[j] = total.argmin()
        best[j] = total[came[j]]
    cuts = [len(days)]
    while cuts[-1]:
        cuts.append(int(came[cuts[-1]]))
    return cuts[::-1]


def _by_entity(daily: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """``key``, ``dates`` and ``shares`` in order of time; ``daily`` has one row per key and date."""
    found = F.array_sort(F.collect_list(F.struct(F.col(date).alias("d"), F.col(value).alias("v"))))
    return daily.groupBy(key).agg(found.alias("_all")).select(key, F.col("_all.d").alias("dates"), F.col("_all.v").alias("shares"))


def pace_phases(daily: DataFrame, key: str, date: str, value: str, cost: float = 14.0, period: int = 7) -> DataFrame:
    """Each key's phases of steady pace: ``phase`` (from 1), ``from_date``, ``to_date`` and ``weekly_pace``.

    Two neighbouring dates make a step, so a phase starts where the one before
    ends.  Keys with a single date have none.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, phase, begin, end, pace = [], [], [], [], []
            for i in range(batch.num_rows):
                dates = batch.column("dates")[i].values.cast(pa.int32()).to_numpy()
                shares = batch.column("shares")[i].values.to_numpy()
                cuts = cheapest_phases(np.diff(dates), np.diff(shares), cost, period) if len(dates) > 1 else [0]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:]), 1):
                    keys.append(i)
                    phase.append(n)
                    begin.append(dates[a])
                    end.append(dates[b])
                    pace.append(period * (shares[b] - shares[a]) / (dates[b] - dates[a]))
            day = lambda x: pa.array(np.array(x, np.int32)).cast(pa.date32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(keys, pa.int64())), pa.array(phase, pa.int32()), day(begin), day(end), pa.array(pace, pa.float64())],
                names=[key, "phase", "from_date", "to_date", "weekly_pace"])

    kind = daily.schema[key].dataType.simpleString()
    return _by_entity(daily, key, date, value).mapInArrow(
        split, f"`{key}` {kind}, phase int, from_date date, to_date date, weekly_pace double")


def drawn_rates(steps: np.ndarray, run: int = 7, low: float = 0.05, high: float = 0.95) -> tuple[float, float]:
    """Quantiles of the weekly rate over all ways to draw four runs of ``run`` consecutive steps.

    There are at most a few hundred thousand ways for a month of steps, so all
    of them are counted instead of drawing some.
    """
    total = np.concatenate([[0.0], np.cumsum(steps)])
    runs = total[run:] - total[:-run]
    two = np.add.outer(runs, runs).ravel()
    return tuple(np.quantile(np.add.outer(two, two), (low, high)) * 7 / (4 * run))


def rate_range(newest: DataFrame, key: str, date: str, value: str, run: int = 7) -> DataFrame:
    """The likely range of each key's weekly rate: ``date``, ``value``, ``low_rate`` and ``high_rate``.

    ``newest`` has a key's newest observations, one per date and a month's at
    most.  Each step between neighbours counts as one day.  Keys with fewer than
    ``run`` steps have no row.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = [drawn_rates(np.diff(x.values.to_numpy()), run) for x in batch.column("shares")]
            last = lambda c: pa.array([x[-1].as_py() for x in batch.column(c)], batch.schema.field(c).type.value_type)
            low, high = zip(*rates) if rates else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(key), last("dates"), last("shares"), pa.array(low, pa.float64()), pa.array(high, pa.float64())],
                                             names=[key, date, value, "low_rate", "high_rate"])

    kind = newest.schema[key].dataType.simpleString()
    return (_by_entity(newest, key, date, value).where(F.size("dates") > run)
            .mapInArrow(measure, f"`{key}` {kind}, `{date}` date, `{value}` double, low_rate double, high_rate double"))
