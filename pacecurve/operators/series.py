"""Running totals to weekly curves: roll-up, onset alignment, increments, weeks.

The long count table is keyed by (entity, series, date).  After the roll-up
each (entity, series) holds at most one row per calendar day, so every window
below has a partition bounded by the number of days, whatever the number of
provinces behind an entity.  :func:`cluster_by_entity` hash-partitions once on
the entity; all later windows and aggregates key on the entity plus more
columns and reuse that partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rollup_series(long_df: DataFrame, entity: str = "entity", series: str = "series",
                  date: str = "date", value: str = "cumulative") -> DataFrame:
    """Per (entity, series, date) the sum of all non-zero, non-NULL cells.

    Zero and missing cells are dropped anywhere in a series, not only before
    its onset; a day whose cells are all zero or missing has no row.  The sum
    is combined map-side before the shuffle, and the date in the key spreads
    a hot entity over all its days.
    """
    kept = long_df.where(F.col(value).isNotNull() & (F.col(value) != 0))
    return kept.groupBy(entity, series, date).agg(F.sum(value).alias(value))


def total_series(rollup: DataFrame, entity: str = "entity", series: str = "series",
                 date: str = "date", value: str = "cumulative",
                 label: str = "World") -> DataFrame:
    """The synthetic total entity: per (series, date) the sum over all entities."""
    total = rollup.groupBy(series, date).agg(F.sum(value).alias(value))
    return total.select(F.lit(label).alias(entity), series, date, value)


def rollup_with_total(long_df: DataFrame, entity: str = "entity", series: str = "series",
                      date: str = "date", value: str = "cumulative",
                      label: str = "World") -> DataFrame:
    """Entity totals and the total entity in one aggregate over grouping sets.

    Provinces are added up first, so that only the few entity-days that are
    left count twice: in their (entity, series, date) set and in their
    (series, date) set.
    """
    agg = rollup_series(long_df, entity, series, date, value).groupingSets([[entity, series, date], [series, date]], entity, series, date) \
        .agg(F.sum(value).alias(value), F.grouping(entity).alias("_total"))
    name = F.when(F.col("_total") == 1, F.lit(label)).otherwise(F.col(entity))
    return agg.select(name.alias(entity), series, date, value)


def cluster_by_entity(df: DataFrame, entity: str = "entity") -> DataFrame:
    """Hash-partition on the entity so later per-entity steps need no shuffle."""
    return df.repartition(entity)


def align_to_onset(df: DataFrame, keys: Sequence[str] = ("entity", "series"),
                   date: str = "date", period: int = 7) -> DataFrame:
    """Add ``day_index`` (row number from the first row, rows not calendar days),
    ``week_index`` (blocks of ``period`` rows, no upper cap) and ``total_weeks``
    (rows / period, rounded half to even)."""
    day = F.row_number().over(Window.partitionBy(*keys).orderBy(date))
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumns({
        "day_index": day.cast("int"),
        "week_index": (F.floor((day - F.lit(1)) / F.lit(period)) + F.lit(1)).cast("int"),
        "total_weeks": F.bround(rows / F.lit(float(period)), 0).cast("int"),
    })


def increments(df: DataFrame, keys: Sequence[str] = ("entity", "series"), date: str = "date",
               value: str = "cumulative", revisions: str = "abs",
               out: str = "increment") -> DataFrame:
    """New counts from running totals: value minus the previous row's value.

    ``revisions='abs'`` counts a downward revision as a positive count;
    ``'signed'`` keeps it negative.  The first row of each series has no
    previous row and is dropped.
    """
    prev = F.lag(value).over(Window.partitionBy(*keys).orderBy(date))
    diff = F.col(value) - prev
    if revisions == "abs":
        diff = F.abs(diff)
    elif revisions != "signed":
        raise ValueError("revisions must be 'abs' or 'signed'")
    return df.withColumn(out, diff).where(F.col(out).isNotNull())


def period_totals(daily: DataFrame, keys: Sequence[str] = ("entity", "series"),
                  period: str = "week_index", value: str = "increment",
                  count_by: Sequence[str] = ("entity",), min_rows: int = 6,
                  out: str = "total") -> DataFrame:
    """Per (keys, period) the sum of ``value``, kept where at least ``min_rows``
    daily rows share (count_by, period).

    ``count_by`` must be a subset of ``keys``: ``("entity",)`` pools the series
    of an entity, ``("entity", "series")`` tests each series alone.  Sums and
    counts are aggregated first; the pooled count is then a small window over
    the (at most a few) series rows of each (count_by, period).
    """
    if not set(count_by) <= set(keys):
        raise ValueError("count_by must be a subset of keys")
    sums = daily.groupBy(*keys, period).agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("_rows"))
    pooled = F.sum("_rows").over(Window.partitionBy(*count_by, period))
    return sums.withColumn("_pooled", pooled).where(F.col("_pooled") >= min_rows).drop("_rows", "_pooled")


def ordered_array(order: str, value: str, where=None):
    """Aggregate: the ``value`` of the group's rows ordered by ``order``; NULL when
    no row qualifies.  Collecting (order, value) structs and sorting them keeps
    the order explicit instead of trusting input order."""
    item = F.struct(F.col(order).alias("k"), F.col(value).alias("v"))
    if where is not None:
        item = F.when(where, item)
    arr = F.transform(F.array_sort(F.collect_list(item)), lambda s: s["v"])
    return F.when(F.size(arr) > 0, arr)


def to_curves(totals: DataFrame, entity: str = "entity", series: str = "series",
              names: Sequence[str] = ("cases", "deaths"), order: str = "week_index",
              value: str = "total") -> DataFrame:
    """One row per entity with one ordered array column per named series.

    An array holds at most one element per period since onset, so each group
    is bounded by the calendar, not by the data volume.
    """
    aggs = [ordered_array(order, value, F.col(series) == F.lit(n)).alias(n) for n in names]
    return totals.groupBy(entity).agg(*aggs)
