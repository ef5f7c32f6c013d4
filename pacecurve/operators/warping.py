"""Curves of the most similar course, by dynamic time warping.

The distance of two curves is at least that of their peaks, so curves are laid
out in blocks by their peaks.  Each is first compared within its own block, and
then only with blocks whose peaks are near enough to hold a closer one.  Inside
a block, cheap lower bounds come first, and most distances are never worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacecurve.session import fresh_dir

BLOCK = 512  # curves, about
SLACK = 2e-9  # distances are compared rounded to nine decimals


def warped_distances(one: np.ndarray, others: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The warping distance of a curve to each row of ``others``, of which ``lengths`` values count."""
    reached = np.abs(others - one[0]).cumsum(1)
    for value in one[1:]:
        cost = np.abs(others - value)
        entered = reached.copy()  # from the week before, at the same place or one earlier
        entered[:, 1:] = np.minimum(reached[:, 1:], reached[:, :-1])
        walked = cost.cumsum(1)
        reached = walked + np.minimum.accumulate(entered - walked + cost, axis=1)
    return reached[np.arange(len(others)), lengths - 1]


def nearest_of(curve: np.ndarray, name: str, names: np.ndarray, others: np.ndarray, lengths: np.ndarray, top: int) -> list[tuple[float, str]]:
    """The ``top`` nearest of ``others`` but the curve itself, as (distance, name)."""
    inside = np.arange(others.shape[1]) < lengths[:, None]
    highest, lowest = np.where(inside, others, -np.inf).max(1), np.where(inside, others, np.inf).min(1)
    outside = np.maximum(curve - highest[:, None], lowest[:, None] - curve)
    beyond = np.maximum(others - curve.max(), curve.min() - others)
    bound = np.maximum(np.maximum(outside, 0).sum(1), (np.maximum(beyond, 0) * inside).sum(1))
    order = np.argsort(bound, kind="stable")
    order = order[names[order] != name]
    best: list[tuple[float, str]] = []
    for start in range(0, len(order), 32):
        part = order[start:start + 32]
        if len(best) == top:
            part = part[bound[part] <= best[-1][0] + SLACK]
        if not len(part):
            break
        found = zip(warped_distances(curve, others[part], lengths[part]).tolist(), names[part].tolist())
        best = sorted([*best, *found], key=lambda x: (round(x[0], 9), x[1]))[:top]
    return best


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    curves = [np.array(x) for x in table["course"].to_pylist()]
    lengths = np.array([len(x) for x in curves])
    out = np.zeros((len(curves), lengths.max(initial=1)))
    for i, x in enumerate(curves):
        out[i, :len(x)] = x
    return np.array(table["neighbour"].to_pylist(), object), out, lengths


def similar_curves(curves: DataFrame, top: int = 3, block: int = BLOCK) -> DataFrame:
    """The ``top`` other curves at the smallest warping distance: ``name``, ``rank``, ``neighbour`` and ``distance``.

    ``curves`` has a unique ``name`` and a ``curve`` (array of doubles without
    nulls, of any length but zero) per row.  Distances that are equal when
    rounded to nine decimals go by the neighbour's name.
    """
    spark = curves.sparkSession
    stored = fresh_dir(spark, "curves")
    curves.select("name", "curve", F.array_max("curve").alias("peak")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    laid, blocks = fresh_dir(spark, "curve-blocks"), max(1, -(-rows.count() // block))
    rows.repartitionByRange(blocks, "peak", "name").withColumn("block", F.spark_partition_id()).write.parquet(laid)
    rows = spark.read.parquet(laid)

    def compare(ones: pa.Table, others: pa.Table) -> pa.Table:
        names, matrix, lengths = _matrix(others)
        found = [(name, other, distance) for name, curve in zip(ones["name"].to_pylist(), ones["curve"].to_pylist())
                 for distance, other in nearest_of(np.array(curve), name, names, matrix, lengths, top)]
        name, other, distance = zip(*found) if found else ((), (), ())
        return pa.table({"name": pa.array(name, pa.string()), "neighbour": pa.array(other, pa.string()), "distance": pa.array(distance, pa.float64())})

    def met(asked: DataFrame) -> DataFrame:
        """``asked`` has rows of curves with the block ``other`` to look in."""
        wanted = asked.select("block", "other").distinct().withColumnsRenamed({"block": "from", "other": "block"})
        sides = rows.join(wanted, "block").select(F.col("name").alias("neighbour"), F.col("curve").alias("course"), "from",
                                                  F.col("block").alias("other"))
        return (asked.select("name", "curve", F.col("block").alias("from"), "other").groupBy("from", "other")
                .cogroup(sides.groupBy("from", "other"))
                .applyInArrow(compare, "name string, neighbour string, distance double"))

    order = Window.partitionBy("name").orderBy(F.round("distance", 9), "neighbour")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    first = fresh_dir(spark, "near-curves")
    ranked(met(rows.withColumn("other", F.col("block")))).write.parquet(first)
    near = spark.read.parquet(first)
    if blocks > 1:
        reach = near.where(F.col("rank") == top).select("name", (F.col("distance") + SLACK).alias("reach"))
        edges = rows.groupBy(F.col("block").alias("other")).agg(F.min("peak").alias("low"), F.max("peak").alias("high"))
        edges = edges.agg(F.collect_list(F.struct("other", "low", "high")).alias("edges"))
        asked = (rows.join(reach, "name", "left").withColumn("_e", F.explode(edges.scalar())).select(
            "name", "curve", "peak", "block", "reach", "_e.*")
            .where("other <> block AND (reach IS NULL OR (low - peak <= reach AND peak - high <= reach))"))
        near = ranked(near.drop("rank").unionByName(met(asked)))
    return near.select("name", "rank", "neighbour", "distance")
