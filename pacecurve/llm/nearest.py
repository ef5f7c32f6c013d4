"""Nearest neighbours by vantage-point trees, one tree per shard of the vectors.

Vectors are dealt out around vantage points: each goes to the nearest one, and
rows are stored in the order of their distance to it.  A shard is a stretch of
that order, so it lies in known rings around known points.  Inside a shard, a
tree goes on in the same way: a vantage point, the median distance to it, and
the nearer and farther halves below.

Each query first searches the shard that it would lie in itself.  What it finds
there bounds its distance to its neighbours, and the triangle inequality then
rules out most other shards, and halves of trees, that can't hold anything
nearer.  ``reach`` scales the bound in that test: at 1 the search is exact, below 1 it
skips more.

Queries travel to the vectors in blocks of bounded size; every task returns
its best for each query, and Spark ranks those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pacecurve.session import fresh_dir
from pacecurve.sources.tables import read_table

LEAF = 256
NOBODY = np.iinfo(np.int64).max  # stands where no neighbour is found yet


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from differences, so that equal vectors are at exactly 0."""
    out = np.empty((len(queries), len(points)))
    for start in range(0, len(queries), 16):
        part = queries[start:start + 16, None, :] - points[None, :, :]
        out[start:start + 16] = np.sqrt(np.einsum("qpd,qpd->qp", part, part))
    return out


class VantageTree:
    """A vantage-point tree over one shard of vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, seed: int = 7):
        self.ids, self.points = ids, points
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(seed))

    def _build(self, members: np.ndarray, random: np.random.Generator) -> tuple:
        if len(members) <= LEAF:
            return (members,)
        chosen = int(random.integers(len(members)))
        vantage = members[chosen]
        rest = np.delete(members, chosen)
        far = distances(self.points[vantage][None], self.points[rest])[0]
        middle = float(np.median(far))
        near = far <= middle
        if near.all():  # many equal distances: no split can help
            return (members,)
        return vantage, middle, self._build(rest[near], random), self._build(rest[~near], random)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: np.ndarray, found: np.ndarray,
               reach: float = 1.0, active: np.ndarray | None = None) -> None:
        """Improve the best distances and found ids (both sorted; ties to the smaller id) of active queries in place."""

        def offer(active: np.ndarray, members: np.ndarray, far: np.ndarray) -> None:
            k = best.shape[1]
            far = np.where(self.ids[members][None] == query_ids[active][:, None], np.inf, far)
            for start in range(0, len(members), LEAF):
                part = slice(start, start + LEAF)
                ids = np.broadcast_to(self.ids[members[part]], far[:, part].shape)
                reached = np.concatenate([best[active], far[:, part]], 1)
                named = np.concatenate([found[active], ids], 1)
                # an id takes one place, also if an earlier shard held a copy
                order = np.lexsort((reached, named), axis=1)
                reached, named = np.take_along_axis(reached, order, 1), np.take_along_axis(named, order, 1)
                reached[:, 1:][(named[:, 1:] == named[:, :-1]) & (named[:, 1:] != NOBODY)] = np.inf
                order = np.lexsort((named, reached), axis=1)[:, :k]
                best[active] = np.take_along_axis(reached, order, 1)
                found[active] = np.take_along_axis(named, order, 1)

        def visit(node: tuple, active: np.ndarray) -> None:
            if not len(active):
                return
            if len(node) == 1:
                for start in range(0, len(node[0]), 4096):
                    members = node[0][start:start + 4096]
                    offer(active, members, distances(queries[active], self.points[members]))
                return
            vantage, middle, near, far = node
            away = distances(queries[active], self.points[vantage][None])
            offer(active, np.array([vantage]), away)
            gap = away[:, 0] - middle
            slack = 1e-9 * (1 + middle)  # for rounding in the test
            inner = gap <= 0
            visit(near, active[inner])
            visit(far, active[~inner])
            cross = np.abs(gap) <= reach * best[active, -1] + slack
            visit(far, active[inner & cross])
            visit(near, active[~inner & cross])

        visit(self.root, np.arange(len(queries)) if active is None else active)


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors that can be compared: not null or zero, all components finite."""
    single = rows.schema[vector_column].dataType.simpleString() == "array<float>"
    vector = F.col(vector_column).cast("array<float>" if single else "array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _place(points: np.ndarray, vantage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vantage point that each vector belongs to, and its distance from there."""
    cell = (np.square(vantage).sum(1) - 2 * points @ vantage.T).argmin(1)
    return cell, np.sqrt(np.square(points - vantage[cell]).sum(1))


def _without_copies(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Keep the ``k + 1`` smallest ids of equal vectors that follow each other; no result can hold more of them."""
    last, last_id, place = np.full((1, width), np.nan), np.zeros(1, np.int64), np.zeros(1, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        points, ids = _matrix(batch.column("vector"), width), batch.column("id").to_numpy()
        new = (points != np.concatenate([last, points[:-1]])).any(1)
        repeated = ~new & (ids == np.concatenate([last_id, ids[:-1]]))
        count = np.cumsum(~repeated)
        place = count - np.maximum.accumulate(np.where(new, count, -place[-1]))
        last, last_id = points[-1:], ids[-1:]
        yield batch.filter(pa.array(~repeated & (place <= k)))


def _deal(vectors: DataFrame, width: int, k: int, vantage: np.ndarray) -> DataFrame:
    """Store the vectors in the order of their vantage points and distances; a task holds one stretch of it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = _place(_matrix(batch.column("vector"), width), vantage)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)],
                                             names=["id", "vector", "cell", "away"])

    schema = f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, cell int, away double"
    stored = fresh_dir(vectors.sparkSession, "dealt-vectors")
    # the id is part of the order, so that even one vector's copies spread over many tasks
    (vectors.mapInArrow(place, schema).repartitionByRange("cell", "away", "id")
     .sortWithinPartitions("cell", "away", F.xxhash64("vector"), "id")
     .mapInArrow(lambda batches: _without_copies(batches, width, k), schema).write.parquet(stored))
    return vectors.sparkSession.read.parquet(stored)


def nearest(rows: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
            reach: float = 1.0, shard_rows: int = 16_384, block_rows: int = 32_768, vantage_points: int = 256) -> DataFrame:
    """The ``k`` nearest rows of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id, and a
    row never finds its own id.  Null and zero vectors and those with null or
    non-finite components take no part.  Vectors of different lengths aren't
    compared.  Repeated rows with one id and vector count once.  With fewer
    than ``k`` candidates, all are returned.

    Memory is bounded by ``shard_rows`` vectors a tree and ``block_rows``
    queries a block, the only data sent to all tasks beside the
    ``vantage_points``, which are drawn from the vectors.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_column, vector_column)
    queries = usable_vectors(rows.where(is_query), id_column, vector_column).distinct()
    sizes = queries.groupBy(F.size("vector").alias("width")).count().collect()
    parts = []
    for width, count in sizes:
        alike = vectors.where(F.size("vector") == width)
        drawn = alike.orderBy(F.xxhash64("id"), "id").limit(vantage_points).select("vector").toArrow()
        vantage = np.unique(_matrix(drawn["vector"].combine_chunks(), width), axis=0)
        dealt = _deal(alike, width, k, vantage)
        blocks = -(-count // block_rows)
        for block in range(blocks):
            chosen = queries.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
            parts.append(_search_block(dealt, chosen, width, k, reach, shard_rows, vantage))
    schema = f"query_id long, rank int, `{id_column}` long, score double"
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score"))


def _search_block(dealt: DataFrame, queries: DataFrame, width: int, k: int, reach: float, shard_rows: int,
                  vantage: np.ndarray) -> DataFrame:
    """The best of every task for each query of one block."""
    block = queries.toArrow()
    ids, points = block["id"].to_numpy(), _matrix(block["vector"].combine_chunks(), width)
    send = dealt.sparkSession.sparkContext.broadcast
    sent = send((ids, points, vantage, *_place(points, vantage)))

    def search_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_points, _, home, off = sent.value
        best, found = np.full((len(query_ids), k), np.inf), np.full((len(query_ids), k), NOBODY)
        for shard in _shards(batches, width, shard_rows):
            inside = np.zeros(len(query_ids), bool)
            for cell, low, high in shard.rings:
                inside |= (home == cell) & (off >= low * (1 - 1e-9)) & (off <= high * (1 + 1e-9))
            if inside.any():
                VantageTree(shard.ids, shard.points).search(query_ids, query_points, best, found, reach, np.flatnonzero(inside))
        known = np.flatnonzero(np.isfinite(best[:, -1]))
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(best[known, -1])], names=["query", "bound"])

    bounds = dealt.mapInArrow(search_home, "query long, bound double").groupBy("query").agg(F.min("bound").alias("bound")).toArrow()
    limit = np.full(len(ids), np.inf)
    limit[bounds["query"].to_numpy()] = bounds["bound"].to_numpy() * (1 + 1e-9) + 1e-300  # above the bound, so that ties count
    limits = send(limit)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_points, vantage, _, _ = sent.value
        best, found = np.repeat(limits.value[:, None], k, 1), np.full((len(query_ids), k), NOBODY)
        for shard in _shards(batches, width, shard_rows):
            active = np.flatnonzero(shard.least_distance(query_points, vantage) <= reach * best[:, -1])
            if len(active):
                VantageTree(shard.ids, shard.points).search(query_ids, query_points, best, found, reach, active)
        row, place = np.nonzero(best < limits.value[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found[row, place]),
                                          pa.array(best[row, place])], names=["query_id", "id", "score"])

    return dealt.mapInArrow(search, "query_id long, id long, score double")


@dataclass(frozen=True)
class Shard:
    """Vectors that lie in rings: (vantage point, smallest and largest distance from it)."""

    ids: np.ndarray
    points: np.ndarray
    rings: list[tuple[int, float, float]]

    def least_distance(self, queries: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        """No vector of the shard is nearer to each query than this."""
        least = np.full(len(queries), np.inf)
        for cell, low, high in self.rings:
            off = np.sqrt(np.square(queries - vantage[cell]).sum(1))
            least = np.minimum(least, np.maximum(low - off, off - high) - 1e-9 * (1 + off + high))  # for rounding
        return least


def _shards(batches: Iterator[pa.RecordBatch], width: int, shard_rows: int) -> Iterator[Shard]:
    """Cut a task's vectors into shards of at most ``shard_rows``."""
    held, rows = [], 0

    def shard() -> Shard:
        table = pa.Table.from_batches(held)
        cell, away = table["cell"].to_numpy(), table["away"].to_numpy()
        rings = [(int(c), away[cell == c].min(), away[cell == c].max()) for c in np.unique(cell)]
        return Shard(table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), width), rings)

    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, shard_rows - rows)
            batch = batch.slice(part.num_rows)
            held.append(part)
            rows += part.num_rows
            if rows == shard_rows:
                yield shard()
                held, rows = [], 0
    if held:
        yield shard()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth stored vector, against all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest(rows, F.col("vec_id") % 100 == 0, k=10)
