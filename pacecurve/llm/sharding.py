"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every text hashes to a place on a ring; each shard stands on the ring many
times (its virtual nodes) and takes the texts before it.  No shard may hold
more than its bound: what meets a full shard continues clockwise to the next
one with room.  Shard sizes are therefore equal to within the bound, while a
change in the number of shards moves little beyond what the new shard takes.

The ring is cut into segments of fixed number, and each segment into parts by
document id.  Spark sums rows and bytes per part; only that table, whose size
doesn't depend on the data, reaches the driver, which walks the ring over it.
Copies of a text share a segment and stay in one shard, unless their bytes
exceed the room of every shard: then the segment's parts continue one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pacecurve.sources.tables import read_table

SEGMENT_BITS = 12
PARTS = 64


def ring_preferences(shards: int, virtual_nodes: int) -> np.ndarray:
    """For each ring segment, the shards in the order met clockwise."""
    points = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{v}".encode(), digest_size=4).digest()), s)
                    for s in range(shards) for v in range(virtual_nodes))
    met: list[int] = []
    after: list[list[int]] = [[]] * len(points)
    for i in reversed(range(2 * len(points))):
        shard = points[i % len(points)][1]
        met = [shard, *(s for s in met if s != shard)]
        after[i % len(points)] = met
    places = np.array([p for p, _ in points])
    begins = np.arange(1 << SEGMENT_BITS) << (32 - SEGMENT_BITS)
    return np.array([after[i % len(points)] for i in np.searchsorted(places, begins)])


def place(segment: np.ndarray, part: np.ndarray, size: np.ndarray, shards: int,
          virtual_nodes: int = 128, slack: float = 0.002) -> np.ndarray:
    """The shard of each part of the ring, given the parts' sizes.

    Larger segments choose first.  A segment goes whole to the first shard
    clockwise with room below ``(1 + slack)`` times the mean; one that fits
    nowhere is placed part by part, a part that fits nowhere in the shard
    with the most room.
    """
    prefer = ring_preferences(shards, virtual_nodes)
    room = np.full(shards, (1 + slack) * float(size.sum()) / shards)
    out = np.zeros(len(size), np.int32)
    whole = np.bincount(segment, size, 1 << SEGMENT_BITS)
    members = np.split(np.argsort(segment, kind="stable"),
                       np.cumsum(np.bincount(segment, minlength=1 << SEGMENT_BITS))[:-1])
    rest: list[int] = []
    for g in np.argsort(-whole, kind="stable"):
        if len(members[g]) == 0:
            continue
        fits = prefer[g][room[prefer[g]] >= whole[g]]
        if len(fits):
            out[members[g]] = fits[0]
            room[fits[0]] -= whole[g]
        else:
            rest.extend(members[g])
    for i in sorted(rest, key=lambda i: (-size[i], segment[i], part[i])):
        fits = prefer[segment[i]][room[prefer[segment[i]]] >= size[i]]
        shard = fits[0] if len(fits) else int(np.argmax(room))
        out[i] = shard
        room[shard] -= size[i]
    return out


def shard_texts(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text",
                virtual_nodes: int = 128, slack: float = 0.002) -> DataFrame:
    """Assign every row to a shard so that shards hold near equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus 1, so a
    null or empty text counts 1), ``text_crc32``, ``shard``, ``slot`` (0, 1,
    ... without gaps inside the shard) and ``home_shard``, the shard the ring
    alone would choose.  Repeated rows each get their own slot, a null id is
    an id like any other, an empty input gives an empty result, and other
    columns of the input are neither read nor returned.
    """
    spark = docs.sparkSession
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - SEGMENT_BITS).cast("int").alias("_segment"),
        F.pmod(F.xxhash64(F.lit("part"), F.col(id_column)), F.lit(PARTS)).cast("int").alias("_part"))
    ring = (rows.groupBy("_segment", "_part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
            .toArrow().sort_by([("_segment", "ascending"), ("_part", "ascending")]))
    segment, part, n, size = (ring[c].to_numpy() for c in ("_segment", "_part", "n", "size"))
    shard = place(segment, part, size, shards, virtual_nodes, slack)
    order = np.argsort(shard, kind="stable")
    before = np.cumsum(n[order]) - n[order]
    first = np.zeros(len(n), np.int64)
    sorted_shards = shard[order]
    first[order] = before - before[np.searchsorted(sorted_shards, sorted_shards)] if len(n) else before
    plan = pa.table({"_segment": segment, "_part": part, "shard": shard, "_first": first,
                     "home_shard": ring_preferences(shards, virtual_nodes)[segment, 0].astype(np.int32)})
    within = Window.partitionBy("_segment", "_part").orderBy(id_column, "size", "text_crc32")
    return (rows.withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(spark.createDataFrame(plan)), ["_segment", "_part"])
            .select(id_column, "size", "text_crc32", "shard",
                    (F.col("_first") + F.col("_place") - 1).alias("slot"), "home_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes."""
    out = shard_texts(read_table(spark, data_dir, "documents"), shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "home_shard")
