"""Prefix trie of conversations by van Emde Boas recursion.

A sequence of turns is cut at half its depth.  What stands above the cut is the
name under which the part below it begins, and both parts are cut again until
single turns are left.  Where the cuts lie follows from a turn's depth alone, so
Spark works on all of them at once: halves above a cut are summed up to names,
which the turns below take over; turns with equal names are one node.  Totals go
the other way: what the nodes below a cut add up to is grafted on every turn
above it.

A turn takes part in as many cuts as the logarithm of its conversation's length,
so no task ever walks through a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacecurve.session import fresh_dir

TOKEN = r"[^\x20\x09-\x0D]+"
# The levels at which a turn stands above or below a cut that its conversation reaches.
ABOVE = ("filter(sequence(0, length(bin(size - 1)) - 1), "
         "j -> (shiftright(depth, j) & 1) = 0 AND shiftleft(shiftright(depth, j) + 1, j) < size)")
BELOW = "filter(sequence(0, length(bin(depth)) - 1), j -> (shiftright(depth, j) & 1) = 1)"


def numbered(rows: DataFrame, key: str, order: Sequence[str], kept: Sequence[Column], out: str = "place") -> DataFrame:
    """The ``kept`` columns and each row's ``place`` among the rows of its key, from 0; rows without a key go.

    Rows are sorted over all tasks and stored, so a key may hold any share of
    them.
    """
    spark = rows.sparkSession
    stored = fresh_dir(spark, "numbered-rows")
    (rows.where(F.col(key).isNotNull()).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
     .select(key, *kept, F.monotonically_increasing_id().alias("_at")).write.parquet(stored))
    placed = spark.read.parquet(stored).withColumn("_task", F.shiftright("_at", 33))
    first = placed.groupBy(key, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    first = first.select(key, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(first, [key, "_task"]).withColumn(out, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_first", "_shift")


def _cuts(rows: DataFrame, levels: str) -> DataFrame:
    """Each row once for every cut it takes part in: ``level`` and ``cut``."""
    return rows.withColumn("level", F.explode(F.expr(levels))).withColumn("cut", F.expr("shiftright(depth, level + 1)"))


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node.  Ids pass by in order and are never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done(nodes: list, digests: list) -> pa.RecordBatch:
            a, b = zip(*nodes) if nodes else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                              names=["a", "b", "ends_sha256"])

        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            ids = batch.column("id").cast(pa.string()).to_pylist()
            edges = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]])) if len(a) else [0]
            nodes, digests = [], []
            for i, j in zip(edges[:-1], edges[1:]):
                text = ",".join(ids[i:j])
                if node == (a[i], b[i]):
                    state.update(b"," + text.encode())
                    continue
                if node is not None:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                node, state = (a[i], b[i]), hashlib.sha256(text.encode())
            yield done(nodes, digests)
        if node is not None:
            yield done([node], [state.hexdigest()])

    ends = paths.where("depth = size - 1").select("a", "b", "id")
    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "id").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                order_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """All distinct beginnings of conversations, one row per node of their trie.

    Turns are ordered by ``order_column``, nulls first, then by role and text.
    A null role or text counts as empty; rows without an id go; repeated rows
    are turns of their own.  ``conversations`` may name further ids, whose
    conversations have no turns.

    A node is the sequence of the first ``depth`` turns of some conversations,
    its members; the root has depth 0 and all of them.  Returns ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``,
    null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (words that need
    no second processing: over the subtree, every member but one saves the words
    of the node's last turn) and ``ends_sha256`` (of the ids of the members that
    end here, in order and joined by commas).  Without conversations there is no node.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col(id_column).alias("id"), F.col(order_column).alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))))
    turn = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = numbered(rows, "id", ["turn", "role", "text"],
                      [F.unhex(turn).alias("token"), F.regexp_count("text", F.lit(TOKEN)).alias("words")])
    placed = placed.select("id", (F.col("place") + 1).alias("depth"), "token", "words")

    # every conversation begins at the root; names are sums of hashes of turn and depth
    sizes = placed.groupBy("id").agg((F.count("*") + 1).alias("size"))
    if conversations is not None:
        more = conversations.select(F.col(id_column).alias("id"), F.lit(1).cast("long").alias("size")).where("id IS NOT NULL")
        sizes = sizes.unionAll(more).groupBy("id").agg(F.max("size").alias("size"))
    own = (placed.select("id", "depth", F.xxhash64("depth", "token").alias("own_a"), F.xxhash64("token", "depth").alias("own_b"), "words")
           .join(sizes, "id"))
    above = _cuts(own, ABOVE).groupBy("id", "level", "cut").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    taken = _cuts(own, BELOW).join(above, ["id", "level", "cut"]).select("id", "depth", "a", "b")
    zero = F.lit(0).cast("long")
    named = (own.select("id", "depth", zero.alias("a"), zero.alias("b"), "own_a", "own_b", "words", "size")
             .unionByName(taken, allowMissingColumns=True).groupBy("id", "depth")
             .agg(F.bit_xor("a").alias("parent_a"), F.bit_xor("b").alias("parent_b"),
                  *(F.max(c).alias(c) for c in ("own_a", "own_b", "words", "size")))
             .select("id", "depth", "size", F.col("words").cast("long").alias("words"), "parent_a", "parent_b",
                     F.col("parent_a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("parent_b").bitwiseXOR(F.col("own_b")).alias("b")))
    roots = sizes.select("id", zero.alias("depth"), "size", zero.alias("words"), F.lit(None).cast("long").alias("parent_a"),
                         F.lit(None).cast("long").alias("parent_b"), zero.alias("a"), zero.alias("b"))
    stored = fresh_dir(spark, "conversation-paths")
    named.unionByName(roots).write.parquet(stored)
    paths = spark.read.parquet(stored)

    nodes = paths.groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("n_convs"),
                                        *(F.max(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    stored = fresh_dir(spark, "conversation-nodes")
    nodes.join(children, ["a", "b"], "left").fillna(0, "n_children").write.parquet(stored)
    nodes = spark.read.parquet(stored)

    worth = nodes.select("a", "b", "id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                         (F.col("n_children") == 0).cast("long").alias("leaves"))
    below = _cuts(worth.where("saved > 0 OR leaves > 0"), BELOW).groupBy("id", "level", "cut").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    grafted = _cuts(paths.select("a", "b", "id", "depth", "size"), ABOVE).join(below, ["id", "level", "cut"]).select("a", "b", "saved", "leaves")
    totals = (grafted.unionAll(worth.select("a", "b", "saved", "leaves")).groupBy("a", "b")
              .agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))
    parents = nodes.where("n_children > 0").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("id").alias("parent_conv_id"))
    return (nodes.join(totals, ["a", "b"]).join(_ends(paths), ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left")
            .select(F.col("id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
