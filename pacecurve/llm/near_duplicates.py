"""Near-duplicate texts by a chosen-path similarity join.

A text is the set of its runs of five words.  Texts are split by shared
elements again and again: at each step a path, the same for all texts on it,
chooses which of a set's sampled elements (minhashes) to follow, one or
sometimes two, so that two sets at the threshold are expected to keep one
common path at any depth.  Texts that end on a common path are candidates.
Runs with other choices repeat this until the target recall is met.  Sets in
buckets that remain large walk again, deeper and in as many more runs as that
depth needs.

Copies collapse into one set before anything is joined.  Candidates are
gathered into groups, and each group is compared by brute force on the exact
sets, large groups in blocks.  What leaves a comparison is one row per set, not
one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm.components import components
from pacecurve.llm.hash_filter import hash_filter, may_hold
from pacecurve.llm.words import mix, shingles, slices, words_of
from pacecurve.session import fresh_dir
from pacecurve.sources.tables import read_table

SAMPLES = 64  # minhashes per set
STEP = 5  # levels between two looks at the bucket sizes
PATHS = 1 << 18  # paths walked at once, about
LEVELS = 20
BLOCK = 512  # sets on each side of one comparison
SMALL_BUCKET = 8 * BLOCK  # brute force takes up to so many
_K = np.uint64(0x9E3779B97F4A7C15)


def distinct_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of each text: 44-bit hashes in order, and where each text's begin."""
    hashes, at = shingles(words_of(column), size)
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(at))
    keys = np.sort((row << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    starts = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(44))
    return keys & np.uint64((1 << 44) - 1), starts


def samples_of(elements: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of each set that isn't empty, and its minhashes."""
    first = starts[:-1][np.diff(starts) > 0]
    spread = mix(elements + _K)
    out = np.empty((len(first), SAMPLES), np.uint64)
    # unrelated factors, so that one sample says nothing about the next
    factors = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _K) | np.uint64(1)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat((spread ^ (factor >> np.uint64(1))) * factor, first) if len(first) else 0
    return mix(np.add.reduceat(mix(spread), first) if len(first) else np.zeros(0, np.uint64)), out


def follow(paths: np.ndarray, sets: np.ndarray, samples: np.ndarray, steps: int,
           threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Continue each path by so many steps; returns all its ends and the set of each.

    A path chooses one sample, and a second with the probability that makes
    ``1 / threshold`` on average.
    """
    second = np.uint64(int((1 / threshold - 1) * (1 << 32)))
    for _ in range(steps):
        choice = mix(paths + _K)
        one = (choice & np.uint64(0xFFFF)) % np.uint64(SAMPLES)
        two = (one + np.uint64(1) + ((choice >> np.uint64(16)) & np.uint64(0xFFFF)) % np.uint64(SAMPLES - 1)) % np.uint64(SAMPLES)
        more = (choice >> np.uint64(32)) < second
        taken = np.concatenate([one, two[more]]).astype(np.int64)
        paths, sets = np.concatenate([paths, paths[more]]), np.concatenate([sets, sets[more]])
        paths = mix(paths ^ mix(samples[sets, taken] + taken.astype(np.uint64)))
    return paths, sets


def runs_needed(threshold: float, recall: float, levels: int) -> int:
    """Runs after which two sets at the threshold have met at ``levels`` with probability ``recall``.

    All runs choose from the same samples, so the share of samples that two
    sets have in common counts, which spreads around the threshold.
    """
    shares = np.arange(SAMPLES + 1) / SAMPLES
    weights = np.array([comb(SAMPLES, k) * threshold ** k * (1 - threshold) ** (SAMPLES - k) for k in range(SAMPLES + 1)])
    miss = np.zeros(SAMPLES + 1)
    for _ in range(levels):
        miss = (1 - shares * (1 - miss)) * (1 - (1 / threshold - 1) * shares * (1 - miss))
    runs = 1
    while weights @ miss ** runs > 1 - recall:
        runs += 1
    return runs


def compare_sets(names: np.ndarray, block: np.ndarray, elements: np.ndarray, sizes: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set at the threshold, and the smallest name that links lead to.

    If sets come from two blocks, only pairs across them count.
    """
    n = len(names)
    _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    linked &= (block[:, None] != block[None, :]) if block.min() != block.max() else ~np.eye(n, dtype=bool)
    root = np.argsort(np.argsort(names))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], n).min(1))
        if (least == root).all():
            return linked.sum(1), np.sort(names)[root]
        root = least


def _candidate_links(spark: SparkSession, sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links from each set to the smallest one of its buckets, over all runs.

    Only the buckets' sums are shuffled.  The links come from walking the
    paths again, past a bitmap of the buckets that hold more than one set.
    """
    def ends(level: int, crowded=None, wanted=None):
        runs = runs_needed(threshold, 1 - (1 - recall) * STEP / LEVELS, level)

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if crowded is not None:
                    batch = batch.filter(pa.array(may_hold(crowded.value, batch.column("set").to_numpy().view(np.uint64))))
                for start in range(0, batch.num_rows, max(1, PATHS // runs)):
                    part = batch.slice(start, max(1, PATHS // runs))
                    names = part.column("set").to_numpy()
                    samples = part.column("samples").flatten().to_numpy().view(np.uint64).reshape(-1, SAMPLES)
                    _, one = np.unique(names, return_index=True)  # copies walk alike
                    paths = mix(np.repeat(np.arange(1, runs + 1, dtype=np.uint64), len(one)) * _K)
                    paths, which = follow(paths, np.tile(one, runs), samples, level, threshold)
                    if wanted is not None:
                        on = may_hold(wanted.value, paths)
                        paths, which = paths[on], which[on]
                    yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), pa.array(names[which])], names=["path", "set"])

        return sets.mapInArrow(walk, "path long, set long")

    send = spark.sparkContext.broadcast
    crowded = None
    links = []
    for level in range(STEP, LEVELS + 1, STEP):
        stored = fresh_dir(spark, "buckets")
        (ends(level, crowded).groupBy("path").agg(F.min("set").alias("head"), F.max("set").alias("last"), F.count("*").alias("n"))
         .where("head <> last").select("path", "head", "n").write.parquet(stored))
        buckets = spark.read.parquet(stored)
        more = buckets.where(F.col("n") > SMALL_BUCKET)
        last = level == LEVELS or more.isEmpty()
        done = buckets if last else buckets.where(F.col("n") <= SMALL_BUCKET)
        members = ends(level, crowded, send(hash_filter(done.withColumnRenamed("path", "hash"))))
        links.append(members.join(done, "path").where("set <> head").select(F.col("set").alias("u"), F.col("head").alias("v")))
        if last:
            break
        within = ends(level, crowded, send(hash_filter(more.withColumnRenamed("path", "hash")))).join(more, "path", "left_semi")
        crowded = send(hash_filter(within.select(F.col("set").alias("hash"))))
    return reduce(DataFrame.unionAll, links)


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                           threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Classes of near-duplicate texts.

    Two texts are linked if the Jaccard similarity of their sets of ``size``
    words is at least ``threshold``; a class is what links connect.  A text
    with fewer words is one element.  ``recall`` is the probability of finding
    a pair right at the threshold; more similar pairs are found more surely.

    Returns one row per input row: the id, ``class_id`` (the smallest id of
    the class), ``n_links`` (other sets linked to this text's set) and
    ``n_copies`` (rows with the same set, this one included).  A text without
    words, or a null, is a class of its own with ``n_copies`` 1.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("key"), F.col(text_column).alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            elements, starts = distinct_shingles(batch.column("text"), size)
            sets, samples = samples_of(elements, starts)
            filled = np.diff(starts) > 0
            places = np.cumsum(filled) - 1
            lists = pa.ListArray.from_arrays(np.arange(len(samples) + 1, dtype=np.int32) * SAMPLES, samples.view(np.int64).ravel())
            at = pa.array(places, mask=~filled)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets.view(np.int64)).take(at), lists.take(at)],
                                             names=["id", "set", "samples"])

    stored = fresh_dir(spark, "text-sets")
    rows.mapInArrow(sample, f"id {id_type}, set long, samples array<long>").write.parquet(stored)
    of = spark.read.parquet(stored)
    copies = of.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("n_copies"))
    sampled = of.where("set IS NOT NULL").select("set", "samples")
    groups = components(_candidate_links(spark, sampled, threshold, recall))
    groups = groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct())
    members = groups.join(copies, F.col("node") == F.col("set")).select("set", "root", F.col("first").alias("id"))
    wanted = spark.sparkContext.broadcast(hash_filter(members.select(F.xxhash64("id").alias("hash"))))

    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = may_hold(wanted.value, batch.column("key").to_numpy().view(np.uint64))
            for part in slices([batch.filter(pa.array(chosen))]):
                elements, starts = distinct_shingles(part.column("text"), size)
                lists = pa.ListArray.from_arrays(starts.astype(np.int32), elements.view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], names=["id", "elements"])

    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sides = (members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
             .join(rows.mapInArrow(elements_of, f"id {id_type}, elements array<long>"), "id").dropDuplicates(["set"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def compare(group: pa.Table) -> pa.Table:
        names, block = group["set"].to_numpy(), group["block"].to_numpy()
        lists = group["elements"].combine_chunks()
        links, root = compare_sets(names, block, lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), threshold)
        return pa.table({"set": names, "links": links, "root": root, "split": group["blocks"].to_numpy() > 1})

    stored = fresh_dir(spark, "compared-sets")
    (sides.select("root", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "set", "block", "blocks",
                  "elements").groupBy("root", "a", "b").applyInArrow(compare, "set long, links long, root long, split boolean")
     .write.parquet(stored))
    compared = spark.read.parquet(stored).where("links > 0")
    across = components(compared.where("split").select(F.col("set").alias("u"), F.col("root").alias("v")))
    linked = (compared.groupBy("set").agg(F.sum("links").alias("n_links"), F.min("root").alias("root"), F.max("split").alias("split"))
              .join(across.withColumnsRenamed({"node": "set", "root": "far"}), "set", "left")
              .select("set", "n_links", F.when(F.col("split"), F.coalesce("far", "set")).otherwise(F.col("root")).alias("root")))
    classes = linked.join(copies, "set").groupBy("root").agg(F.min("first").alias("class_id"))
    of_set = copies.join(linked.join(classes, "root"), "set", "left").select(
        "set", "n_copies", F.coalesce("class_id", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return of.select("id", "set").join(of_set, "set", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every stored document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
