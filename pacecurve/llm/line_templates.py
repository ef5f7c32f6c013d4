"""Line deduplication by log templates.

Lines are parsed as a log parser does: lines with equally many words are
compared word by word, with numbers and other words holding digits as variable
fields, and are one template if at most one word in ``1 / FIELDS`` differs,
wherever it stands.  A template that occurs in several documents recurs; its
lines are dropped from every document but the one with the smallest id.

Lines that agree so far have some region between the differing words in common.
Spark first counts documents per region, with sums before and after the
shuffle.  Only lines with a region that recurs go on: copies collapse into one
row, and rows that share a region are compared, large groups in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm.hash_filter import hash_filter, may_hold
from pacecurve.llm.words import mix, slices, spare_name, text_buffer, words_of
from pacecurve.session import fresh_dir
from pacecurve.sources.tables import read_table

FIELDS = 4  # one word in so many may differ
REGIONS = 48  # at most so many regions a line
FILTER_BITS = 28  # of the filters that say which regions recur (32 MB)
BLOCK = 1024  # lines on each side of one comparison
GROUP_BYTES = 16 << 20  # words that one call compares, about
VARIABLE = np.uint64(0x5851F42D4C957F2D)  # stands for any word that holds a digit
_K = np.uint64(0xD1B54A32D192ED03)


def lines_of(column: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines that have words.

    Returns the row of each line, its number in the row's text (from 0), the
    hashes of all words, and where each line's begin.  In lines with at least
    ``min_words`` words, those that hold a digit are ``VARIABLE``.
    """
    data, at = text_buffer(column)
    words = words_of(column, breaks=10)
    begins = np.union1d(at, np.flatnonzero(data == 10) + 1)  # where each line starts
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    n = np.diff(words.rows)
    field = (digits[words.ends] > digits[words.starts]) & np.repeat(n >= min_words, n)
    lines = np.flatnonzero(n)
    row = np.searchsorted(at, begins[lines], "right") - 1
    number = lines - np.searchsorted(begins, at[row])
    return row, number, np.where(field, VARIABLE, words.hashes), np.append(words.rows[lines], len(words.hashes))


def hashes_of(words: np.ndarray, at: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each whole line, and the hashes of its regions with the line of each.

    A line has one region more than words that may differ, so one of them is
    always unchanged.  If that makes more than ``REGIONS``, as many runs of
    three words are drawn, the same for all lines of one length: at least a
    quarter of all runs is unchanged, so all drawn ones differ at most once in
    a million pairs.
    """
    n = np.diff(at)
    place = (np.arange(len(words)) - np.repeat(at[:-1], n)).astype(np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), out=total[1:])
    whole = mix(total[at[1:]] - total[at[:-1]] + n.astype(np.uint64) * _K)
    needed = np.where(n < min_words, 1, n // FIELDS + 1)
    count = np.minimum(needed, REGIONS)
    line = np.repeat(np.arange(len(n)), count)
    region = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    size, parts = n[line], count[line]
    name = (size * REGIONS + region).astype(np.uint64) * _K
    drawn = (mix(name) % np.maximum(size // 3, 1).astype(np.uint64)).astype(np.int64) * 3
    many = (needed > REGIONS)[line]
    start = at[line] + np.where(many, drawn, size * region // parts)
    end = at[line] + np.where(many, drawn + 3, size * (region + 1) // parts)
    return whole, line, mix(total[end] - total[start] + name)


def alike(words: np.ndarray, order: np.ndarray, first_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines of which at most one word in ``FIELDS`` differs.

    ``words`` has one line a row, ``order`` its document's rank, ascending.
    With ``first_only``, each line is only paired with the first that stands in
    an earlier document.
    """
    n = words.shape[1]
    left = np.arange(len(words))
    ones, others = [], []
    step = 32
    for start in range(0, len(words), step):
        if first_only:
            left = left[order[left] > order[start]]
        heads = words[start:start + step]
        rows = max(1, (1 << 22) // (n * len(heads)))
        found = []
        for a in range(0, len(left), rows):
            part = left[a:a + rows]
            same = (words[part][:, None, :] != heads[None]).sum(2) <= n // FIELDS
            same &= (order[part][:, None] > order[start:start + step]) if first_only else (
                part[:, None] != np.arange(start, start + len(heads)))
            if first_only:
                hit = same.any(1)
                one, other = np.flatnonzero(hit), same.argmax(1)[hit]
                found.append(part[hit])
            else:
                one, other = np.nonzero(same)
            ones.append(part[one])
            others.append(start + other)
        if found:
            left = np.setdiff1d(left, np.concatenate(found), assume_unique=True)
        if not len(left):
            break
    return (np.concatenate(ones), np.concatenate(others)) if ones else (left[:0], left[:0])


def _similar_lines(lines: DataFrame, min_words: int, min_documents: int) -> DataFrame:
    """Documents that hold a line like each of ``lines``, as many as are needed to tell whether it recurs."""
    spark = lines.sparkSession
    ids = lines.schema["ids"].dataType.simpleString()
    long = lines.where(F.length("words") > 0)

    def regions(sent=None):
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "words"):
                data, at = text_buffer(batch.column("words"))
                _, line, region = hashes_of(data.view(np.uint32).astype(np.uint64), at // 4, min_words)
                if sent is not None:
                    on = may_hold(sent.value, region, probes=2)
                    line, region = line[on], region[on]
                taken = pa.array(line)
                columns = ["hash", "ids", "words"] if sent is not None else ["hash", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(region.view(np.int64)), *(batch.column(c).take(taken) for c in columns)],
                                                 names=["region", *columns])
        return long.mapInArrow(split, f"region long, hash long, ids {ids}" + (", words binary" if sent is not None else ""))

    # regions that the same lines share would find the same pairs, so one of them is enough
    stored = fresh_dir(spark, "line-regions")
    (regions().groupBy("region").agg(F.count("*").alias("n"), F.min(F.col("ids")[0]).alias("a"), F.max(F.col("ids")[0]).alias("b"),
                                     F.bit_xor(F.xxhash64("hash")).alias("members"))
     .where("n > 1 AND a < b").groupBy("members", "n").agg(F.min("region").alias("region"))
     .select("region", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")).write.parquet(stored))
    shared = spark.read.parquet(stored)
    sent = spark.sparkContext.broadcast(hash_filter(shared, "region", FILTER_BITS, probes=2))
    # stored apart, so that Spark sees how few they are and needn't shuffle the words to find them
    stored = fresh_dir(spark, "large-regions")
    shared.where("blocks > 1").write.parquet(stored)
    large = spark.read.schema(shared.schema).parquet(stored)
    sizes = long.agg(F.sum(F.length("words") * F.least(F.length("words") / (4 * FIELDS) + 1, F.lit(REGIONS)))).first()[0]
    calls = int((sizes or 0) // GROUP_BYTES) + 1
    sides = (regions(sent).join(large, "region", "left").fillna(1, "blocks").withColumn("block", F.pmod(F.xxhash64("hash"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("region", F.length("words"), F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                     "hash", "ids", "words").withColumn("call", F.pmod("group", F.lit(calls))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first = table["ids"].combine_chunks()
        first = first.flatten().take(pa.array(first.offsets.to_numpy()[:-1] - first.offsets[0].as_py()))
        rank = np.unique(first.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        group = table["group"].to_numpy()
        order = np.lexsort((rank, group))
        data, at = text_buffer(table["words"].combine_chunks())
        data, at = data.view(np.uint32), at // 4
        edges = np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1, append=group[order[-1]] + 1))
        ones, others = [order[:0]], [order[:0]]
        for a, b in zip(edges[:-1], edges[1:]):
            members = order[a:b]
            if rank[members[0]] == rank[members[-1]]:
                continue
            n = at[members[0] + 1] - at[members[0]]
            one, other = alike(data[at[members][:, None] + np.arange(n)], rank[members], min_documents <= 2)
            ones.append(members[one])
            others.append(members[other])
        return pa.table({"hash": table["hash"].take(pa.array(np.concatenate(ones))),
                         "ids": table["ids"].take(pa.array(np.concatenate(others)))})

    return sides.groupBy("call").applyInArrow(compare, f"hash long, ids {ids}")


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         dropped_column: str = "n_dropped", min_words: int = 8, min_documents: int = 2) -> DataFrame:
    """Remove lines whose template recurs across documents.

    A line recurs if at least ``min_documents`` documents hold it or a line
    like it; the one with the smallest id keeps its lines.  Lines with fewer
    than ``min_words`` words have no variable fields: they recur if all their
    words do.  Lines without words always stay, as do lines repeated within
    one document only.

    All rows, columns and the order of lines are kept; ``dropped_column``
    counts the lines removed.  A text that loses all its lines becomes empty.
    Null texts stay null.  Rows with equal ids count as one document; rows
    without an id keep all their lines.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .where("text IS NOT NULL AND id IS NOT NULL"))

    def all_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, _, words, at = lines_of(batch.column("text"), min_words)
            _, line, region = hashes_of(words, at, min_words)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[line])), pa.array(region.view(np.int64))],
                                             names=["id", "hash"])

    stored = fresh_dir(spark, "recurring-regions")
    (rows.mapInArrow(all_regions, f"id {id_type}, hash long").groupBy("hash").agg(F.min("id").alias("a"), F.max("id").alias("b"))
     .where("a < b").select("hash").write.parquet(stored))
    # a line has many regions, so a filter that lets one in a hundred pass wrongly would let most lines pass
    regions = spark.sparkContext.broadcast(hash_filter(spark.read.parquet(stored), bits=FILTER_BITS, probes=2))

    def likely_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, _, words, at = lines_of(batch.column("text"), min_words)
            whole, line, region = hashes_of(words, at, min_words)
            chosen = np.unique(line[may_hold(regions.value, region, probes=2)])
            n = np.diff(at)
            size = np.where(n >= min_words, n, 0)[chosen]  # short lines aren't compared word by word
            ends = np.concatenate([[0], np.cumsum(size)])
            taken = np.arange(ends[-1]) + np.repeat(at[chosen] - ends[:-1], size)
            short = (words[taken] >> np.uint64(32)).astype(np.uint32)
            binary = pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(short)])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[chosen])),
                                              pa.array(whole[chosen].view(np.int64)), binary], names=["id", "hash", "words"])

    # the smallest ids are enough to tell whether a line recurs
    ids = (F.array_distinct(F.array(F.min("id"), F.max("id"))) if min_documents <= 2
           else F.slice(F.array_sort(F.collect_set("id")), 1, min_documents))
    stored = fresh_dir(spark, "likely-lines")
    (rows.mapInArrow(likely_lines, f"id {id_type}, hash long, words binary").groupBy("hash")
     .agg(ids.alias("ids"), F.first("words").alias("words")).write.parquet(stored))
    lines = spark.read.parquet(stored)
    holders = lines.select("hash", "ids").unionAll(_similar_lines(lines, min_words, min_documents)).select("hash", F.explode("ids").alias("id"))
    counted = holders.groupBy("hash").agg(F.min("id").alias("keeper"), F.max("id").alias("other"),
                                          *([F.count_distinct("id").alias("n")] if min_documents > 2 else []))
    stored = fresh_dir(spark, "recurring-lines")
    (counted.where("keeper < other" + (f" AND n >= {min_documents}" if min_documents > 2 else "")).select("hash", "keeper")
     .write.parquet(stored))
    recurring = spark.read.parquet(stored)
    sent = spark.sparkContext.broadcast(hash_filter(recurring))

    def recurring_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, number, words, at = lines_of(batch.column("text"), min_words)
            whole, _, _ = hashes_of(words, at, min_words)
            line = np.flatnonzero(may_hold(sent.value, whole))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[line])),
                                              pa.array(number[line].astype(np.int32)),
                                              pa.array(whole[line].view(np.int64))], names=["id", "line", "hash"])

    dropped = (rows.mapInArrow(recurring_lines, f"id {id_type}, line int, hash long").join(recurring, "hash")
               .where(F.col("id") != F.col("keeper")).groupBy("id").agg(F.collect_set("line").alias("line")))
    key, numbers = spare_name(docs.columns, "_id"), spare_name(docs.columns, "_lines")
    lines = F.split(F.col(text_column), "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.array_contains(numbers, i))
    return (docs.join(dropped.toDF(key, numbers), F.col(id_column) == F.col(key), "left")
            .withColumn(text_column, F.when(F.col(numbers).isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n")))
            .withColumn(dropped_column, F.coalesce(F.size(numbers), F.lit(0)))
            .drop(key, numbers))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
