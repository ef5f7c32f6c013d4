"""Benchmark decontamination with spaced seeds.

A spaced seed is a window of words of which fixed positions are ignored, so a
substituted word there doesn't hide the overlap.  Seeds of benchmark items and
of documents are hashed and joined.  Around each common seed the words on both
sides are compared; an overlap counts if enough of them agree, with a few
substitutions between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm.hash_filter import hash_filter, may_hold
from pacecurve.llm.words import Words, mix, slices, words_of
from pacecurve.sources.tables import read_table

# Windows of 11 words; 0 marks an ignored one.  Whichever fifth of an overlap's words is substituted,
# in some window all words that one of these masks keeps are equal; an enumeration of all cases shows it.
MASKS = ("11001010011", "11010001011", "10000111101", "11100100011")
SPAN = 11
AROUND = 16  # words compared before and after a window
WIDTH = AROUND + SPAN + AROUND
NONE = np.uint64(0)  # stands for no word beyond a text's ends


def _seeds(words: Words, mask: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window that begins at each word, and whether it fits into its row."""
    h = words.hashes
    n = max(len(h) - size + 1, 0)
    total = np.full(n, hash_of_mask(mask), np.uint64)
    for j, kept in enumerate(mask):
        if kept == "1":
            total += h[j:j + n] * np.uint64((2 * j + 3) * 0x9E3779B97F4A7C15 % (1 << 64) | 1)
    fits = np.arange(n) + size <= np.repeat(words.rows[1:], np.diff(words.rows))[:n]
    return mix(total), fits


def hash_of_mask(mask: str) -> np.uint64:
    """A number for each mask, so that windows of different masks never meet."""
    return np.uint64(int(mask, 2) * 0xD1B54A32D192ED03 % (1 << 64))


def _around(words: Words, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes of the words around windows that begin at ``at``, 0 beyond the row."""
    place = at[:, None] + np.arange(-AROUND, WIDTH - AROUND)
    inside = (place >= words.rows[row][:, None]) & (place < words.rows[row + 1][:, None])
    return np.where(inside, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], NONE)


def _seed_rows(batch: pa.RecordBatch, masks: list[str], bitmap: np.ndarray | None) -> pa.RecordBatch:
    """Seeds of a batch with the words around them; with a bitmap, only those that it may hold.

    Neighbouring windows all go on: they may belong to different items.
    """
    words = words_of(batch.column("text"))
    row_of = words.row_of()
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for mask in masks:
        seeds, fits = _seeds(words, mask, len(mask))
        if bitmap is None:
            if len(mask) < SPAN:  # short items have one seed: all their words
                fits &= np.diff(words.rows)[row_of[:len(fits)]] == len(mask)
        else:
            fits &= may_hold(bitmap, seeds)
        at = np.flatnonzero(fits)
        found.append((seeds[at], at))
    seeds, at = (np.concatenate(x) for x in zip(*found))
    around = _around(words, at, row_of[at]) if len(at) else np.zeros((0, WIDTH), np.uint64)
    lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * WIDTH, around.view(np.int64).ravel())
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(pa.array(row_of[at])), pa.array(seeds.view(np.int64)),
         pa.array(at - words.rows[row_of[at]]), lists], names=["id", "hash", "at", "around"])


def best_stretch(one: np.ndarray, two: np.ndarray, min_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretch through each pair of windows with the most equal words, of those where they make up ``min_share``.

    Returns the number of equal words and the stretch's first and last place.
    """
    same = (one == two) & (one != NONE)
    equal = np.concatenate([np.zeros((len(one), 1), np.int64), same.cumsum(1)], 1)
    places = np.arange(AROUND + SPAN - 1, WIDTH)
    most, first, last = np.zeros(len(one), np.int64), np.full(len(one), AROUND), np.full(len(one), AROUND + SPAN - 1)
    for a in range(AROUND, -1, -1):
        count = equal[:, places + 1] - equal[:, a:a + 1]
        count[~(same[:, places] & same[:, a:a + 1]) | (count < min_share * (places + 1 - a) - 1e-9)] = 0
        end = count.argmax(1)
        found = count[np.arange(len(one)), end]
        better = found > most
        most, first, last = np.where(better, found, most), np.where(better, a, first), np.where(better, places[end], last)
    return most, first, last


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", min_words: int = 13,
                  min_share: float = 0.8, short_words: int = 5) -> DataFrame:
    """Overlaps between documents and benchmark items.

    An overlap has at least ``min_words`` equal words, or all words of an item
    with fewer, and equal words make up ``min_share`` of it.  Items of less
    than ``short_words`` words say too little to be looked for.

    Returns one row per document and item: both ids, ``n_overlaps`` (places
    compared), ``first_word`` and ``last_word`` (the stretch of the document
    from its first to its last overlap with the item) and ``share`` (the best
    share of equal words).  Null and empty texts have no overlaps; repeated
    rows give one result.  Only documents with an overlap are returned.
    """
    spark = docs.sparkSession
    items = benchmark.selectExpr(f"`{item_column}` AS id", f"`{item_text_column}` AS text").where("text IS NOT NULL")
    types = "id {}, hash long, at long, around array<long>"
    masks = [*MASKS, *("1" * n for n in range(short_words, SPAN))]

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _seed_rows(batch, masks, None)

    item_id = items.schema["id"].dataType.simpleString()
    seeds = items.mapInArrow(item_seeds, types.format(item_id))
    wanted = {r[0] for r in seeds.select(F.size(F.filter("around", lambda x: x != 0)).alias("n"))
              .where(F.col("n") < SPAN).distinct().collect()}
    used = [*MASKS, *("1" * n for n in sorted(wanted))]
    sent = spark.sparkContext.broadcast(hash_filter(seeds))

    def document_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _seed_rows(batch, used, sent.value)

    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    hits = rows.mapInArrow(document_seeds, types.format(rows.schema["id"].dataType.simpleString()))
    pairs = hits.join(seeds.select(F.col("id").alias("item"), "hash", F.col("around").alias("there")), "hash")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(c).flatten().to_numpy().reshape(-1, WIDTH).view(np.uint64) for c in ("around", "there"))
            equal, first, last = best_stretch(one, two, min_share)
            whole = np.minimum(min_words, (two != NONE).sum(1))
            short = whole < SPAN  # all words of such an item are in the seed
            equal, first, last = np.where(short, whole, equal), np.where(short, AROUND, first), np.where(short, AROUND + whole - 1, last)
            share = equal / (last - first + 1)
            good = pa.array(equal >= whole)
            at = batch.column("at").to_numpy() - AROUND
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("item"), pa.array(at + first), pa.array(at + last), pa.array(share)],
                names=["id", "item", "first", "last", "share"]).filter(good)

    # documents that share a common passage are dealt out again before the comparison
    dealt = pairs.select("id", "item", "at", "around", "there").repartition("id", "at")
    overlaps = dealt.mapInArrow(
        compare, f"id {rows.schema['id'].dataType.simpleString()}, item {item_id}, first long, last long, share double")
    return (overlaps.groupBy("id", "item")
            .agg(F.count("*").alias("n_overlaps"), F.min("first").alias("first_word"), F.max("last").alias("last_word"),
                 F.max("share").alias("share"))
            .withColumnsRenamed({"id": id_column, "item": item_column if item_column != id_column else "item"}))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps of all stored documents with the stored benchmark."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
