"""Ranked lexical search, term at a time first and document at a time after.

Spark deals out the documents; each task indexes its own as posting lists of
the queries' terms.  For a query, the short lists are summed into accumulators
term by term.  The accumulators then are one more list with a known bound, next
to the long ones, and documents are passed in order: blocks whose bounds can't
reach the best scores so far are skipped, and in the others a document is
dropped as soon as the lists left can't lift it high enough.

Only each task's best documents are shuffled.  A first search over one document
in 64 gives scores that the best of all documents reach at least, so tasks start
from there and send little, however many they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacecurve.llm.words import slices, words_of
from pacecurve.sources.tables import read_table

QUERY_TERMS = 1 << 19  # of the queries that are searched together
POSTINGS = 1 << 21  # that a task holds before it searches them
LONG = 8  # a list is long if one document in so many is on it
BLOCK = 64  # documents with a bound of their own
STEP = 32  # blocks that are passed at once


def postings_of(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each row, and the row, the place in ``terms`` and the count of each wanted term."""
    words = words_of(column)
    at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
    hit = terms[at] == words.hashes if len(terms) else np.zeros(len(at), bool)
    keys, count = np.unique(words.row_of()[hit] * len(terms) + at[hit], return_counts=True)
    return np.diff(words.rows), keys // max(len(terms), 1), keys % max(len(terms), 1), count


class Lists:
    """Posting lists of some documents, with what each posting adds to a score."""

    def __init__(self, documents: int, term: np.ndarray, document: np.ndarray, gain: np.ndarray, k: int) -> None:
        order = np.lexsort((document, term))
        self.documents, self.k = documents, k
        self.term, self.document, self.gain = term[order], document[order], gain[order]
        self.wide: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def long_list(self, term: int, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """What a long list adds to each document, and at most to any of a block."""
        if term not in self.wide:
            gains = np.zeros(-(-self.documents // BLOCK) * BLOCK, np.int64)
            gains[self.document[a:b]] = self.gain[a:b]
            self.wide[term] = gains, gains.reshape(-1, BLOCK).max(1)
        return self.wide[term]

    def search(self, terms: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score at least ``floor``, and their scores; of equal ones the first."""
        a, b = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        sums = np.zeros(-(-self.documents // BLOCK) * BLOCK, np.int64)
        long = []
        for t, i, j in zip(terms, a, b):
            if (j - i) * LONG > self.documents:
                long.append(self.long_list(int(t), i, j))
            else:
                sums[self.document[i:j]] += self.gain[i:j]
        long.sort(key=lambda x: -x[1].max())
        # left[i]: what the long lists from the i-th on can add to any document of a block
        left = np.zeros((len(long) + 1, len(sums) // BLOCK), np.int64)
        for i in range(len(long) - 1, -1, -1):
            left[i] = left[i + 1] + long[i][1]
        if self.documents > self.k:
            floor = max(floor, int(np.partition(sums, -self.k)[-self.k]))
        bound = sums.reshape(-1, BLOCK).max(1) + left[0]
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        blocks = np.flatnonzero(bound >= floor)
        for start in range(0, len(blocks), STEP):
            block = blocks[start:start + STEP]
            block = block[bound[block] >= floor]
            document = (block[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            score = sums[document]
            for i, (gains, _) in enumerate(long):
                on = score + left[i][document // BLOCK] >= floor
                document, score = document[on], score[on]
                score = score + gains[document]
            on = score >= floor
            best, scores = np.concatenate([best, document[on]]), np.concatenate([scores, score[on]])
            if len(best) > self.k:
                order = np.argsort(-scores, kind="stable")[:self.k]
                order.sort()
                best, scores = best[order], scores[order]
                floor = max(floor, int(scores.min()))
        return best, scores


def _search(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The best documents of each query: ``item``, ``id`` and ``score``."""
    spark = docs.sparkSession
    id_type, item_type = docs.schema["id"].dataType.simpleString(), queries.schema.metadata[b"item"].decode()
    item = queries["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    items, of = item.dictionary, item.indices.to_numpy()
    terms, term = np.unique(queries["term"].to_numpy().view(np.uint64), return_inverse=True)
    order = np.argsort(of, kind="stable")
    wanted = np.split(term[order], np.cumsum(np.bincount(of, minlength=len(items)))[:-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents on each term's list; then documents with words, and their words."""
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in slices(batches):
            size, _, t, _ = postings_of(batch.column("text"), terms)
            total += np.concatenate([np.bincount(t, minlength=len(terms)), [(size > 0).sum(), size.sum()]])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    counted = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total[counted["place"].to_numpy()] = counted["n"].to_numpy()
    documents, all_words = int(total[-2]), int(total[-1])
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in total[:-2]], np.int64)

    def searched(rows: DataFrame, floors: np.ndarray) -> DataFrame:
        sent = spark.sparkContext.broadcast((terms, weight, wanted, items, floors))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, weight, wanted, items, floors = sent.value
            held, postings = [], 0

            def answers() -> pa.RecordBatch:
                ids = pa.concat_arrays([x[0] for x in held])
                first = np.cumsum([0, *(len(x[0]) for x in held)])
                size, t, count = (np.concatenate([x[i] for x in held]) for i in (1, 3, 4))
                row = np.concatenate([x[2] + a for x, a in zip(held, first)])
                place = np.empty(len(ids), np.int64)  # documents are numbered by id, which settles ties
                by_id = pc.array_sort_indices(ids, null_placement="at_start")
                place[by_id.to_numpy()] = np.arange(len(ids))
                if 50 * int(size.max(initial=0)) * documents >= 1 << 63:
                    size = size.astype(object)
                length = (50 + 50 * size * documents // max(all_words, 1)).astype(np.int64)
                gain = weight[t] * (1_000_000_000 * count // (1000 * count + 20 * length[row]))
                lists = Lists(len(ids), t, place[row], gain, k)
                found = [lists.search(w, floor) for w, floor in zip(wanted, floors)]
                which = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                document, score = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                return pa.RecordBatch.from_arrays([items.take(pa.array(which)), ids.take(by_id.take(pa.array(document))),
                                                   pa.array(score)], names=["item", "id", "score"])

            for batch in slices(batches) if len(items) else ():
                held.append((batch.column("id"), *postings_of(batch.column("text"), terms)))
                postings += len(held[-1][2]) + batch.num_rows
                if postings > POSTINGS:
                    yield answers()
                    held, postings = [], 0
            if held:
                yield answers()

        found = rows.mapInArrow(best, f"item {item_type}, id {id_type}, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    floors = np.ones(len(items), np.int64)  # a document that holds no term isn't found
    first = searched(docs.where("pmod(xxhash64(id), 64) = 0"), floors).where(F.col("rank") == k).select("item", "score").toArrow()
    at = pc.index_in(first["item"], items).to_numpy()
    floors[at] = first["score"].to_numpy()
    return searched(docs, floors)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query.

    A term counts once however often the query holds it.  Its weight is
    ``floor(1000 ln((2N + 2) / (2df + 1)))`` with ``df`` of ``N`` documents holding
    it, and grows with its count in a document and the document's shortness.
    Scores are whole numbers; equal ones go by ascending id.

    Returns the query's id, ``rank`` (from 1), the document's id and ``score``.
    Documents without any of the terms are never found, so null and empty
    texts find nothing and aren't found.  Queries with equal ids are one
    query; documents with equal ids are ranked each for itself.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("item"), F.col(query_text_column).alias("text"))
    item_type = asked.schema["item"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(words.row_of())),
                                              pa.array(words.hashes.view(np.int64))], names=["item", "term"])

    terms = asked.mapInArrow(split, f"item {item_type}, term long").distinct()
    blocks = terms.count() // QUERY_TERMS + 1
    parts = []
    for i in range(blocks):  # one, unless the queries are very many
        table = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).toArrow()
        parts.append(_search(rows, table.replace_schema_metadata({"item": item_type}), k))
    return (reduce(DataFrame.unionAll, parts)
            .select(F.col("item").alias(query_column), F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias(id_column), "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 stored documents nearest in wording to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
