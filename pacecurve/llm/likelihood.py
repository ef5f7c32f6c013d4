"""Likelihood of texts under a Katz backoff model.

A token is a run of characters other than white space, with A-Z lower-cased, or
the end of a text.  The chance of a token after another is looked up
recursively: a pair seen in training has its count, discounted after
Good-Turing; otherwise the chance of the token alone counts, times the
context's backoff weight.  Weights make the chances after every context sum to
exactly one.  Every pair has its own count, however rare its words are.

Only what is frequent goes to every task: at most 65,534 words, and pairs that
make up at least one in 1,048,576 tokens.  Everything else is dealt into buckets,
whose number grows with the corpus.  A pair of frequent words goes to a bucket
of its own key.  Each occurrence of a rare word goes to the word's bucket,
together with the tokens before and after it, so that all its pairs are counted
there.  Texts to score are dealt alike and meet the counts in their bucket.  What
is frequent changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm.quality import is_held_out
from pacecurve.llm.words import TOKEN_BYTES, mix, slices, words_of
from pacecurve.session import fresh_dir
from pacecurve.sources.tables import read_table

KEPT_COUNTS = 5  # pairs seen more often aren't discounted
WORD = np.uint64(1 << 63)  # set in the keys of words, so that they are negative as signed numbers
END = WORD | np.uint64(1)
RARE = 0xFFFF  # stands for a rare neighbour where frequent words have their number
SEEN = [f"seen{r}" for r in range(1, KEPT_COUNTS + 2)]
DEALT = ("bucket int, first array<short>, second array<short>, rare array<long>, before array<short>, after array<short>, "
         "rare_before array<long>, rare_after array<long>")


def names_in(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a string column, and where each row's begin.  A null is an empty text."""
    words = words_of(column, alphabet=TOKEN_BYTES)
    return np.insert(words.hashes | WORD, words.rows[1:], END), words.rows + np.arange(len(words.rows))


def added_up(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs or the sum of its ``n``."""
    if n is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    return keys[at], np.add.reduceat(n[order], at) if len(at) else n


def _frequent_words(texts: DataFrame, word_share: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of tokens, and keys and counts of the words that are frequent; the end of a text always is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(1, np.int64), np.zeros(1, np.int64)
        parts, held = [(keys, n)], 0
        for batch in slices(batches, max_bytes=4 << 20):
            parts.append(added_up(tokens_of(batch.column("text"))[0].view(np.int64)))
            parts.append((np.zeros(1, np.int64), parts[-1][1].sum(keepdims=True)))  # key 0 counts all tokens
            held += len(parts[-2][0])
            if held > 2_000_000:
                keys, n = added_up(*map(np.concatenate, zip(*parts)))
                parts, held = [(keys, n)], len(keys)
                if held > 1_000_000:  # few repeat here, so holding them longer gains little
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["word", "n"])
                    parts, held = [(keys[:0], n[:0])], 0
        keys, n = added_up(*map(np.concatenate, zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["word", "n"])

    always = F.col("word").isin(0, int(END.view(np.int64)))
    top = (texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(always.desc(), F.desc("n"), "word").limit(RARE).toArrow())
    keys, n = top["word"].to_numpy(), top["n"].to_numpy()
    tokens = int(n[keys == 0].sum())
    often = (keys < 0) & ((n * word_share >= tokens) | (keys == END.view(np.int64)))
    keys, n = keys[often].view(np.uint64), n[often]
    if not len(keys):
        keys, n = np.array([END]), np.zeros(1, np.int64)
    order = np.argsort(keys)
    return tokens, keys[order], n[order]


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts from 0 to ``KEPT_COUNTS + 1``; the last, 1, holds for all higher ones.

    ``seen[r]`` is the number of pairs that occur ``r`` times.  Where these
    numbers are too few for a factor between 0 and 1, half an occurrence is
    taken off.
    """
    out = np.ones(KEPT_COUNTS + 2)
    common = (KEPT_COUNTS + 1) * seen[KEPT_COUNTS + 1] / max(seen[1], 1)
    for r in range(1, KEPT_COUNTS + 1):
        turing = (r + 1) * seen[r + 1] / max(r * seen[r], 1)
        factor = (turing - common) / (1 - common) if common < 1 else 0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


@dataclass(frozen=True)
class Frequent:
    """What every task holds of a model.

    Frequent words are numbered from 1 in the order of their keys; 0 stands for
    the start of a text.  By number, ``word_logs`` holds the logarithm of a
    word's own chance, ``backoff`` its weight as a context, and ``out_of`` the
    logarithm of the count that its pairs are shares of.  ``pairs`` are the most
    frequent pairs, and ``scores`` the logarithms of their chances.
    """

    words: np.ndarray
    n: np.ndarray
    total: float
    factors: np.ndarray
    word_logs: np.ndarray
    backoff: np.ndarray
    out_of: np.ndarray
    pairs: np.ndarray
    scores: np.ndarray

    def kept(self, n: np.ndarray) -> np.ndarray:
        """What discounts leave of counts."""
        return n * self.factors[np.minimum(n, KEPT_COUNTS + 1)]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: what is frequent, and the table of all counts by bucket."""

    tokens: int
    types: int
    buckets: int
    frequent: Frequent
    counts: DataFrame


def weights(count: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of each context's backoff weight and of the count that its pairs are shares of.

    ``lower`` is the chance that the words seen after it have alone.
    """
    out_of = np.where(count - kept > 1e-9, count, count + 1)
    return np.log10((1 - kept / out_of) / (1 - lower)), np.log10(out_of)


def codes_of(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all tokens and of those before them, and where each row's begin.

    A frequent word's code is its number, any other's its key, which is negative.
    """
    keys, rows = tokens_of(column)
    at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
    codes = np.where(words[at] == keys, at + 1, keys.view(np.int64))
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[rows[:-1]] = 0
    return codes, before, rows


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for each pair of codes."""
    return mix(mix(before.view(np.uint64)) + word.view(np.uint64))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys.view(np.uint64) % np.uint64(buckets)).astype(np.uint16)


def lists(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> list[pa.Array]:
    """For each column one list a bucket, which keeps the order of its values."""
    order = np.argsort(bucket, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[order])) for x in columns]


def summed(place: np.ndarray, x: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``x`` by place, as floats even where there are none."""
    return np.bincount(place, x, size).astype(np.float64)


def values(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists."""
    return pc.list_flatten(table[name]).to_numpy()


def deal(pairs: np.ndarray, of_pairs: list[np.ndarray], rare: list[np.ndarray], of_rare: list[np.ndarray],
         buckets: int) -> list[pa.Array]:
    """Columns of ``DEALT`` with one row a bucket, then those that belong to pairs and to rare words."""
    word, before, after = rare
    to, of_word = bucket_of(mix(pairs.view(np.uint64)), buckets), bucket_of(word, buckets)
    short = [np.where(x < 0, RARE, x).astype(np.uint16).view(np.int16) for x in (before, after)]
    first, second = ((x & 0xFFFF).astype(np.uint16).view(np.int16) for x in (pairs >> 16, pairs))
    first, second, *of_pairs = lists(to, buckets, first, second, *of_pairs)
    word, *short_and_own = lists(of_word, buckets, word, *short, *of_rare)
    far = [lists(of_word[x < 0], buckets, x[x < 0])[0] for x in (before, after)]
    return [pa.array(np.arange(buckets, dtype=np.int32)), first, second, word, *short_and_own[:2], *far,
            *of_pairs, *short_and_own[2:]]


def dealt(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, and rare words with the codes before and after them, as they were dealt."""
    first, second = (values(table, x).view(np.uint16).astype(np.int64) for x in ("first", "second"))
    around = []
    for name in ("before", "after"):
        code = values(table, name).view(np.uint16).astype(np.int64)
        code[code == RARE] = values(table, f"rare_{name}")
        around.append(code)
    return first << 16 | second, values(table, "rare"), *around


def _counts(texts: DataFrame, words: np.ndarray, buckets: int) -> DataFrame:
    """Pairs of frequent words with their counts ``n``, and occurrences of rare words, by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row_for_each_bucket() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(deal(pairs, [n], [np.concatenate(x) for x in zip(*rare)], [], buckets),
                                              names=[*names_in(DEALT), "n"])

        pairs = n = np.zeros(0, np.int64)
        rare, held = [], 0
        for batch in slices(batches, max_bytes=4 << 20):
            codes, before, _ = codes_of(batch.column("text"), words)
            both = (codes > 0) & (before >= 0)
            more, times = added_up(before[both] << 16 | codes[both])
            pairs, n = added_up(np.concatenate([pairs, more]), np.concatenate([n, times]))
            at = np.flatnonzero(codes < 0)
            rare.append((codes[at], before[at], codes[at + 1]))
            held += len(at)
            if held + len(pairs) > 2_000_000:
                yield row_for_each_bucket()
                pairs = n = np.zeros(0, np.int64)
                rare, held = [], 0
        if rare:
            yield row_for_each_bucket()

    return texts.mapInArrow(count, DEALT + ", n array<long>")


def by_bucket(rows: DataFrame, buckets: int):
    """Groups of which each task gets one, so that none reads several buckets at once."""
    return rows.repartitionById(buckets, "bucket").groupBy("bucket")


class Counted:
    """Counts of one bucket: pairs of frequent words, rare words, and the pairs that these end and begin."""

    def __init__(self, table: pa.Table):
        pairs, rare, before, after = dealt(table)
        self.pairs, self.n = added_up(pairs, values(table, "n"))
        self.words, self.n_words = np.unique(rare, return_counts=True)
        self.ending, at, self.n_ending = np.unique(pair_keys(before, rare), return_index=True, return_counts=True)
        self.before, self.ended = before[at], np.searchsorted(self.words, rare[at])
        self.beginning, at, self.n_beginning = np.unique(pair_keys(rare, after), return_index=True, return_counts=True)
        self.begun, self.after = np.searchsorted(self.words, rare[at]), after[at]


def found(keys: np.ndarray, known: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The count of each key, 0 for unknown ones."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    order = np.argsort(keys)  # neighbours are found near each other
    at = np.empty(len(keys), np.int64)
    at[order] = np.minimum(np.searchsorted(known, keys[order]), len(known) - 1)
    return np.where(known[at] == keys, n[at], 0)


def fit_katz(docs: DataFrame, text_column: str = "text", word_share: int = 1 << 20,
             pair_share: int = 1 << 20) -> KatzModel:
    """Learn a model from all texts; a null text counts as an empty one.

    Words and pairs are frequent if they make up one in ``word_share`` or
    ``pair_share`` tokens, or more.  Of more than 65,534 such words, the most
    frequent ones are taken.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    tokens, words, n = _frequent_words(texts, word_share)
    buckets = min(16 + (tokens >> 22), 1 << 16)  # of some four million tokens
    counts = _counts(texts, words, buckets)
    weight = np.concatenate([[0], n + 0.5])
    rest, pair = 1 << 16, 1 << 32  # keys of the sums over rare words, and of the first pair
    summary = ", ".join(f"{x} long" for x in ["key", "n", *SEEN]) + ", lower double"

    def sums(table: pa.Table) -> pa.Table:
        """By context: how many tokens follow, how many pairs have each low count, and the ``weight`` of the words in them.

        Frequent pairs follow with their counts, then rare contexts with the ``weight`` of each rare word after them.
        """
        have = Counted(table)
        known = have.before >= 0
        context = np.concatenate([have.pairs >> 16, have.before[known], np.full(len(have.begun), rest)])
        times = np.concatenate([have.n, have.n_ending[known], have.n_beginning])
        own = have.n_words[have.ended] + 0.5
        lower = np.concatenate([weight[have.pairs & 0xFFFF], own[known], np.zeros(len(have.begun))])
        low = [np.bincount(context[times == r], minlength=rest + 1) for r in range(1, len(SEEN) + 1)]
        count, lower = summed(context, times, rest + 1), summed(context, lower, rest + 1)
        lower[rest] = len(have.words)
        at = np.flatnonzero(count)
        often = have.n * pair_share >= tokens
        none = np.zeros(often.sum()), np.zeros((~known).sum())
        columns = [np.concatenate(x) for x in (
            [at, have.pairs[often] + pair, have.before[~known]], [count[at], have.n[often], none[1]],
            *([x[at], *none] for x in low), [lower[at], none[0], own[~known]])]
        return pa.table([pa.array(x.astype(np.int64)) for x in columns[:-1]] + [pa.array(columns[-1])], names=names_in(summary))

    stored = fresh_dir(spark, "contexts")
    (by_bucket(counts, buckets).applyInArrow(sums, summary)
     .groupBy("key").agg(*(F.sum(x).alias(x) for x in ["n", *SEEN, "lower"])).write.parquet(stored))
    contexts = spark.read.parquet(stored)
    top = contexts.where("key >= 0").toArrow().sort_by("key")
    key = top["key"].to_numpy()
    is_context = key <= rest
    by_context = np.zeros((len(SEEN) + 2, rest + 1))
    for row, name in zip(by_context, ["n", *SEEN, "lower"]):
        row[key[is_context]] = top[name].to_numpy()[is_context]
    types = int(by_context[-1, rest]) + int((n > 0).sum())
    total = tokens + 0.5 * (types + 1)  # one more type stands for all unseen words
    factors = discounts(np.concatenate([[0], by_context[1:-1].sum(1)]))
    count, *seen, lower = by_context[:, :len(words) + 1]
    kept = count - sum(r * (1 - factors[r]) * seen[r - 1] for r in range(1, KEPT_COUNTS + 1))
    backoff, out_of = weights(count, kept, lower / total)
    backoff[count == 0] = 0
    pairs, times = key[~is_context] - pair, top["n"].to_numpy()[~is_context]
    scores = np.log10(times * factors[np.minimum(times, KEPT_COUNTS + 1)]) - out_of[pairs >> 16]
    word_logs = np.log10(np.maximum(weight, 0.5) / total)
    frequent = Frequent(words, n, total, factors, word_logs, backoff, out_of, pairs, scores)

    def owed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, lower = batch.column("key").to_numpy(), batch.column("lower").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets, dtype=np.int32)), *lists(bucket_of(word, buckets), buckets, word, lower)],
                names=["bucket", "context", "lower"])

    # rare words before rare words: the second one's bucket knows its chance, the first one's needs it
    of_rare = contexts.where("key < 0").select("key", "lower").mapInArrow(owed, "bucket int, context array<long>, lower array<double>")
    return KatzModel(tokens, types, buckets, frequent, counts.unionByName(of_rare, allowMissingColumns=True))


def score_texts(docs: DataFrame, model: KatzModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The logarithm to base 10 of each text's chance.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``base_score`` (from the tokens' own chances alone) and ``score``.  A null or
    empty text has one token, its end.  Rows with equal ids add up.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    buckets = model.buckets
    sent = docs.sparkSession.sparkContext.broadcast(model.frequent)
    own = (f"slice long, id array<{id_type}>, n_tokens array<long>, own_known array<long>, own_base array<double>, "
           "own_score array<double>")
    own_names = ["slice", "id", "n_tokens", "own_known", "own_base", "own_score"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal out what the arrays don't tell.  One bucket's row, in turn, also takes along what they do."""
        top = sent.value
        for i, batch in enumerate(slices(batches, max_bytes=4 << 20)):
            codes, before, rows = codes_of(batch.column("text"), top.words)
            row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(rows))
            number = np.maximum(codes, 0)
            known = (codes > 0) & (np.concatenate([[0], top.n])[number] > 0)
            base = np.where(codes > 0, top.word_logs[number], 0)
            both = np.flatnonzero((codes > 0) & (before >= 0))
            pairs = before[both] << 16 | codes[both]
            place = found(pairs, top.pairs, np.arange(1, len(top.pairs) + 1))
            score = summed(row[both], np.concatenate([[0], top.scores])[place], batch.num_rows)
            left = place == 0
            at = np.flatnonzero(codes < 0)
            columns = deal(pairs[left], [row[both][left]], [codes[at], before[at], codes[at + 1]], [row[at]], buckets)
            part = TaskContext.get().partitionId()
            ends = pa.array(np.where(np.arange(buckets + 1) > (part + i) % buckets, batch.num_rows, 0).astype(np.int32))
            sums = [np.add.reduceat(x, rows[:-1]) for x in (known.astype(np.int64), base)]
            told = [batch.column("id"), *map(pa.array, (np.diff(rows), *sums, score))]
            columns += [pa.array(np.full(buckets, (part << 32) + i)),
                        *(pa.ListArray.from_arrays(ends, x) for x in told)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names_in(DEALT), "pair_row", "rare_row", *own_names])

    def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
        """Look up all pairs and rare words of a bucket, and add up by text."""
        top, have = sent.value, Counted(counts)

        # rare words as contexts
        lower = np.zeros(len(have.words))
        np.add.at(lower, np.searchsorted(have.words, values(counts, "context")), values(counts, "lower"))
        weight = np.concatenate([[0], top.n + 0.5])[np.maximum(have.after, 0)]
        lower += summed(have.begun, weight, len(lower))
        kept = summed(have.begun, top.kept(have.n_beginning), len(lower))
        backoff, out_of = weights(have.n_words, kept, lower / top.total)
        backoff, out_of = np.append(0, backoff), np.append(0, out_of)

        def seen(n: np.ndarray) -> np.ndarray:
            return np.log10(np.where(n > 0, top.kept(n), 1))

        pairs, rare, before, after = dealt(asked)
        n = found(pairs, have.pairs, have.n)
        first, second = pairs >> 16, pairs & 0xFFFF
        of_pairs = np.where(n > 0, seen(n) - top.out_of[first], top.backoff[first] + top.word_logs[second])

        place = found(rare, have.words, np.arange(1, len(have.words) + 1))
        base = np.log10((np.append(0, have.n_words)[place] + 0.5) / top.total)
        n = found(pair_keys(before, rare), have.ending, have.n_ending)
        number = np.maximum(before, 0)
        # a rare word before this one is a context in its own bucket
        of_before = np.where(n > 0, seen(n) - top.out_of[number], top.backoff[number])
        of_rare = np.where(n > 0, 0, base) + np.where(before < 0, 0, of_before)
        n = found(pair_keys(rare, after), have.beginning, have.n_beginning)
        of_after = np.where(after > 0, top.word_logs[np.maximum(after, 0)], 0)
        of_rare += np.where(n > 0, seen(n) - out_of[place], backoff[place] + of_after)

        # by text, of which each row of the table has its own
        text = []
        for name in ("pair_row", "rare_row"):
            row = np.repeat(np.arange(len(asked)), pc.list_value_length(asked[name]).to_numpy())
            text.append(row << 32 | values(asked, name))
        texts, at = np.unique(np.concatenate(text), return_inverse=True)
        at_rare = at[len(pairs):]
        ends = pa.array(np.searchsorted(texts, np.arange(len(asked) + 1) << 32).astype(np.int32))
        sums = [(texts & 0xFFFFFFFF).astype(np.int32), summed(at_rare, place > 0, len(texts)).astype(np.int32),
                summed(at_rare, base, len(texts)), summed(at, np.concatenate([of_pairs, of_rare]), len(texts))]
        return pa.table([*(asked[x] for x in own_names), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in sums)],
                        names=[*own_names, "row", "known", "base", "score"])

    def together(table: pa.Table) -> pa.Table:
        """Add up what all buckets found for the same texts."""
        row, ids = values(table, "row"), pc.list_flatten(table["id"])
        sums = [values(table, f"own_{x}") + summed(row, values(table, x), len(ids)) for x in ("known", "base", "score")]
        return pa.table([ids, pc.list_flatten(table["n_tokens"]), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                        names=["id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = rows.mapInArrow(ask, f"{DEALT}, pair_row array<int>, rare_row array<int>, {own}")
    return (by_bucket(asked, buckets).cogroup(by_bucket(model.counts, buckets))
            .applyInArrow(answer, own + ", row array<int>, known array<int>, base array<double>, score array<double>")
            .groupBy("slice").applyInArrow(together, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
            .groupBy("id").agg(*(F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")))
            .withColumnRenamed("id", id_column))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every stored document, learnt outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out("doc_id", 5, 1)
    model = fit_katz(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
