"""Language identification by interpolated Kneser-Ney character models.

Texts become letters (lower-cased, with the marks that belong to them) with single
spaces between words.  Spark counts all runs of ``ORDER`` characters of the training
texts per language.  From the counts, each language gets a Kneser-Ney model:
every order is discounted and interpolated with the continuation
probabilities of the next lower one.  The models share one sorted array of
runs per order with a column of log probabilities per language, so one binary
search per character serves all languages; unseen runs back off.

A text takes the language with the lowest cross-entropy per character.  The
prediction is rejected where that entropy lies above what nearly all training
texts of the language reach.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm.quality import is_held_out
from pacecurve.llm.words import slices, spare_name
from pacecurve.session import fresh_dir
from pacecurve.sources.tables import read_table

BITS = 21  # of a code point
ORDER = 3  # so many code points fill an integer
UNKNOWN = "und"
SPACE = 0
MARK = np.uint32(1 << BITS)  # set in the codes of combining marks


@cache
def letter_codes() -> np.ndarray:
    """The lower-case code point of each letter, that of each mark with ``MARK``, and 0 for all others."""
    codes = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0])
        elif unicodedata.category(letter)[0] == "M":
            codes[point] = point | int(MARK)
    return codes


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts, each led by ``ORDER - 1`` spaces and with runs of non-letters as one; row of each."""
    texts = column.fill_null("").to_pylist() if column.null_count else column.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = letter_codes()[points]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    marks = np.flatnonzero(codes >= MARK)
    if len(marks):  # a mark belongs to the letter before it, or to none
        base = np.maximum.accumulate(np.where(codes < MARK, np.arange(len(codes)), 0))[marks]
        belongs = (codes[base] != SPACE) & (codes[base] < MARK) & (row[base] == row[marks])
        codes[marks] = np.where(belongs, codes[marks] ^ MARK, SPACE)
    keep = codes != SPACE
    keep[1:] |= (codes[:-1] != SPACE) & (row[1:] == row[:-1])
    codes, row = codes[keep], row[keep]
    at = np.searchsorted(row, np.arange(len(texts)))
    lead = np.repeat(at, ORDER - 1)
    return np.insert(codes, lead, SPACE), np.insert(row, lead, np.repeat(np.arange(len(texts), dtype=np.int32), ORDER - 1))


def runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the ones before it, packed into an integer, and its row."""
    codes, row = characters(column)
    packed = codes.astype(np.int64)
    for j in range(1, ORDER):
        packed[j:] |= codes[:-j].astype(np.int64) << (BITS * j)
    inside = np.zeros(len(row), bool)
    inside[ORDER - 1:] = row[ORDER - 1:] == row[:len(row) - ORDER + 1]
    return packed[inside], row[inside]


def count_runs(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """How often each run of characters stands in the texts of each language.

    Returns ``lang``, ``run`` and ``n``.  Every text counts in full; rows
    whose text or language is null count nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def merged(name: str) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = zip(*held[name])
            distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
            return distinct, np.bincount(where, np.concatenate(counts)).astype(np.int64)

        def sums() -> Iterator[pa.RecordBatch]:
            for name in held:
                keys, n = merged(name)
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(keys)), pa.array(keys), pa.array(n)], names=["lang", "run", "n"])

        for batch in slices(batches, "text"):
            names, language = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            packed, row = runs(batch.column("text"))
            for k, name in enumerate(names.tolist()):
                part = np.unique(packed[language[row] == k] if len(names) > 1 else packed, return_counts=True)
                held.setdefault(name, []).append(part)
                size += len(part[0])
            if size > 4_000_000:
                held = {name: [merged(name)] for name in held}
                size = sum(len(parts[0][0]) for parts in held.values())
                if size > 2_000_000:  # too many to keep; Spark adds up what follows
                    yield from sums()
                    held, size = {}, 0
        yield from sums()

    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    return (rows.where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(count, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def _ending(run: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each run."""
    return run & ((1 << BITS * order) - 1)


@dataclass(frozen=True)
class LanguageModels:
    """Models of all languages.

    For each order from 1, ``runs`` holds the sorted runs, and ``logs`` their log
    probabilities with a row per language.  ``weights`` holds the log weight
    that each run, as a context, gives to the next lower order.
    """

    names: list[str]
    runs: list[np.ndarray]
    logs: list[np.ndarray]
    weights: list[np.ndarray]
    limits: np.ndarray

    def log_chances(self, packed: np.ndarray) -> Iterator[np.ndarray]:
        """Log probability of each run's last character after the others, for one language after another."""
        steps = []
        left = np.arange(len(packed))
        for order in range(ORDER, 0, -1):
            known = self.runs[order - 1]
            run = _ending(packed[left], order)
            at = np.minimum(np.searchsorted(known, run), len(known) - 1)
            seen = known[at] == run
            steps.append((left[seen], self.logs[order - 1], at[seen]))
            left = left[~seen]
            if order > 1:
                contexts, run = self.runs[order - 2], run[~seen] >> BITS
                at = np.minimum(np.searchsorted(contexts, run), len(contexts) - 1)
                seen = contexts[at] == run
                steps.append((left[seen], self.weights[order - 2], at[seen]))
        for k in range(len(self.names)):
            total = np.zeros(len(packed))
            total[left] = np.log(0.01 / (len(self.runs[0]) + 1))  # characters that no language has
            for place, table, at in steps:
                total[place] += table[k][at]
            yield total

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the characters counted."""
        packed, row = runs(column)
        size = np.bincount(row, minlength=len(column))
        total = np.zeros((len(column), len(self.names)))
        for k, logs in enumerate(self.log_chances(packed) if self.names else ()):
            total[:, k] = np.bincount(row, logs, len(column))
        return -total / np.maximum(size, 1)[:, None], size


def build_models(counts: pa.Table) -> LanguageModels:
    """Kneser-Ney models from a table of ``lang``, ``run`` and ``n``."""
    names = sorted(counts["lang"].unique().to_pylist())
    run, n = counts["run"].to_numpy(), counts["n"].to_numpy()
    language = np.searchsorted(names, counts["lang"].to_pandas()) if names else np.zeros(0, int)
    known = [np.unique(run)]
    for order in range(ORDER - 1, 0, -1):
        known.insert(0, np.unique(np.concatenate([_ending(known[0], order), known[0] >> BITS])))
    logs = [np.zeros((len(names), len(k)), np.float32) for k in known]
    weights = [np.zeros((len(names), len(k)), np.float32) for k in known[:-1]]
    for k in range(len(names)):
        order = np.argsort(run[language == k])
        seen = [(run[language == k][order], n[language == k][order])]
        for order in range(ORDER - 1, 0, -1):  # lower orders count what their runs continue
            seen.insert(0, np.unique(_ending(seen[0][0], order), return_counts=True))
        keys, times = seen[0]
        chance = np.full(len(known[0]), 0.01 / (len(known[0]) + 1))
        chance[np.searchsorted(known[0], keys)] += 0.99 * times / times.sum()
        logs[0][k] = np.log(chance)
        for order in range(2, ORDER + 1):
            keys, times = seen[order - 1]
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.75
            contexts, where = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(where, times)
            weight = np.ones(len(known[order - 2]))
            weight[np.searchsorted(known[order - 2], contexts)] = discount * np.bincount(where) / total
            every = known[order - 1]
            chance = (weight[np.searchsorted(known[order - 2], every >> BITS)]
                      * chance[np.searchsorted(known[order - 2], _ending(every, order - 1))])
            chance[np.searchsorted(every, keys)] += (times - discount) / total[where]
            logs[order - 1][k], weights[order - 2][k] = np.log(chance), np.log(weight)
    return LanguageModels(names, known, logs, weights, np.full(len(names), np.inf))


def predict_language(docs: DataFrame, models: LanguageModels, text_column: str = "text",
                     kept: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``entropy`` and ``accepted`` to each row.

    ``score`` (0 to 1) is the language's share of the likelihood, with longer
    texts counting as at most 50 characters.  ``accepted`` is false where the
    entropy is above the language's limit.  Null texts and texts without a
    letter get ``und``, score 0 and null for the rest; rows are never dropped.
    """
    added = ["lang_pred", "score", "entropy", "accepted"]
    kept = [c for c in (docs.columns if kept is None else kept) if c not in added]
    types = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                       "lang_pred string, score double, entropy double, accepted boolean"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(kept)):
            entropy, size = models.entropies(batch.column(len(kept)))
            none = (size == 0) | (not models.names)
            best = entropy.argmin(1) if models.names else np.zeros(len(size), int)
            lowest = entropy.min(1, initial=np.inf)
            share = np.exp(-(entropy - lowest[:, None]) * np.minimum(size, 50)[:, None]).sum(1)
            name = [UNKNOWN if out else models.names[b] for b, out in zip(best, none)]
            accepted = lowest <= models.limits[best] if models.names else none
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array(name, pa.string()),
                pa.array(np.where(none, 0.0, 1 / np.maximum(share, 1))), pa.array(lowest, mask=none),
                pa.array(accepted, mask=none)], names=[*kept, *added])

    return docs.select(*kept, F.col(text_column).alias(spare_name(kept, "_text"))).mapInArrow(predict, types)


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                  rejected: float = 0.002, rare: float = 1e-6) -> LanguageModels:
    """Models of all languages in the rows, with limits that reject a share ``rejected`` of those rows.

    Runs that make up less than ``rare`` of their language's characters count
    nothing, so a model has at most ``1 / rare`` runs, whatever the size of
    the corpus and the script.
    """
    stored = fresh_dir(docs.sparkSession, "character-runs")
    count_runs(docs, text_column, language_column).write.parquet(stored)
    counts = docs.sparkSession.read.parquet(stored)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    models = build_models(counts.join(totals, "lang").where(F.col("n") >= rare * F.col("total")).select("lang", "run", "n").toArrow())
    if not models.names:
        return models
    known = predict_language(docs.where(F.col(language_column).isNotNull()), models, text_column, [language_column])
    limits = dict(known.where(F.col("lang_pred") == F.col(language_column)).groupBy("lang_pred")
                  .agg(F.percentile_approx("entropy", 1 - rejected, 10_000)).collect())
    return replace(models, limits=np.array([limits.get(name, np.inf) for name in models.names]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, learnt outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = fit_languages(docs.where(~is_held_out("doc_id", 4, 2)))
    return predict_language(docs, models, kept=["doc_id"]).select(
        "doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")
