"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics (symbols, capitals, repetition, word and
line lengths), log-transformed so that both classes look closer to normal.
Spark sums each class's means and products over all labelled rows; the driver
only sees those sums.  Class covariances are shrunk towards the pooled one and
towards a sphere, and their Cholesky factors are inverted once, so a score is
the difference of two Mahalanobis log densities from two small products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacecurve.llm.words import slices, spare_name, text_buffer, words_of
from pacecurve.sources.tables import read_table

FEATURES = ["letters", "word_length", "capitals", "digits", "symbols", "shouts", "stops", "distinct", "doubled", "lines"]

UPPER = bytes(range(0x41, 0x5B))
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
SHOUTS = b"!?"
STOPS = b".,;:"


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text, in the order of ``FEATURES``.

    Shares are smoothed by a few pseudo-counts, so short, empty and null
    texts get moderate finite values.
    """
    data, at = text_buffer(column)
    words = words_of(column)
    rows = len(at) - 1

    def count(kind: bytes) -> np.ndarray:
        chosen = np.zeros(256, np.uint8)
        chosen[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(chosen[data], dtype=np.int64)])
        return total[at[1:]] - total[at[:-1]]

    n_words = np.diff(words.rows)
    row = words.row_of()
    n_letters = np.bincount(row, words.ends - words.starts, rows)
    keys = np.sort((row.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    again = np.zeros(len(row), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    share = lambda part, whole, usual: np.log((part + 60 * usual) / (whole + 60))
    return np.column_stack([
        np.log1p(n_letters),
        np.log((n_letters + 25) / (n_words + 5)),
        share(count(UPPER), n_letters, 0.03),
        share(count(DIGITS), n_letters, 0.01),
        share(count(SYMBOLS), n_letters, 0.01),
        share(count(SHOUTS), n_letters, 0.01),
        share(count(STOPS), n_words, 0.15),
        np.log((distinct + 10) / (n_words + 10)) / np.log(n_words + 20),
        share(np.bincount(row[again], minlength=rows), n_words, 0.01),
        share(count(b"\n"), n_words, 0.03),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverted Cholesky factors and log offsets; index 1 is good text."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics is good text."""
        density = [o - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame, text_column: str, kept: list[str]) -> DataFrame:
    """The kept columns of each row with its text's statistics in an array ``_x``."""
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("_x", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(kept)):
            x = text_statistics(batch.column(len(kept)))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*kept, "_x"])

    return docs.select(*kept, F.col(text_column).alias(spare_name(kept, "_text"))).mapInArrow(measure, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", towards_pooled: float = 0.2,
                towards_sphere: float = 0.02) -> QualityModel:
    """Fit the discriminant on all texts that ``labels`` marks 0 or 1; other labels are ignored.

    Only the texts' statistics are joined to the labels, never the texts.
    A text with several labels counts once for each.

    ``towards_pooled`` and ``towards_sphere`` are the shares of the pooled
    covariance and of a sphere in each class covariance.  If a class has no
    rows, the model scores every text 0.5.
    """
    d = len(FEATURES)
    marked = labels.select(id_column, label_column).where(F.col(label_column).isin(0, 1))
    rows = with_statistics(docs, text_column, [id_column]).join(marked, id_column)
    x = [F.col("_x")[i] for i in range(d)]
    sums = rows.groupBy(F.col(label_column).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("first"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(d) for j in range(d))).alias("second")).collect()
    found = {r["label"]: r for r in sums}
    if len(found) < 2:
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    n = np.array([found[c]["n"] for c in (0, 1)], float)
    means = np.array([found[c]["first"] for c in (0, 1)]) / n[:, None]
    own = np.array([found[c]["second"] for c in (0, 1)]).reshape(2, d, d) / n[:, None, None]
    own -= means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n, own, 1) / n.sum() + 1e-6 * np.eye(d)
    scale = np.sqrt(np.diag(pooled))
    factors, offsets = [], []
    for c in (0, 1):
        shrunk = ((1 - towards_pooled) * own[c] + towards_pooled * pooled) / np.outer(scale, scale)
        shrunk = (1 - towards_sphere) * shrunk + towards_sphere * np.trace(shrunk) / d * np.eye(d)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower) / scale)
        offsets.append(np.log(n[c] / n.sum()) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(offsets))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score",
                  kept: list[str] | None = None) -> DataFrame:
    """Add each whole text's quality score, from 0 to 1, inside the scan.

    All rows stay, repeated ones too; null and empty texts are scored as
    empty.  ``kept`` limits the columns returned (default: all).
    """
    kept = [c for c in (docs.columns if kept is None else kept) if c != score_column]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(score_column, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(kept)):
            scores = pa.array(model.score(text_statistics(batch.column(len(kept)))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*kept, score_column])

    return docs.select(*kept, F.col(text_column).alias(spare_name(kept, "_text"))).mapInArrow(score, schema)


def is_held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether the id's checksum puts a row into the held-out fold; a null id does not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every stored document, learnt from the labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs.where(~is_held_out("doc_id", 3, 1)), read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, kept=["doc_id"]).select(
        "doc_id", is_held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
