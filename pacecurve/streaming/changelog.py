"""An idempotent changelog sink for streaming aggregations in update mode.

Each micro-batch's updated rows are written to ``<path>/batch_id=<n>``,
replacing that folder if the batch is retried after a failure, so the sink
is exactly-once together with the query's checkpoint.  The current table is
the newest row per key across batches, computed on read.  :func:`compact` folds
past batches into a base table beside the changelog, so that reads don't grow
with the stream's age; no earlier file is ever rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
UPTO = "upto_batch"


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each batch's updates under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key, with its batch."""
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"), F.max(BATCH).alias(BATCH))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], BATCH)


def _last(table: DataFrame, folder: str) -> int:
    """The highest number among the ``<folder>=<n>`` folders of a stored table, from its file names alone."""
    return max((int(found[1]) for f in table.inputFiles() if (found := re.search(f"/{folder}=([0-9]+)/", f))), default=-1)


def _bases(path: str) -> str:
    return f"{path.rstrip('/')}-base"


def _merged(spark: SparkSession, path: str, keys: Sequence[str]) -> tuple[DataFrame, int, int]:
    """The newest version of every key with its batch, the last batch in the
    changelog, and the last one that is folded into a base table.

    Batches up to the newest base aren't read.  A base has one row per key, so
    it is the answer itself until another batch comes.
    """
    changes = spark.read.parquet(path)
    last = _last(changes, BATCH)
    try:
        bases = spark.read.parquet(_bases(path))
    except AnalysisException:  # never compacted
        return _newest(changes, keys), last, -1
    upto = _last(bases, UPTO)
    base = bases.where(F.col(UPTO) == upto).drop(UPTO)
    if upto >= last:
        return base, last, upto
    return _newest(changes.where(F.col(BATCH) > upto).unionByName(base), keys), last, upto


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> int:
    """Fold all batches so far into a new base table; returns the last one folded.

    Run it between runs of the stream.  Readers use a base only once it is
    complete, so a compaction that fails changes nothing and can be repeated.
    Without a new batch there is nothing to write.
    """
    merged, last, upto = _merged(spark, path, keys)
    if last > upto:
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{_bases(path)}/{UPTO}={last}")
    return last


def current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key in the changelog at ``path``."""
    return _merged(spark, path, keys)[0].drop(BATCH)
