"""Merging a newly published progress feed into the stored entity-day table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pacecurve.operators.matching import null_safe


def merge_snapshot(stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("location", "date"),
                   out: str | None = None) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``keys``: incoming rows replace the
    stored row of the same key (revised days), new keys are added, stored
    keys absent from the feed are kept.  Copies in ``incoming`` collapse:
    rows equal in the keys and all other text count as copies.

    One anti join and a union, written as a new version to ``out`` when
    given (copy-on-write: the stored version is left intact until readers
    switch to the new one).
    """
    cols = stored.columns
    # grouping by text and taking the largest number of copies stays a hash aggregate
    numbers = [f.name for f in incoming.select(*cols).schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    fresh = (incoming.groupBy(*[c for c in cols if c not in numbers])
             .agg(*[F.max(c).alias(c) for c in numbers]).select(*cols))
    fresh_keys = fresh.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    kept = stored.join(fresh_keys, null_safe(stored, fresh_keys, [(k, f"_k_{k}") for k in keys]),
                       "left_anti")
    merged = kept.unionByName(fresh)
    if out is None:
        return merged
    merged.write.mode("overwrite").parquet(out)
    return stored.sparkSession.read.parquet(out).select(*cols)
