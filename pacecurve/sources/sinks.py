"""Report sinks: a columnar table that keeps arrays, NULLs and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COLUMN = "_row_order"


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing an earlier write, keeping its row order.

    The order is stored as an explicit position column: a monotonically
    increasing id, which follows partition index and then row position and so
    the sort order of a sorted ``df``.  Readers restore the order from it
    however many files the write produced, with no single-task step.
    """
    numbered = df.withColumn(ORDER_COLUMN, F.monotonically_increasing_id())
    numbered.write.mode("overwrite").format(fmt).save(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_report` back in its written order."""
    df = spark.read.format(fmt).load(path)
    return df.orderBy(ORDER_COLUMN).drop(ORDER_COLUMN)
