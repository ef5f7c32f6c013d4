"""CSV feeds as published: long progress feeds, wide count feeds, dictionaries.

Fields are trimmed and ``NA`` or empty cells read as NULL.  Types are applied
by header name after the read, because a schema handed to the CSV reader is
matched by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_feed(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
              sep: str = ",") -> DataFrame:
    """Read a headed CSV feed; cast the named columns, keep the rest as strings.

    Casts are tolerant (``try_cast``): a malformed cell becomes NULL instead of
    failing the job.  Column names are kept exactly, dots included.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("nullValue", "NA")
          .option("emptyValue", None).option("escape", '"').option("multiLine", False)
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("encoding", "UTF-8").csv(path))
    if not types:
        return df
    exprs = [f"try_cast({_q(c)} AS {types[c]}) AS {_q(c)}" if c in types else _q(c)
             for c in df.columns]
    return df.selectExpr(*exprs)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_feed(df: DataFrame, path: str, sep: str = ",") -> None:
    """Publish ``df`` as a headed CSV feed (missing values as ``NA``)."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("nullValue", "NA").option("escape", '"').csv(path))
