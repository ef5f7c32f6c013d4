"""Global ranking without funnelling the table through one task.

A rank over the whole table is usually written as a window with no
partition, which Spark runs in a single task.  Here the distinct values are
counted first (a hot value collapses to one row map-side), cut into value
ranges at approximate quantiles, and ranked inside each range; each range's
offset is the number of rows in the ranges above it, a list as long as the
number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, value: str, descending: bool = True, out: str = "rank",
                     ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly better ``value``.

    Equal values share a rank and leave a gap after them.  NULL values get a
    NULL rank.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_count")))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = []
    if probs:
        row = counts.agg(F.percentile_approx(value, probs, 10000).alias("q")).first()
        cuts = sorted(set(row["q"] or []))
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    better = (lambda c: c > F.col(value)) if descending else (lambda c: c < F.col(value))
    # range 0 holds the best values
    bucketed = counts.withColumn("_range", F.size(F.filter(cut_arr, better)))
    totals = {r["_range"]: r["_n"] for r in
              bucketed.groupBy("_range").agg(F.sum("_count").alias("_n")).collect()}
    offsets, running = {}, 0
    for r in sorted(totals, reverse=False):
        offsets[r] = running
        running += totals[r]
    if offsets:
        offset = F.element_at(F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]),
                              F.col("_range"))
    else:
        offset = F.lit(0)
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        F.col(value).alias("_v"),
        (offset + F.coalesce(F.sum("_count").over(w), F.lit(0)) + F.lit(1)).cast("int").alias(out))
    return df.join(ranked, df[value] == ranked["_v"], "left").drop("_v")
