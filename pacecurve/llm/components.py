"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacecurve.session import fresh_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    ``edges`` has two columns of longs, ``u`` and ``v``.  Returns ``node`` and
    ``root`` for every node that isn't the smallest of its own component.

    Each round links every node's larger neighbours to its smallest one, then
    the smaller neighbours (large star and small star).  Edges never grow in
    number and end as one star per component.  Rounds are written to the
    shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    now = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        path = fresh_dir(spark, "components")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.unionAll(least.select("u", F.col("m").alias("v"))).distinct()
