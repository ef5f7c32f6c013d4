"""Names most like given ones: a similarity join over groups of letters.

Names are compared by the runs of three characters they share.  Joining on
every run would pair most names through the common ones (``"and"``,
``" of"``), so runs are ranked from rare to common.  A first join on the rarest
runs gives each name some suggestions; whatever beats the last of them must
share so many runs that a rare one is among them, and only such runs are joined
the second time.  The result is the same as that of comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def letter_groups(name: Column, size: int = 3) -> Column:
    """The distinct runs of ``size`` characters; a shorter name is one run itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - (size - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(size))))


def _ranked(names: DataFrame, common: DataFrame, name: str, prefix: str) -> DataFrame:
    """One row per name and run: the run's place from rare to common, and how many the name has."""
    w = Window.partitionBy(name)
    runs = names.select(name, F.explode(letter_groups(F.lower(name))).alias("run")).join(common, "run")
    return runs.select(name, "run", F.row_number().over(w.orderBy("spread", "run")).alias(f"{prefix}_place"),
                       F.count("*").over(w).alias(f"{prefix}_size"))


def similar_names(names: DataFrame, candidates: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` candidates most like each name: ``name``, ``rank``, ``candidate``, ``score`` and ``edits``.

    Both tables have one column of names; repeats count once and nulls not at
    all.  ``score`` is the share of common runs in those of the name with fewer;
    candidates without any aren't suggested.  Of equal scores, fewer ``edits``
    (characters to insert, delete or replace) go first, then the smaller name.
    Upper and lower case are alike.
    """
    names = names.toDF("name").where("name IS NOT NULL").distinct()
    candidates = candidates.toDF("candidate").where("candidate IS NOT NULL").distinct()
    spread = (candidates.select(F.explode(letter_groups(F.lower("candidate"))).alias("run"))
              .groupBy("run").agg(F.count("*").alias("spread")))
    ours, theirs = _ranked(names, spread, "name", "our"), _ranked(candidates, spread, "candidate", "their")
    # runs that no candidate has are missing here, but count in a name's size
    sizes = names.select("name", F.size(letter_groups(F.lower("name"))).alias("all_runs"))
    ours = ours.join(sizes, "name")
    best = Window.partitionBy("name").orderBy(F.desc("score"), "edits", "candidate")

    def scored(pairs: DataFrame) -> DataFrame:
        a, b = letter_groups(F.lower("name")), letter_groups(F.lower("candidate"))
        return (pairs.select("name", "candidate").distinct()
                .withColumn("score", F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b)))
                .withColumn("edits", F.levenshtein(F.lower("name"), F.lower("candidate")))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))

    rare = (F.col("our_place") <= F.col("our_size") / 3 + 1) & (F.col("their_place") <= F.col("their_size") / 3 + 1)
    first = scored(ours.join(theirs, "run").where(rare))
    reached = first.where(F.col("rank") == top).select("name", F.col("score").alias("reached"))
    shared = F.greatest(F.ceil(F.coalesce("reached", F.lit(0.0)) * F.least("all_runs", "their_size") - 1e-9), F.lit(1))
    needed = (F.col("our_place") <= F.col("our_size") - shared + 1) & (F.col("their_place") <= F.col("their_size") - shared + 1)
    return scored(ours.join(reached, "name", "left").join(theirs, "run").where(needed)).select(
        "name", "rank", "candidate", "score", "edits")
