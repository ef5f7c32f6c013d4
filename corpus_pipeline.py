"""Corpus pipeline: from raw documents to training pieces.

Each stage takes all documents that its predecessor kept and returns them with
the columns of ``documents``; the last returns encoded texts.  Between stages
the documents are stored as Parquet in the shared folder and read again, so a
lost executor never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacecurve.llm import decontamination, line_templates, near_duplicates, pieces, quality
from pacecurve.session import fresh_dir
from pacecurve.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, scores at least 0.5."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model, score_column="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur from other documents; those that had nothing else go."""
    left = line_templates.drop_recurring_lines(docs, dropped_column="_dropped")
    kept = left.where("_dropped = 0 OR trim(BOTH ' \\n\\r\\t' FROM text) <> ''")
    return kept.withColumn("n_chars", F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't overlap with any benchmark item."""
    overlaps = decontamination.find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(overlaps.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of each document, and the text they decode to."""
    return pieces.sample_pieces(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
