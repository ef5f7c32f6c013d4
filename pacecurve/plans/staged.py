"""The report job in stages whose outputs are saved, so a rerun resumes.

Each stage writes its table to ``<work>/<stage>``; Spark's commit protocol
writes the ``_SUCCESS`` marker last, so a stage either finished completely
or is redone from scratch.  A rerun after a stop (or a lost cluster) reads
finished stages back instead of recomputing them, and the report is
written exactly once.  The saved stages also cut the lineage of the final
join, so losing an executor late in the job recomputes nothing upstream.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pacecurve.plans import inputs as I
from pacecurve.plans.report import build_report, report_inputs
from pacecurve.plans.rules import DEFAULT_RULES, ReportRules
from pacecurve.sources.sinks import read_report, write_report

STAGES = ("forecasts", "curves", "report")


def _done(spark: SparkSession, path: str) -> bool:
    """True once the stage at ``path`` committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def finished_stages(spark: SparkSession, work: str) -> list[str]:
    return [s for s in STAGES if _done(spark, os.path.join(work, s))]


def build_report_in_stages(spark: SparkSession, data_dir: str, work: str,
                           rules: ReportRules = DEFAULT_RULES,
                           stop_after: str | None = None) -> DataFrame | None:
    """Run the unfinished stages of the report; return the report once written.

    ``stop_after`` ends the run after that stage, as an interrupted run
    would; calling again with the same ``work`` folder completes the rest.
    """
    paths = {s: os.path.join(work, s) for s in STAGES}
    if not _done(spark, paths["forecasts"]) or not _done(spark, paths["curves"]):
        pace, curves = report_inputs(spark, data_dir, rules)
        if not _done(spark, paths["forecasts"]):
            pace.write.mode("overwrite").parquet(paths["forecasts"])
        if stop_after == "forecasts":
            return None
        if not _done(spark, paths["curves"]):
            curves.write.mode("overwrite").parquet(paths["curves"])
    if stop_after == "curves":
        return None
    if not _done(spark, paths["report"]):
        pace = spark.read.parquet(paths["forecasts"])
        curves = spark.read.parquet(paths["curves"])
        report = build_report(pace, curves, I.codes(spark, data_dir), I.dictionary(spark, data_dir), rules)
        write_report(report, paths["report"])
    return read_report(spark, paths["report"])
