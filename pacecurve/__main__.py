"""Run one job from the command line and store its result.

    python -m pacecurve JOB DATA_DIR OUT_DIR [--format parquet|json] [--master local[*]]

``DATA_DIR`` holds the input tables as ``<name>.parquet``; the result is
written to ``OUT_DIR`` (replacing an earlier result).  ``python -m pacecurve
--list`` prints the job names.
"""

from __future__ import annotations

import argparse

from pacecurve.plans.catalog import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pacecurve", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None, help="run locally with this master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not (args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    from pyspark.sql import SparkSession

    from pacecurve.session import local_session
    spark = local_session(args.master[6:-1] or "*") if args.master else SparkSession.builder.getOrCreate()
    from pacecurve.sources.sinks import write_report
    write_report(JOBS[args.job](spark, args.data_dir), args.out_dir, args.format)


if __name__ == "__main__":
    main()
