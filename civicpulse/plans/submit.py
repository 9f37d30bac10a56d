"""Command-line entry points for ``spark-submit``.

    spark-submit civicpulse/plans/submit.py insights <requests.parquet> [--out FOLDER]
    spark-submit civicpulse/plans/submit.py explore <requests.parquet> [--out FOLDER]

``insights`` runs the report job (exactly one input path), ``explore`` the profiling,
cleaning and nine-report job. Outputs go to ``--out`` or, by default, to a folder per
job and input under ``spark.checkpoint.dir``. The row counts of the outputs are printed.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from civicpulse.plans import jobs
from civicpulse.workspace import job_dir


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="civicpulse", description="Service-request report jobs")
    parser.add_argument("job", choices=["insights", "explore"])
    parser.add_argument("inputs", nargs="*", help="exactly one Parquet path of raw requests")
    parser.add_argument("--out", default=None, help="output folder (default: under spark.checkpoint.dir)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[tuple[str, int]]:
    """Run a job; returns ``(output, rows)`` pairs. Errors propagate (no exit code hiding)."""
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"civicpulse-{args.job}").getOrCreate()
    if args.job == "insights":
        out = args.out or job_dir(spark, "publish_insight_reports", *args.inputs)
        result = jobs.publish_insight_reports(spark, args.inputs, out)
    else:
        if len(args.inputs) != 1:
            raise ValueError("usage: explore <path to the requests in Parquet>")
        out = args.out or job_dir(spark, "run_exploration", args.inputs[0])
        result = jobs.run_exploration(spark, args.inputs[0], out)
    written = [(r.output, r.rows) for r in result.collect()]
    for name, rows in written:
        print(f"{name}\t{rows}")
    return written


if __name__ == "__main__":
    main()
