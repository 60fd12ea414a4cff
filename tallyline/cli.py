"""Command-line entry points, for ``spark-submit`` or ``python -m tallyline``.

    report INPUT OUTPUT     lateness report over every file under INPUT,
                            written as key<TAB>mean lines into OUTPUT
    wordcount INPUT OUTPUT  word counts over every file under INPUT,
                            written as word<TAB>n lines into OUTPUT
    total FILE [--floored]  total minutes late of one lateness file

OUTPUT must not exist.  The session comes from ``SparkSession.builder``, so
the master and other settings are whatever ``spark-submit`` or the
environment provides.  The exit status is 0 on success and 1 when the job
fails (a missing input, a malformed line, an existing output folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyline.plans.lateness import file_total_job, lateness_report_job
from tallyline.plans.words import word_count_job


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyline")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="lateness report over a folder of lateness files")
    report.add_argument("input")
    report.add_argument("output")
    words = commands.add_parser("wordcount", help="word counts over a folder of text files")
    words.add_argument("input")
    words.add_argument("output")
    total = commands.add_parser("total", help="total minutes late of one lateness file")
    total.add_argument("file")
    total.add_argument("--floored", action="store_true", help="sum of floor(measure) instead of the float32 running total")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyline {args.command}").getOrCreate()
    try:
        if args.command == "report":
            lateness_report_job(spark, args.input, args.output)
        elif args.command == "wordcount":
            word_count_job(spark, args.input, args.output)
        else:
            row = file_total_job(spark, args.file, single_precision=not args.floored).first()
            print(row.total)
    except Exception as exc:
        print(f"tallyline {args.command} failed: {str(exc).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
