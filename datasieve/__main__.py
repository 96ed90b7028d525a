"""Command line: run the whole cleaning job over a landing prefix.

    spark-submit --master <cluster> datasieve/__main__.py \\
        --input s3a://landing/ --output s3a://curated/ [--quarantine s3a://rejected/]

or, locally, ``python -m datasieve --input <dir> --output <dir>``. Prints the
per-table report and the run totals; exits non-zero when a table failed.
"""

from __future__ import annotations

import argparse
import sys
import time


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="datasieve", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="prefix holding the raw CSV extracts")
    parser.add_argument("--output", required=True, help="prefix receiving the Parquet datasets")
    parser.add_argument("--quarantine", help="prefix receiving rejected rows with reasons")
    parser.add_argument("--dataset-prefix", default="shop", help="file name prefix of the extracts")
    parser.add_argument("--on-breach", choices=["warn", "fail"], default="warn",
                        help="what a table below its quality threshold does")
    parser.add_argument("--parallel-tables", type=int, default=4)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from .plans import etl

    spark = SparkSession.builder.appName("datasieve").getOrCreate()
    start = time.monotonic()
    reports, found = etl.run_etl(spark, args.input, args.output,
                                 dataset_prefix=args.dataset_prefix, on_breach=args.on_breach,
                                 parallel_tables=args.parallel_tables,
                                 quarantine_prefix=args.quarantine)
    report = etl.report_frame(spark, reports)
    report.show(truncate=False)
    etl.run_summary(report, found, time.monotonic() - start).show(truncate=False)
    return 1 if any(r.status == "failed" for r in reports) else 0


if __name__ == "__main__":
    sys.exit(main())
