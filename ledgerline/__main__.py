"""Run one named job: ``python -m ledgerline JOB TABLES_DIR [--output PATH] [--show N]``.

The job reads the portfolio tables from TABLES_DIR (one ``<table>.parquet``
each). With ``--output`` the result is written as Parquet; otherwise the
first rows are printed. Side outputs (CSV exports, quarantines) go under
``spark.ledgerline.exportDir`` or the session's checkpoint folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerline.catalog import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a funding-portfolio job on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
