"""Command line: run the loyalty report.

    python -m loyalty_lens --input DIR --output DIR [--work DIR] [--format csv|parquet]

With ``--format csv`` (the default) the input folder holds calendar.csv,
customer_loyalty_history.csv and customer_flight_activity.csv (files or
folders of part files, with a header row). With ``--format parquet`` it holds
calendar_days.parquet, loyalty_history.parquet and flight_activity.parquet.
The joined table is written once under ``--work`` (default: the session's
checkpoint directory) and the ten results under ``--output``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loyalty_lens.model import load_raw
from loyalty_lens.plans.jobs import read_csv_inputs, run_report
from loyalty_lens.session import work_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loyalty_lens", description="Run the loyalty report.")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--work", default=None)
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("loyalty_lens report")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    raw = read_csv_inputs(spark, args.input) if args.format == "csv" else load_raw(spark, args.input)
    work = args.work or work_folder(spark, "loyalty_report")
    for row in run_report(spark, raw, args.output, work).collect():
        print(f"{row['result']}: {row['row_count']} rows")


if __name__ == "__main__":
    main()
