"""Command line: list the analyses, or run one over a folder of tables.

    python -m meridian list
    python -m meridian run zone_traffic_report /data/tables --show 20
    python -m meridian run user_cf_predictions /data/tables --out /data/out/cf --format parquet

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings apply); ``--master``
sets one for local runs.
"""

from __future__ import annotations

import argparse
import sys

from meridian.catalog import QUERIES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meridian", description="Place, trip and rating analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the analysis names")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("tables_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result to this new path instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master for a local run, such as local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return 0

    from meridian.session import build_session
    from pyspark.sql import SparkSession

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = QUERIES[args.name](spark, args.tables_dir)
    if args.out:
        writer = df.write.mode("errorifexists")  # never replaces what is already at --out
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
