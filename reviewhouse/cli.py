"""Command-line entry point for the warehouse refresh.

    spark-submit --conf spark.custom.db.type=redshift --conf spark.custom.db.url=... \\
        reviewhouse/cli.py load-all --tables s3://bucket/raw --layout raw

The destination comes from the ``spark.custom.db.*`` settings and is validated before
any data is read.  ``--tables`` holds the raw inputs (``--layout raw`` for JSON-lines and
CSV exports, ``parquet`` for parsed copies).  ``--only`` refreshes a subset, still in the
fixed order.  The per-table report (rows read, dropped, written, seconds, bytes) is
printed when the run ends; a failed load stops the run with a non-zero exit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewhouse.plans.loads import LOAD_ORDER, load_all
from reviewhouse.settings import Destination
from reviewhouse.sources.tables import TableSet


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the command line (sub-command ``load-all``)."""
    parser = argparse.ArgumentParser(prog="reviewhouse", description="Refresh the review warehouse tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("load-all", help="refresh the warehouse tables in their fixed order")
    refresh.add_argument("--tables", required=True, help="folder holding the raw inputs")
    refresh.add_argument("--layout", choices=("raw", "parquet"), default="raw")
    refresh.add_argument("--only", nargs="*", choices=LOAD_ORDER, help="refresh only these tables")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the refresh and print the per-table report; returns the exit status."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("reviewhouse-refresh").getOrCreate()
    dest = Destination.from_conf(spark).validate()
    order = tuple(t for t in LOAD_ORDER if not args.only or t in args.only)
    metrics = load_all(spark, TableSet(args.tables, layout=args.layout), dest, order)
    for m in metrics:
        size = "" if m.bytes is None else f" {m.bytes} bytes"
        print(f"{m.table_name}: read {m.rows_read}, dropped {m.rows_dropped}, written {m.rows_written}, "
              f"{m.seconds:.1f} s{size}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
