"""Command line: run a pipeline job against a catalog database.

    python -m viaduct refresh --archive PATH [--year 2025] [--database travel]
    python -m viaduct ingest --archive PATH
    python -m viaduct transform [--strict]
    python -m viaduct gold
    python -m viaduct audit
    python -m viaduct query NAME --raw-folder PATH [--show 20]

The Spark session comes from the environment (``spark-submit`` settings or a
local session); set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viaduct", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--database", default="travel", help="catalog database holding the layer tables")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--archive", required=True, help="ZIP archive with the four CSV members")
        p.add_argument("--year", default="2025", help="year prefix of the archive members")
    t = sub.add_parser("transform")
    t.add_argument("--strict", action="store_true", help="fail and change nothing if any row breaks a constraint")
    sub.add_parser("gold")
    sub.add_parser("audit")
    q = sub.add_parser("query")
    q.add_argument("name", help="a function of viaduct.travel.queries, e.g. top_agencies_by_cost")
    q.add_argument("--raw-folder", required=True, help="folder with raw_trips.parquet, raw_tickets.parquet, ...")
    q.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from viaduct.plans import jobs
    from viaduct.sources.catalog import Warehouse

    spark = SparkSession.builder.appName(f"viaduct-{args.command}").getOrCreate()
    wh = Warehouse(spark, database=args.database)
    if args.command == "refresh":
        result = jobs.full_refresh(spark, args.archive, wh, args.year)
    elif args.command == "ingest":
        result = jobs.raw_ingest(spark, args.archive, wh, args.year)
    elif args.command == "transform":
        run = jobs.silver_refresh if args.strict else jobs.silver_quarantine
        result = run(spark, jobs.raw_tables(wh), wh)
    elif args.command == "gold":
        result = jobs.gold_publish(spark, jobs.silver_tables(wh), wh)
    elif args.command == "audit":
        raw_of, silver_of = jobs.warehouse_readers(wh)
        result = jobs.publish_audit_report(spark, raw_of, silver_of, wh)
    else:
        from viaduct.travel import queries

        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name!r}")
        result = fn(spark, args.raw_folder)
        result.show(args.show, truncate=False)
        return 0
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
