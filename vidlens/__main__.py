"""Command line: run the load job, the weekly run, the streams, or a named report.

    python -m vidlens transform --videos PATH --channels PATH --out PATH [--format csv]
    python -m vidlens fetch --handles FILE --url URL --out PATH [--key-variable NAME]
    python -m vidlens refresh --videos PATH --channels PATH --warehouse PATH [--format csv|named-csv|parquet]
    python -m vidlens weekly --responses PATH --landing PATH --warehouse PATH [--strict]
    python -m vidlens stream-videos --landing PATH --state PATH --checkpoint PATH
    python -m vidlens stream-snapshots --landing PATH --history PATH --checkpoint PATH
    python -m vidlens report NAME --data DIR --out PATH

The session comes from ``spark-submit`` (or a local one when run directly);
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import functions as F

from vidlens.plans import entities, explore, extract, history, load, publish, reports, transform, weekly
from vidlens.session import build_session
from vidlens.sources import rounds
from vidlens.sources.fetch import HttpTransport
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable
from vidlens.streaming import ingest

REPORT_MODULES = (reports, load, transform, extract, entities, explore, history, publish)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job or report."""
    parser = argparse.ArgumentParser(prog="vidlens")
    parser.add_argument("--cluster", action="store_true", help="settings for inputs of many terabytes")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("transform", help="clean one landed batch and export it as CSV")
    p.add_argument("--videos", required=True)
    p.add_argument("--channels", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="csv", choices=["csv", "parquet"])
    p = sub.add_parser("refresh", help="clean, check, merge and append one landed batch")
    p.add_argument("--videos", required=True)
    p.add_argument("--channels", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--seed-videos")
    p.add_argument("--seed-snapshots")
    p.add_argument("--format", default="csv", choices=["csv", "named-csv", "parquet"])
    p = sub.add_parser("fetch", help="fetch channels, their uploads and videos from the API, and land the responses")
    p.add_argument("--handles", required=True, help="text file with one channel handle a line")
    p.add_argument("--url", required=True, help="the API's address, without the endpoint")
    p.add_argument("--key-variable", default="API_KEY", help="environment variable that holds the API key")
    p.add_argument("--out", required=True)
    p.add_argument("--parallel", type=int, default=8, help="tasks that send requests at the same time")
    p = sub.add_parser("weekly", help="land, clean, merge and validate from landed responses")
    p.add_argument("--responses", required=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--strict", action="store_true", help="stop when any channel response fails")
    for name, target in (("stream-videos", "--state"), ("stream-snapshots", "--history")):
        p = sub.add_parser(name, help="consume newly landed files and stop")
        p.add_argument("--landing", required=True)
        p.add_argument(target, required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--seed")
    p = sub.add_parser("report", help="run a named query and write it as Parquet")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(cluster=args.cluster)
    if args.command == "transform":
        for name, df in transform.run_transform(spark, args.videos, args.channels, args.out,
                                                args.format).items():
            print(f"{name}: {df.count()} rows")
    elif args.command == "fetch":
        handles = spark.read.text(args.handles).select(F.current_date().alias("fetch_date"), F.trim("value").alias("handle")).where("handle <> ''")
        send = rounds.sender(HttpTransport(args.url, os.environ.get(args.key_variable)), parallel=args.parallel)
        rounds.as_responses(rounds.fetch_from_handles(handles.distinct(), send)).write.mode("errorifexists").parquet(args.out)
    elif args.command == "refresh":
        result = load.refresh_warehouse_job(spark, args.videos, args.channels, args.warehouse,
                                            args.seed_videos, args.seed_snapshots, fmt=args.format)
        for name, df in result.reports.items():
            print(f"== {name}")
            df.show(truncate=False)
    elif args.command == "weekly":
        result = weekly.weekly_run(spark, lambda: spark.read.parquet(args.responses),
                                   args.landing, args.warehouse, strict=args.strict)
        result.reports["videos_per_channel"].show(truncate=False)
    elif args.command == "stream-videos":
        videos = VersionedTable(spark, args.state, seed=args.seed)
        ingest.ingest_videos_stream(spark, args.landing, videos, args.checkpoint).awaitTermination()
    elif args.command == "stream-snapshots":
        snapshots = AppendOnlyTable(spark, args.history, seed=args.seed)
        ingest.ingest_snapshots_stream(spark, args.landing, snapshots, args.checkpoint).awaitTermination()
    else:
        _report(args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
