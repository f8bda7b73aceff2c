"""Command line: build the lakehouse, run a report, run the streams or a refresh.

    python -m wattlake build RAW_DIR ROOT
    python -m wattlake report NAME DIR [--site ID] [--asset ID] [--as-of TIME] [--rows N]
    python -m wattlake stream RAW_DIR ROOT          (runs until stopped)
    python -m wattlake refresh RAW_DIR ROOT

RAW_DIR holds the raw parquet tables; ROOT is where tables and stream
checkpoints live (a shared folder on a cluster).  Reports read the stored tables
if DIR is the ROOT of an earlier build, and build what they need from raw tables
otherwise; they go by the current time unless told otherwise.  ``--master`` picks the
Spark master when the job is not launched by spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from wattlake.plans import queries
from wattlake.plans.lakehouse import Lakehouse
from wattlake.plans.versions import rebuild_lakehouse
from wattlake.schemas import as_utc
from wattlake.session import build_session
from wattlake.sources.logs import table_path
from wattlake.streaming.medallion import MedallionPaths, ensure_streams
from wattlake.streaming.refresh import gold_refresh_cycle

REPORTS = sorted(name for name in dir(queries)
                 if not name.startswith("_") and callable(getattr(queries, name))
                 and getattr(queries, name).__module__ == queries.__name__
                 and name not in {"lakehouse_for", "backfill_bronze"})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wattlake")
    parser.add_argument("--master", default=None)
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="run the batch pipeline into ROOT")
    build.add_argument("raw_dir")
    build.add_argument("root")
    report = commands.add_parser("report", help="run one ready-made job and show rows")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("folder")
    report.add_argument("--site", default=queries.SITE_ID)
    report.add_argument("--asset", default=queries.ASSET_ID)
    report.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now(timezone.utc))
    report.add_argument("--rows", type=int, default=20)
    for name, text in (("stream", "run the bronze and silver streams"),
                       ("refresh", "run one scheduled gold refresh")):
        command = commands.add_parser(name, help=text)
        command.add_argument("raw_dir")
        command.add_argument("root")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "build":
        rebuild_lakehouse(spark, args.raw_dir, args.root)
    elif args.command == "report":
        job = getattr(queries, args.name)
        given = {"site_id": args.site, "asset_id": args.asset, "as_of": as_utc(args.as_of)}
        known = inspect.signature(job).parameters
        job(spark, args.folder, **{k: v for k, v in given.items() if k in known}).show(args.rows, truncate=False)
    else:
        paths = MedallionPaths.under(table_path(args.raw_dir, "telemetry_log"), args.root)
        if args.command == "stream":
            ensure_streams(spark, paths)
            spark.streams.awaitAnyTermination()
        else:
            lake = Lakehouse(spark, args.root, args.raw_dir, datetime.now(timezone.utc))
            gold_refresh_cycle(spark, lake, paths).show(5)


if __name__ == "__main__":
    main()
