"""Command line: run the nightly job, the payload stream, or one named report.

    python -m rinkframe full-refresh --landed /data/landed --store /lake/hockey
    python -m rinkframe stream --landed /data/landed --store /lake/hockey --checkpoint /lake/ckpt/pbp
    python -m rinkframe report kpi_goalie_location_grid --landed /data/landed --out /lake/reports/k1
    python -m rinkframe report goalie_cells_vs_league --landed /data/landed --store /lake/hockey --out /lake/r/gc

The Spark session comes from the environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def report_names() -> list[str]:
    from rinkframe.plans import reports

    return sorted(
        name for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rinkframe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="every stage from landed files to the audit")
    full.add_argument("--landed", required=True, help="folder with one Parquet dataset per landed table")
    full.add_argument("--store", required=True, help="root folder of the stored tables")
    full.add_argument("--database", default="rinkframe")
    stream = sub.add_parser("stream", help="apply landed payload files not yet committed to the checkpoint")
    stream.add_argument("--landed", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--database", default="rinkframe_stream")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    report = sub.add_parser("report", help="write one named report as Parquet")
    report.add_argument("name", choices=report_names())
    report.add_argument("--landed", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--store", default=None, help="read stored tables written by the jobs instead of parsing")
    report.add_argument("--database", default="rinkframe")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rinkframe-{args.command}").getOrCreate()
    if args.command == "full-refresh":
        from rinkframe.plans.jobs import Runner
        from rinkframe.sources.landed import LandedTables
        from rinkframe.sources.store import TableStore

        store = TableStore(spark, args.store, args.database)
        runner = Runner(store, LandedTables.from_dir(spark, args.landed), now=None)
        runner.full_refresh().orderBy("table_name", "test_name").show(100, truncate=False)
    elif args.command == "stream":
        from rinkframe.plans.lakehouse import Lakehouse
        from rinkframe.sources.landed import table_path
        from rinkframe.sources.store import TableStore
        from rinkframe.streaming.payload_stream import PayloadStream

        lh = Lakehouse.from_dir(spark, args.landed)
        store = TableStore(spark, args.store, args.database)
        runner = PayloadStream(store, lh.schedule_games, datetime.now(timezone.utc))
        runner.start(lh.landed.pbp_raw, lh.landed.ingestion_state)
        runner.run(table_path(args.landed, "pbp_landing"), args.checkpoint,
                   max_files_per_trigger=args.max_files_per_trigger)
    else:
        from contextlib import nullcontext

        from rinkframe.plans import reports

        context = nullcontext()
        if args.store:
            from rinkframe.plans.stored import StoredLakehouse
            from rinkframe.sources.landed import LandedTables
            from rinkframe.sources.store import TableStore

            model = StoredLakehouse(TableStore(spark, args.store, args.database),
                                    LandedTables.from_dir(spark, args.landed))
            context = reports.using_model(model)
        with context:
            getattr(reports, args.name)(spark, args.landed).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
