"""Command-line entry points for scheduled and manually triggered jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trailhouse.feeds import for_each_feed
from trailhouse.operators.reports import PREVIEW_ROWS, preview
from trailhouse.plans.compaction import compact_copy, compact_in_place
from trailhouse.plans.daily import run_daily_job
from trailhouse.plans.ingest import ingest
from trailhouse.plans.lake import Lake
from trailhouse.plans.polling import Poller
from trailhouse.plans.restore import restore_from_archive
from trailhouse.plans.rollback import withdraw_batch
from trailhouse.plans.schemaless import infer_schema, ingest_schemaless
from trailhouse.quality import files
from trailhouse.session import build_session
from trailhouse.sources.landing import list_feed_files, read_landing_lines
from trailhouse.sources.parquet import DIMENSION_RANGES
from trailhouse.sources.zones import RawZone
from trailhouse.streaming.follow import start_raw_zone_stream
from trailhouse.streaming.ingest import start_landing_ingestion
from trailhouse.streaming.job import DEFAULT_INTERVAL, await_all
from trailhouse.streaming.report import LiveReport
from trailhouse.streaming.searches import (
    DistinctSearches,
    SearchWindows,
    UnmatchedSearches,
)
from trailhouse.streaming.visits import LiveLatestVisits
from trailhouse.streaming.warehouse import LiveWarehouse

FOLDER_HELP = {
    "landing": "where deliveries wait, in visitors/ and searches/",
    "lake": "the root of the raw zone, the warehouse and the stored report",
    "archive": "where loaded deliveries are moved",
    "result": "where the CSV report is written",
}
LIVE_TABLES = {
    "report": LiveReport,
    "warehouse": LiveWarehouse,
    "latest-visits": LiveLatestVisits,
    "search-windows": SearchWindows,
    "distinct-searches": DistinctSearches,
    "unmatched-searches": UnmatchedSearches,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailhouse").setLevel(logging.INFO)
    args.run(build_session(), args)


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, update the warehouse and write the report as CSV."""
    run_daily_job(spark, args.landing, args.lake, args.archive, args.result)


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingestion only: load pending files into the raw zone and archive them."""
    ingest(spark, args.landing, Lake(spark, args.lake).raw_folder, args.archive)


def _cmd_poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files modified since the last poll into the raw zone, and leave them in place."""
    listing = list_feed_files(spark, args.landing)
    raw_dir = Lake(spark, args.lake).raw_folder
    Poller(spark, f"{args.lake}/poll_marks").load(listing, args.landing, raw_dir)


def _cmd_curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean new raw files and load them incrementally into the curated zone."""
    lake = Lake(spark, args.lake)
    for_each_feed(spark, lambda feed: lake.curated[feed].load_from(lake.raw[feed]))


def _cmd_all_fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load archived files with all their fields and print the inferred schemas."""
    feed_dfs = ingest_schemaless(spark, args.archive, f"{args.lake}/all_fields")
    for feed, df in feed_dfs.items():
        print(feed.name, infer_schema(df).treeString(), sep="\n")


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the raw zone into fewer, larger files."""
    lake, target = Lake(spark, args.lake), args.target
    for feed, zone in lake.raw.items():
        if target:
            compact_copy(zone, RawZone(spark, target, feed))
        else:
            compact_in_place(zone, lake.new_shelf())


def _cmd_rebalance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repartition the warehouse dimension tables into balanced key ranges."""
    Lake(spark, args.lake).warehouse.rebalance(args.ranges)


def _cmd_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload archived files whose raw rows are missing, duplicated or modified."""
    outcomes_df = restore_from_archive(Lake(spark, args.lake), args.archive)
    outcomes_df.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show()


def _cmd_verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile total raw and fact row counts, and fail on a mismatch."""
    lake = Lake(spark, args.lake)
    lake.warehouse.require_complete(lake.read_raw())


def _cmd_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the log of the latest daily runs."""
    runs_df = Lake(spark, args.lake).runs.read()
    runs_df.orderBy(runs_df["run"].desc(), "feed").show(args.rows)


def _cmd_show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of the stored report, optionally filtered by date."""
    report_df = Lake(spark, args.lake).report.read(args.dates or None)
    preview(report_df, args.rows).show(args.rows, truncate=False)


def _cmd_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print raw zone statistics, missing batches, file statuses and schema drift."""
    raw_dfs = Lake(spark, args.lake).read_raw()
    listing = list_feed_files(spark, args.landing, args.archive)
    drift_df = files.detect_schema_drift(read_landing_lines(spark, args.landing))
    loaded_df = files.reconcile_archive(listing, raw_dfs)
    sections = {
        "Raw zone": files.profile_loads(raw_dfs),
        "Missing batches": files.find_missing_batches(raw_dfs),
        "New files": files.find_new_files(listing, raw_dfs),
        "Loaded files": loaded_df.groupBy("feed", "status").count(),
        "Undeclared fields": drift_df.filter("NOT declared"),
    }
    for title, df in sections.items():
        print(title)
        df.orderBy(df.columns).show(args.rows, truncate=False)


def _cmd_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a bad batch from the lake and repair downstream tables."""
    withdraw_batch(Lake(spark, args.lake), args.batch)


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files into the raw zone as they arrive, and archive them."""
    raw_dir = Lake(spark, args.lake).raw_folder
    checkpoint = f"{args.lake}/live/landing"
    queries = start_landing_ingestion(
        spark, args.landing, raw_dir, checkpoint, args.every, args.archive
    )
    await_all(queries)


def _cmd_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream from the raw zone to keep a table under <lake>/live/ up to date."""
    job = LIVE_TABLES[args.table](spark, f"{args.lake}/live/{args.table}")
    await_all(
        [start_raw_zone_stream(job, Lake(spark, args.lake).raw_folder, args.every)]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=FOLDER_HELP[folder]
            )
        return subparser

    add_command("daily", _cmd_daily, "landing", "lake", "archive", "result")
    add_command("ingest", _cmd_ingest, "landing", "lake", "archive")
    add_command("curate", _cmd_curate, "lake")
    add_command("all-fields", _cmd_all_fields, "lake", "archive")
    add_command("poll", _cmd_poll, "landing", "lake")
    add_command("restore", _cmd_restore, "lake", "archive")
    add_command("verify", _cmd_verify, "lake")
    add_command("compact", _cmd_compact, "lake").add_argument(
        "--target", help="write a copy there instead"
    )
    add_command("rebalance", _cmd_rebalance, "lake").add_argument(
        "--ranges", type=int, default=DIMENSION_RANGES, help="default: %(default)s"
    )
    add_command("withdraw", _cmd_withdraw, "lake").add_argument(
        "batch", help="the batch token"
    )

    show_parser = add_command("show", _cmd_show, "lake")
    show_parser.add_argument(
        "dates", nargs="*", type=dt.date.fromisoformat, help="as yyyy-MM-dd"
    )
    status_parser = add_command("status", _cmd_status, "landing", "lake", "archive")
    for display_parser in (
        show_parser,
        status_parser,
        add_command("runs", _cmd_runs, "lake"),
    ):
        display_parser.add_argument(
            "--rows", type=int, default=PREVIEW_ROWS, help="rows to print"
        )

    watch_parser = add_command("watch", _cmd_watch, "landing", "lake", "archive")
    live_parser = add_command("live", _cmd_live, "lake")
    live_parser.add_argument("table", choices=LIVE_TABLES)
    for streaming_parser in (watch_parser, live_parser):
        streaming_parser.add_argument(
            "--every", default=DEFAULT_INTERVAL, help="default: %(default)s"
        )
        streaming_parser.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="catch up, then end",
        )
    return parser
