"""Rollback of a faulty batch across the lake."""

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, Feed, for_each_feed, union_feeds
from trailhouse.functions.filenames import batch_token
from trailhouse.operators.reports import build_report_for_dates, build_undated_report
from trailhouse.plans.lake import Lake
from trailhouse.sources.versioned import Load

log = logging.getLogger(__name__)


def withdraw_batch(lake: Lake, token: str) -> None:
    """Remove a batch from both raw feeds and from the affected dates of all lake tables.

    The batch is retained under ``withdrawn/`` for inspection. An interrupted run is safe to retry,
    and withdrawing a missing batch is a no-op. Corrected files can then be redelivered under their
    original names. Live tables are corrected automatically on their next trigger.
    """
    backup_path = lake.withdrawn / uuid.uuid4().hex

    def withdraw_from_feed(feed: Feed) -> DataFrame:
        batch_existed = lake.raw[feed].withdraw(token, backup_path / "raw")
        log.info(
            "%s: batch %s %s",
            feed.name,
            token,
            "is withdrawn" if batch_existed else "is absent",
        )
        lake.curated[feed].withdraw(token, backup_path / "curated")
        return (
            lake.raw[feed]
            .manifest.read()
            .filter(batch_token(F.col("source_file")) == token)
        )

    date_counts = (
        union_feeds(for_each_feed(lake.spark, withdraw_from_feed))
        .groupBy("date")
        .count()
        .collect()
    )
    lake.drop_withdrawn_facts()
    # The batch has more manifest entries at each withdrawal, so their count identifies this one.
    load_id = Load(f"withdrawal of {token}", sum(count for _, count in date_counts))
    if date_counts and lake.report.refresh().exists() and not lake.report.has(load_id):
        affected_dates = [date for date, _ in date_counts]
        lake.report.replace(
            _recompute_report(lake, affected_dates), affected_dates, load_id
        )


def _recompute_report(lake: Lake, dates: list[dt.date | None]) -> DataFrame:
    """Recompute the report for ``dates``, reading only batches with rows on the non-null dates."""
    non_null_dates = [date for date in dates if date is not None]
    raw_dfs = for_each_feed(
        lake.spark, lambda feed: lake.raw[feed].deliveries().on(non_null_dates).rows()
    )
    report_df = build_report_for_dates(raw_dfs, non_null_dates)
    if None in dates:
        report_df = report_df.unionByName(
            build_undated_report(lake.raw[SEARCHES].files())
        )
    return report_df
