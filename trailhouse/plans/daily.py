"""Daily job that ingests pending JSON files and produces the CSV report."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import FEEDS, SEARCHES, Feed, for_each_feed, union_feeds
from trailhouse.operators.reports import build_undated_report
from trailhouse.operators.star import build_report_from_facts
from trailhouse.plans.ingest import IngestResult, ingest
from trailhouse.plans.lake import RAW_ZONE, Lake
from trailhouse.plans.warehouse import StagedFacts
from trailhouse.quality.checks import require_row_count
from trailhouse.sources.parquet import format_partition_value
from trailhouse.sources.report_csv import read_report, write_report
from trailhouse.sources.versioned import Load

log = logging.getLogger(__name__)

_RUNS = "runs"


class FactUpdate(NamedTuple):
    """A fact table's row count after a run, and the number of data files read for its feed."""

    fact_rows: int
    partitions: int


def run_daily_job(
    spark: SparkSession, landing: str, lake: str, archive: str, result: str
) -> DataFrame:
    """Ingest new files, update the star schema and report, write the CSV and log the run.

    The job is idempotent and safe to retry after a failure at any point. Concurrent runs may
    fail, but never load a row twice. Returns the report as read back from the CSV.
    """
    tables = Lake(spark, lake)
    ingest_results = ingest(spark, landing, tables.raw_folder, archive)
    updates = update_tables(tables)
    write_report(tables.report.read(), result)
    report_df = read_report(spark, result)
    _log_run(tables, ingest_results, updates, report_df)
    return report_df


def update_tables(lake: Lake) -> dict[Feed, FactUpdate]:
    """Incrementally apply raw zone changes to the fact tables and the affected report dates.

    Changes are tracked in the zone's manifest, so a run scans only the new files' batches and the
    affected dates, and scans no data if nothing changed. The facts are committed last. Until then
    the changes remain pending, so the next run retries a failed one in full.

    Fails if a fact table's row count doesn't match the manifest.
    """
    spark, facts = lake.spark, lake.warehouse.facts
    for_each_feed(spark, lambda feed: lake.raw[feed].catch_up())
    load_ids = {
        feed: Load(RAW_ZONE, zone.last_change) for feed, zone in lake.raw.items()
    }
    if all([facts[feed].refresh().has(load_ids[feed]) for feed in FEEDS]):
        return for_each_feed(
            spark, lambda feed: FactUpdate(_get_fact_row_count(lake, feed, 0), 0)
        )

    def read_new_rows(feed: Feed) -> DataFrame:
        return lake.raw[feed].deliveries(after=facts[feed].last(RAW_ZONE)).rows()

    withdrawn_dates = lake.drop_withdrawn_facts()
    new_rows = for_each_feed(spark, read_new_rows)
    staged_facts = lake.warehouse.prepare(new_rows)
    row_counts = for_each_feed(
        spark,
        lambda feed: _get_fact_row_count(lake, feed, staged_facts[feed].row_count),
    )
    _update_report(lake, staged_facts, withdrawn_dates)
    for feed in FEEDS:
        staged_facts[feed].change.commit(load_ids[feed], str(row_counts[feed]))
    lake.warehouse.compact()
    return {
        feed: FactUpdate(row_counts[feed], len(new_rows[feed].inputFiles()))
        for feed in FEEDS
    }


def _update_report(
    lake: Lake, staged_facts: Mapping[Feed, StagedFacts], withdrawn_dates: set
) -> None:
    """Recompute the affected dates. The all-time undated search count comes from the manifest."""
    affected_dates = {format_partition_value(date) for date in withdrawn_dates}
    affected_dates.update(*(facts.change.partitions for facts in staged_facts.values()))
    non_null_dates = affected_dates - {format_partition_value(None)}
    report_df = build_report_from_facts(
        for_each_feed(
            lake.spark, lambda feed: staged_facts[feed].change.read(non_null_dates)
        )
    )
    if non_null_dates != affected_dates:
        report_df = report_df.unionByName(
            build_undated_report(lake.raw[SEARCHES].files())
        )
    lake.report.refresh().replace(report_df, affected_dates)


def _get_fact_row_count(lake: Lake, feed: Feed, rows_added: int) -> int:
    """Return the fact row count plus ``rows_added``, recounting only if another job changed the table."""
    fact_table = lake.warehouse.facts[feed]
    row_count = rows_added + (
        int(fact_table.note) if fact_table.note else fact_table.read().count()
    )
    require_row_count(
        f"the {feed.name} fact", row_count, lake.raw[feed].deliveries().row_count()
    )
    return row_count


def _log_run(
    lake: Lake,
    ingest_results: Mapping[Feed, IngestResult],
    updates: Mapping[Feed, FactUpdate],
    report_df: DataFrame,
) -> None:
    run_id = max(lake.runs.last(_RUNS), 0) + 1

    def build_log_entry(feed: Feed) -> DataFrame:
        log.info("%s: %d rows stored, %d partitions read", feed.name, *updates[feed])
        is_new = F.col("added") == F.lit(ingest_results[feed].change)
        run_metrics = updates[feed]._asdict() | {
            "files_skipped": len(ingest_results[feed].skipped)
        }
        manifest_stats_df = (
            lake.raw[feed]
            .files()
            .agg(
                F.count_distinct(F.when(is_new, F.col("source_file"))).alias(
                    "files_loaded"
                ),
                F.zeroifnull(F.sum(F.when(is_new, F.col("row_count")))).alias(
                    "rows_added"
                ),
                F.count_distinct(F.when(is_new, F.col("date"))).alias("dates_touched"),
                F.zeroifnull(F.sum("row_count")).alias("raw_rows"),
            )
        )
        return manifest_stats_df.withColumns(
            {name: F.lit(value).cast("long") for name, value in run_metrics.items()}
        )

    report_total = report_df.agg(F.zeroifnull(F.sum("count"))).scalar()
    entries_df = union_feeds(
        {feed: build_log_entry(feed) for feed in FEEDS}
    ).withColumn("run", F.lit(run_id))
    lake.runs.append(
        entries_df.withColumn("report_total", report_total), Load(_RUNS, run_id)
    )
    lake.runs.compact()
