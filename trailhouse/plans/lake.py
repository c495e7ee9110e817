"""Storage layout of the data lake's zones and tables."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import FEEDS, Feed, FeedFrames, for_each_feed
from trailhouse.operators.reports import REPORT_SCHEMA
from trailhouse.plans.warehouse import Warehouse
from trailhouse.sources.paths import LakePath
from trailhouse.sources.versioned import Load, VersionedTable
from trailhouse.sources.zones import CuratedZone, RawZone

# Load source for fact table loads, which are identified by the raw zone's change number.
RAW_ZONE = "raw zone"
RUN_LOG_SCHEMA = (
    "run int, feed string, files_loaded bigint, files_skipped bigint, rows_added bigint, "
    "dates_touched bigint, raw_rows bigint, fact_rows bigint, report_total bigint, "
    "partitions bigint"
)


class Lake:
    """Provides access to the raw and curated zones, warehouse, report table and daily run log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.raw_folder = f"{folder}/raw"
        self.raw = {feed: RawZone(spark, self.raw_folder, feed) for feed in FEEDS}
        self.curated = {
            feed: CuratedZone(spark, f"{folder}/curated", feed) for feed in FEEDS
        }
        self.warehouse = Warehouse(spark, f"{folder}/warehouse")
        self.report = VersionedTable(spark, f"{folder}/report", REPORT_SCHEMA, "date")
        self.runs = VersionedTable(spark, f"{folder}/run_log", RUN_LOG_SCHEMA)
        self.withdrawn = LakePath(spark, f"{folder}/withdrawn")
        self.replaced = LakePath(spark, f"{folder}/replaced")

    def read_raw(self) -> dict[Feed, DataFrame]:
        """Read all raw batches of both feeds, with no partially written deliveries."""
        return for_each_feed(self.spark, lambda feed: self.raw[feed].read_settled())

    def import_raw(self, raw_dfs: FeedFrames) -> None:
        """Import rows that were loaded elsewhere, such as an export of an older raw zone."""
        for_each_feed(
            self.spark, lambda feed: self.raw[feed].import_rows(raw_dfs[feed])
        )

    def new_shelf(self) -> LakePath:
        """Return a unique backup path for the files replaced by a zone rewrite."""
        return self.replaced / uuid.uuid4().hex

    def drop_withdrawn_facts(self) -> set[dt.date | None]:
        """Delete the fact rows of files withdrawn from the raw zone and return the affected dates."""

        def drop_feed_facts(feed: Feed) -> list[dt.date | None]:
            zone = self.raw[feed]
            last_applied = self.warehouse.facts[feed].refresh().last(RAW_ZONE)
            load_id = Load("withdrawals", zone.last_change)
            return (
                self.warehouse.remove(zone.withdrawals(last_applied), load_id)
                if last_applied >= 0
                else []
            )

        return set().union(*for_each_feed(self.spark, drop_feed_facts).values())
