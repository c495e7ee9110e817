"""Incrementally update the daily search report as source files arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import (
    SEARCHES,
    VISITORS,
    Feed,
    FeedFrames,
    union_feeds,
    split_by_feed,
)
from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    count_latest_visits,
    count_searches_per_day,
)
from trailhouse.operators.cleaning import clean
from trailhouse.operators.joins import prefilter_by_keys
from trailhouse.operators.reports import (
    REPORT_KEY,
    REPORT_SCHEMA,
    count_by_location,
    build_undated_report,
)
from trailhouse.session import cut_lineage, run_concurrently
from trailhouse.sources.parquet import collect_partition_values
from trailhouse.sources.versioned import Load, VersionedTable
from trailhouse.sources.zones import RawFileSet
from trailhouse.streaming.job import DatePartitionedJob

# Each row aggregates either searches or tied latest visits for one visitor, day and micro-batch.
SUMMARY_SCHEMA = (
    "visitor_id string, date date, searches bigint, "
    "visit_start timestamp, country string, region string, copies bigint"
)


class LiveReport(DatePartitionedJob):
    """Maintains a report that matches a full recomputation after every micro-batch.

    A late visit reattributes all of that visitor's searches for the day, so counts aren't additive.
    Each micro-batch appends its summaries per visitor and day. For the affected visitor-days only,
    the previous contribution is subtracted from the report and the updated one is added.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.summaries = VersionedTable(
            spark, f"{folder}/summaries", SUMMARY_SCHEMA, "date"
        )
        self.table = VersionedTable(spark, f"{folder}/report", REPORT_SCHEMA, "date")

    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        events_df = union_feeds(
            {feed: clean(feed, df) for feed, df in raw_feeds.items()}
        )
        return events_df.select(
            "feed", *VISITOR_DAY_KEYS, "visit_start", *PLACE_COLUMNS
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        if self.summaries.has(load_id):
            return
        dates = collect_partition_values(batch_df, "date")
        feeds = split_by_feed(batch_df)
        visits_df = count_latest_visits(feeds[VISITORS])
        searches_df = count_searches_per_day(feeds[SEARCHES])
        incoming_df = cut_lineage(
            searches_df.unionByName(visits_df, allowMissingColumns=True)
        )

        def update_report() -> None:
            existing_df = prefilter_by_keys(
                self.summaries.read(dates), incoming_df, VISITOR_DAY_KEYS
            )
            self.table.replace(
                _apply_report_delta(self.table.read(dates), existing_df, incoming_df),
                dates,
                load_id,
            )

        pending_summaries, _ = run_concurrently(
            self.spark,
            [lambda: self.summaries.prepare(incoming_df, replacing=()), update_report],
        )
        # Commit the summaries last so a retried report update doesn't read them as existing rows.
        pending_summaries.commit(load_id)
        self.summaries.compact()

    def tables(self) -> list[VersionedTable]:
        return [self.summaries, self.table]

    def withdraw(
        self,
        withdrawn: Mapping[Feed, RawFileSet],
        retained: Mapping[Feed, RawFileSet],
        load_id: Load,
    ) -> None:
        super().withdraw(withdrawn, retained, load_id)
        if None in withdrawn[SEARCHES].dates():
            undated_load_id = Load(f"undated {load_id.source}", load_id.number)
            self.table.replace(
                build_undated_report(retained[SEARCHES].listed), [None], undated_load_id
            )


def _apply_report_delta(
    report_df: DataFrame, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Subtract the counts from ``existing_df`` and add those recomputed with ``incoming_df``."""
    signed_df = existing_df.withColumn("sign", F.explode(F.lit([-1, 1]))).unionByName(
        incoming_df.withColumn("sign", F.lit(1))
    )
    keys = ("sign", *VISITOR_DAY_KEYS)
    searches_df = signed_df.dropna(subset="searches").select(*keys, "searches")
    # Duplicates are pre-aggregated, so the sum, ranking and join can share a single shuffle.
    visits_df = signed_df.dropna(subset="copies").repartition(*keys)
    latest_visits_df = count_latest_visits(visits_df, keys, weight=F.col("copies"))
    return (
        count_by_location(
            searches_df, latest_visits_df, keys, group_by=("sign", *REPORT_KEY)
        )
        .unionByName(report_df.withColumn("sign", F.lit(1)))
        .groupBy(*REPORT_KEY)
        .agg(F.sum(F.col("sign") * F.col("count")).alias("count"))
        .filter(F.col("count") > 0)
    )
