"""Streaming jobs for the search feed: windowed counts, deduplication and unmatched searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, FeedFrames, union_feeds
from trailhouse.functions.identifiers import MISSING_ID
from trailhouse.operators.attribution import VISITOR_DAY_KEYS, filter_valid_dates
from trailhouse.operators.cleaning import clean, clean_searches
from trailhouse.operators.joins import prefilter_by_keys, null_safe_join
from trailhouse.sources.parquet import collect_partition_values
from trailhouse.sources.versioned import AggregatingTable, Load, VersionedTable
from trailhouse.streaming.job import DatePartitionedJob


class SearchWindows(DatePartitionedJob):
    """Counts searches per event-time window, updating the counts when late rows arrive.

    Each micro-batch adds its counts to the affected date partitions. A partition has one row per
    window regardless of traffic volume. ``length`` must divide a day evenly.
    """

    COUNTS = ("searches", "anonymous_searches")
    SCHEMA = (
        "window_start timestamp, searches bigint, anonymous_searches bigint, date date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, length: str = "10 minutes"
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.table = VersionedTable(
            spark, f"{folder}/search_windows", self.SCHEMA, "date"
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        return filter_valid_dates(clean_searches(raw_feeds[SEARCHES])).select(
            F.window("date_time", self.length)["start"].alias("window_start"),
            F.lit(1).alias("searches"),
            (F.col("visitor_id") == MISSING_ID).cast("int").alias("anonymous_searches"),
            "date",
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        dates = collect_partition_values(batch_df, "date")
        by_window = (
            self.table.read(dates).unionByName(batch_df).groupBy("window_start", "date")
        )
        totals_df = by_window.agg(*(F.sum(name).alias(name) for name in self.COUNTS))
        self.table.replace(totals_df, dates, load_id)


class DistinctSearches(DatePartitionedJob):
    """Deduplicates searches, regardless of how often or how late they are redelivered.

    Duplicates share a timestamp, so each incoming search is checked only against its own date.
    """

    IDENTITY = ("visitor_id", "date_time", "search_text")
    SCHEMA = "visitor_id string, date_time timestamp, search_text string, date date"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{folder}/distinct_searches", self.SCHEMA, "date"
        )

    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        return filter_valid_dates(clean_searches(raw_feeds[SEARCHES])).select(
            *self.IDENTITY, "date"
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        existing_df = self.table.read(
            collect_partition_values(batch_df, "date")
        ).select(*self.IDENTITY)
        candidates_df = prefilter_by_keys(existing_df, batch_df, self.IDENTITY)
        new_df = null_safe_join(
            batch_df.distinct(), candidates_df, self.IDENTITY, "left_anti"
        )
        self.table.append(new_df, load_id)
        self.table.compact()


class UnmatchedSearches(DatePartitionedJob):
    """Tracks visitor-days with searches but no visit yet. A visit matches its day permanently.

    Each micro-batch appends one row per visitor-day. A matched visitor-day has null ``searches``,
    which acts as a tombstone: merging it with other rows for that key clears their searches too.
    """

    SCHEMA = (
        "visitor_id string, date date, searches bigint, "
        "first_search timestamp, last_search timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = AggregatingTable(
            spark, f"{folder}/waiting", self.SCHEMA, _merge_visitor_day_states, "date"
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("searches").isNotNull())

    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        events_df = union_feeds(
            {
                feed: filter_valid_dates(clean(feed, df))
                for feed, df in raw_feeds.items()
            }
        )
        return events_df.select(
            *VISITOR_DAY_KEYS,
            F.when(F.col("feed") == SEARCHES.name, 1).alias("searches"),
            F.col("date_time").alias("first_search"),
            F.col("date_time").alias("last_search"),
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        self.table.append(batch_df, load_id)


def _merge_visitor_day_states(states_df: DataFrame) -> DataFrame:
    is_unmatched = F.bool_and(F.col("searches").isNotNull())
    return states_df.groupBy(*VISITOR_DAY_KEYS).agg(
        F.when(is_unmatched, F.sum("searches")).alias("searches"),
        F.when(is_unmatched, F.min("first_search")).alias("first_search"),
        F.when(is_unmatched, F.max("last_search")).alias("last_search"),
    )
