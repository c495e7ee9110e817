"""The persisted star schema: two conformed dimensions and one fact table per feed."""

from __future__ import annotations

import datetime as dt
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import FEEDS, SEARCHES, VISITORS, Feed, FeedFrames, for_each_feed
from trailhouse.operators import dimensions
from trailhouse.operators.cleaning import clean
from trailhouse.operators.star import StarSchema
from trailhouse.quality.checks import require_complete_fact, require_row_count
from trailhouse.session import cut_lineage, run_concurrently
from trailhouse.sources.dimension import Dimension
from trailhouse.sources.parquet import DIMENSION_RANGES
from trailhouse.sources.versioned import Change, Load, VersionedTable
from trailhouse.sources.zones import RawFileSet

VISITOR_DIMENSION_SCHEMA = "visitor_id string, visitorkey bigint, inferred boolean"
DATE_DIMENSION_SCHEMA = "date date, datekey bigint"
FACT_COLUMNS = "visitorkey bigint, datekey bigint, other_fields string"
# The fact tables are the largest, and their id and text columns compress poorly with Snappy.
FACT_COMPRESSION = "zstd"

_ROW_COUNT_COLUMNS = {VISITORS: "visit_rows", SEARCHES: "search_rows"}


class KeyedFeed(NamedTuple):
    """A feed's cleaned ``rows`` with surrogate keys, and its row count before the key lookups."""

    rows: DataFrame
    raw_count: int


class StagedFacts(NamedTuple):
    """Fact rows that are written and validated, but not yet committed."""

    change: Change
    row_count: int


class Warehouse:
    """An incrementally loaded star schema. Surrogate keys never change once assigned.

    Each dimension is stored in ``ranges`` key ranges. Dimensions are committed before the facts
    that reference them, which preserves referential integrity. A load with an id is safe to retry
    after a failure: it reuses existing dimension members, and each fact table applies it only once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ranges: int = DIMENSION_RANGES
    ) -> None:
        self.spark = spark
        self.visitors = Dimension(
            spark,
            f"{folder}/dim_visitor",
            VISITOR_DIMENSION_SCHEMA,
            dimensions.key_visitors,
            ranges,
        )
        self.dates = Dimension(
            spark,
            f"{folder}/dim_date",
            DATE_DIMENSION_SCHEMA,
            dimensions.key_dates,
            ranges,
        )
        self.facts = {
            feed: VersionedTable(
                spark,
                f"{folder}/fact_{feed.name}",
                f"{feed.clean_schema}, {FACT_COLUMNS}",
                "date",
                compression=FACT_COMPRESSION,
            )
            for feed in FEEDS
        }

    def read(self) -> StarSchema:
        """Read the current version of all four tables."""
        facts = {feed: table.read() for feed, table in self.facts.items()}
        return StarSchema(self.visitors.read(), self.dates.read(), facts)

    def load(self, raw_feeds: FeedFrames, load_id: Load | None = None) -> None:
        """Clean both raw feeds, extend the dimensions and append to the fact tables."""
        for staged in self.prepare(raw_feeds, load_id).values():
            staged.change.commit(load_id)

    def prepare(
        self, raw_feeds: FeedFrames, load_id: Load | None = None
    ) -> dict[Feed, StagedFacts]:
        """Run every step of :meth:`load` except committing the new fact rows.

        Fails if a lookup finds no key or fans out, as it would on a duplicate dimension row.
        """
        keyed_feeds = self.add_keys(raw_feeds, by_date=True)
        staged_by_feed = for_each_feed(
            self.spark, lambda feed: self._write_fact(feed, keyed_feeds[feed], load_id)
        )
        return {feed: staged for feed, staged in staged_by_feed.items() if staged}

    def add_keys(
        self, raw_feeds: FeedFrames, by_date: bool = False
    ) -> dict[Feed, KeyedFeed]:
        """Extend the dimensions from both raw feeds and look up each row's surrogate keys.

        A single pass counts rows per visitor and date. This yields the members of both dimensions,
        the skewed visitor ids and the totals, so the feeds are rescanned only for the lookup. With
        ``by_date``, the lookup also partitions the rows to match the stored fact tables.
        """
        cleaned_feeds = {feed: clean(feed, raw_feeds[feed]) for feed in FEEDS}
        visitor_day_counts = cut_lineage(
            dimensions.count_rows_by_key(*cleaned_feeds.values(), "visitor_id", "date")
        )

        def load_visitors() -> DataFrame:
            return self.merge_visitors(
                *(_select_feed_counts(feed, visitor_day_counts) for feed in FEEDS)
            )

        def load_dates_and_sizes() -> (
            tuple[DataFrame, dict[Feed, dimensions.FeedSizes]]
        ):
            sizes = _compute_feed_sizes(visitor_day_counts)
            return self.extend_dates(*(sizes[feed].dates for feed in FEEDS)), sizes

        visitor_keys, (date_keys, sizes) = run_concurrently(
            self.spark, [load_visitors, load_dates_and_sizes]
        )

        def build_keyed_feed(feed: Feed) -> KeyedFeed:
            fact_df = dimensions.build_fact_table(
                feed, cleaned_feeds[feed], visitor_keys, date_keys, sizes[feed], by_date
            )
            return KeyedFeed(fact_df, sizes[feed].total)

        return {feed: build_keyed_feed(feed) for feed in FEEDS}

    def merge_visitors(
        self, visits: DataFrame, searches: DataFrame, verify: bool = False
    ) -> DataFrame:
        """Upsert ids into the visitor dimension and return the surrogate keys for the input ids.

        An id seen only in searches is a placeholder, marked ``inferred`` until a visit arrives.
        ``verify`` checks the whole merged dimension for duplicate ids and keys before committing.
        """
        return self.visitors.extend(
            dimensions.get_observed_visitors(visits, searches), verify
        )

    def extend_dates(self, visits: DataFrame, searches: DataFrame) -> DataFrame:
        """Add new dates to the date dimension and return the surrogate keys for the input dates."""
        return self.dates.extend(dimensions.get_observed_dates(visits, searches))

    def remove(self, files: RawFileSet, load_id: Load) -> list[dt.date | None]:
        """Delete the fact rows loaded from withdrawn files and return the affected dates."""
        fact_table = self.facts[files.zone.feed]
        dates = files.dates()
        if dates:
            file_names = files.listed.select("source_file")
            fact_table.replace(
                fact_table.read(dates).join(file_names, "source_file", "left_anti"),
                dates,
                load_id,
            )
        return dates

    def require_complete(self, raw_feeds: FeedFrames) -> None:
        """Run full row counts and fail unless each fact table's count equals its raw feed's."""
        for_each_feed(
            self.spark,
            lambda feed: require_row_count(
                f"the {feed.name} fact",
                self.facts[feed].read().count(),
                raw_feeds[feed].count(),
            ),
        )

    def rebalance(self, ranges: int | None = None) -> None:
        """Rewrite both dimensions into balanced key ranges, optionally changing the range count."""
        all_dimensions = (self.visitors, self.dates)
        run_concurrently(
            self.spark,
            [partial(dimension.rebalance, ranges) for dimension in all_dimensions],
        )

    def compact(self) -> None:
        """Compact the small files produced by frequent loads."""
        for table in (self.visitors.table, self.dates.table, *self.facts.values()):
            table.compact()

    def _write_fact(
        self, feed: Feed, keyed_feed: KeyedFeed, load_id: Load | None
    ) -> StagedFacts | None:
        fact_table = self.facts[feed]
        if fact_table.has(load_id):
            return None
        fact_df = fact_table.read([]).unionByName(
            keyed_feed.rows, allowMissingColumns=True
        )
        change = fact_table.prepare(fact_df, replacing=(), gather=False)
        require_complete_fact(
            f"the {feed.name} fact", change.added(), keyed_feed.raw_count
        )
        return StagedFacts(change, keyed_feed.raw_count)


def _select_feed_counts(feed: Feed, counts: DataFrame) -> DataFrame:
    """Return the groups in which a feed has rows, with its row count as ``count``."""
    return counts.withColumn("count", F.col(_ROW_COUNT_COLUMNS[feed])).filter(
        F.col("count") > 0
    )


def _compute_feed_sizes(
    visitor_day_counts: DataFrame,
) -> dict[Feed, dimensions.FeedSizes]:
    """Compute both feeds' size statistics in one pass over the row counts per visitor and date."""
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in _ROW_COUNT_COLUMNS.values()
    ]
    max_exprs = [
        F.max(name).alias(feed.name) for feed, name in _ROW_COUNT_COLUMNS.items()
    ]
    daily_stats = cut_lineage(
        visitor_day_counts.groupBy("date").agg(*sum_exprs, *max_exprs)
    )
    overall_stats = daily_stats.agg(
        *sum_exprs, *(F.max(feed.name).alias(feed.name) for feed in FEEDS)
    ).first()
    return {
        feed: dimensions.FeedSizes(
            _select_feed_counts(feed, visitor_day_counts),
            _select_feed_counts(feed, daily_stats),
            overall_stats[name],
            overall_stats[feed.name] or 0,
        )
        for feed, name in _ROW_COUNT_COLUMNS.items()
    }
