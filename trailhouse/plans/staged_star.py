"""One-off star schema build in checkpointed stages, for loads too long to restart from scratch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import FEEDS, SEARCHES, VISITORS, Feed, FeedFrames, for_each_feed
from trailhouse.operators import dimensions
from trailhouse.operators.cleaning import clean, clean_both_feeds
from trailhouse.operators.star import StarSchema
from trailhouse.quality.checks import require_row_count
from trailhouse.sources.parquet import write_dimension, store_table
from trailhouse.sources.paths import LakePath


class StagedStarBuild:
    """Builds the star schema in two resumable stages: visitor keys, then date keys.

    Each stage attempt writes to its own folder, and the marker ``finished/<stage>`` records the
    successful attempt. A restart therefore skips completed stages, preserves their keys and never
    reads partial output. Each build folder must be used for only one build of one raw dataset.
    """

    def __init__(self, spark: SparkSession, folder: str, raw_dfs: FeedFrames) -> None:
        self.spark = spark
        self.folder = LakePath(spark, folder)
        self.raw = raw_dfs

    def run(self) -> StarSchema:
        """Run any incomplete stages and return the stored star schema."""
        visitor_stage_path = self.visitor_stage()
        date_stage_path = self.date_stage()
        return StarSchema(
            visitors=self.spark.read.parquet(f"{visitor_stage_path}/dim_visitor"),
            dates=self.spark.read.parquet(f"{date_stage_path}/dim_date"),
            facts=self._read_facts(date_stage_path),
        )

    def visitor_stage(self) -> str:
        """Build the visitor dimension and facts with ``visitorkey`` if needed; return their path."""
        return self._stage("visitor_keys", self._add_visitor_keys)

    def date_stage(self) -> str:
        """Build the date dimension and final fact tables if needed; return their path."""
        return self._stage("date_keys", self._add_date_keys)

    def _stage(self, name: str, build: Callable[[str], None]) -> str:
        success_marker = self.folder / "finished" / name
        if not success_marker.exists():
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            build(str(self.folder / attempt_id))
            success_marker.write_record(attempt_id)
        return str(self.folder / success_marker.read_record())

    def _add_visitor_keys(self, output_path: str) -> None:
        members_df = dimensions.build_visitor_dimension(*clean_both_feeds(self.raw))
        dim_visitor_df = write_dimension(
            members_df, "visitorkey", f"{output_path}/dim_visitor"
        )
        self._store_facts(
            output_path,
            lambda feed: dimensions.add_visitor_key(
                clean(feed, self.raw[feed]), dim_visitor_df, feed.time_column
            ),
        )

    def _add_date_keys(self, output_path: str) -> None:
        facts = self._read_facts(self.visitor_stage())
        members_df = dimensions.build_date_dimension(facts[VISITORS], facts[SEARCHES])
        dim_date_df = write_dimension(members_df, "datekey", f"{output_path}/dim_date")
        self._store_facts(
            output_path, lambda feed: dimensions.add_date_key(facts[feed], dim_date_df)
        )

    def _store_facts(
        self, output_path: str, build_fact: Callable[[Feed], DataFrame]
    ) -> None:
        def write_fact(feed: Feed) -> None:
            fact_df = store_table(build_fact(feed), f"{output_path}/fact_{feed.name}")
            require_row_count(
                f"the {feed.name} fact", fact_df.count(), self.raw[feed].count()
            )

        for_each_feed(self.spark, write_fact)

    def _read_facts(self, stage_path: str) -> dict[Feed, DataFrame]:
        return {
            feed: self.spark.read.parquet(f"{stage_path}/fact_{feed.name}")
            for feed in FEEDS
        }
