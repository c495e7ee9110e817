"""File discovery by modification time, for landing folders whose files must not be moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import Feed, for_each_feed, split_by_feed
from trailhouse.functions.json_lines import is_blank
from trailhouse.operators.joins import filter_matching
from trailhouse.session import cut_lineage
from trailhouse.sources.landing import LandingFolder, is_delivery
from trailhouse.sources.parquet import collect_partition_values
from trailhouse.sources.versioned import VersionedTable
from trailhouse.sources.zones import RawZone


class Poller:
    """Tracks a per-feed watermark: the latest modification time of the files processed so far.

    The first poll picks up files modified after ``start``, or all files if it is not set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start: dt.datetime | None = None
    ) -> None:
        self.spark = spark
        self.marks = VersionedTable(spark, folder, "feed string, mark timestamp")
        self.start = start

    def changed_files(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed source files modified after their feed's watermark."""
        files_df = listing_df.filter(is_delivery()).withColumnRenamed("folder", "feed")
        watermark = F.coalesce("mark", F.lit(self.start))
        return (
            files_df.join(F.broadcast(self.marks.read()), "feed", "left")
            .filter(watermark.isNull() | (F.col("modified_at") > watermark))
            .select("feed", "file_name", "modified_at")
        )

    def poll(self, listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Read changed files, advance the watermarks and return each file's row count and ``next_mark``.

        ``lines_df`` has the columns ``folder``, ``file_name`` and ``line_text``. Watermarks advance
        only after the files are read, so retrying a failed poll picks up the same files.
        """
        changed_files_df = self.changed_files(listing_df)
        row_counts_df = (
            filter_matching(lines_df, changed_files_df, "file_name")
            .groupBy(F.col("folder").alias("feed"), "file_name")
            .agg(F.count_if(~is_blank(F.col("line_text"))).alias("row_count"))
        )
        processed_files_df = changed_files_df.join(
            row_counts_df, ["feed", "file_name"], "left"
        ).fillna(0)
        return self._advance(cut_lineage(processed_files_df))

    def load(
        self, listing_df: DataFrame, landing_path: str, raw_path: str
    ) -> DataFrame:
        """Load the changed files into the raw zone, and return them with their ``next_mark``.

        Watermarks advance only after the rows are written. If a poll fails in between, the retry
        picks up the same files and skips those already in the zone.
        """
        changed_files_df = cut_lineage(self.changed_files(listing_df))

        def load_feed(feed: Feed) -> None:
            zone = RawZone(self.spark, raw_path, feed)
            if new_files := zone.unloaded(
                collect_partition_values(
                    split_by_feed(changed_files_df)[feed], "file_name"
                )
            ):
                zone.append(
                    zone.parse(
                        LandingFolder(self.spark, landing_path, feed).lines(new_files)
                    )
                )

        for_each_feed(self.spark, load_feed)
        return self._advance(changed_files_df)

    def _advance(self, processed_files_df: DataFrame) -> DataFrame:
        if not processed_files_df.isEmpty():
            timestamps_df = self.marks.read().union(
                processed_files_df.select("feed", "modified_at")
            )
            self.marks.replace(
                timestamps_df.groupBy("feed").agg(F.max("mark").alias("mark"))
            )
        watermarks_df = self.marks.read().withColumnRenamed("mark", "next_mark")
        return processed_files_df.join(F.broadcast(watermarks_df), "feed")
