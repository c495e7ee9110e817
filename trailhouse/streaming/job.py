"""Shared sources, triggers and exactly-once micro-batch processing for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailhouse.feeds import FEEDS, Feed, FeedFrames
from trailhouse.functions.times import is_in_dates
from trailhouse.sources.landing import FILE_STREAM_OPTIONS
from trailhouse.sources.paths import LakePath
from trailhouse.sources.versioned import Load, VersionedTable
from trailhouse.sources.zones import RawFileSet

DEFAULT_INTERVAL = "10 minutes"

T = TypeVar("T")


def read_inbox_streams(spark: SparkSession, folder: str) -> dict[Feed, DataFrame]:
    """Read each feed as a stream of the Parquet files arriving under ``<folder>/<feed>/``.

    Every new file is treated as new data, which is wrong for the raw zone because its files may be
    rewritten. Use :func:`trailhouse.streaming.follow.start_raw_zone_stream` for that.
    """
    return {
        feed: spark.readStream.schema(feed.raw_schema)
        .options(recursiveFileLookup=True, **FILE_STREAM_OPTIONS)
        .parquet(str(LakePath(spark, f"{folder}/{feed.name}").create_folder()))
        for feed in FEEDS
    }


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one zero-column row per trigger, forcing every trigger to run."""
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return rate_reader.load().select()


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer with trigger interval ``every``, or ``availableNow`` if None."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def with_cached_batch(
    handler: Callable[[DataFrame, T], None],
) -> Callable[[DataFrame, T], None]:
    """Wrap ``handler`` to cache its micro-batch, so reusing it doesn't re-read the source."""

    def cached_handler(batch_df: DataFrame, batch_id: T) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return cached_handler


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under ``folder``.

    On restart, Spark replays the interrupted micro-batch. Its load ID is unchanged, so tables
    that already committed it skip it and the others apply it.
    """

    caches_batches = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = LakePath(spark, folder)
        self.checkpoint = self.folder / "checkpoint"

    @abstractmethod
    def select(self, raw_feeds: FeedFrames) -> DataFrame:
        """Build this job's input stream from the two raw feeds."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Update the tables with one micro-batch of the input stream."""

    @abstractmethod
    def withdraw(
        self,
        withdrawn: Mapping[Feed, RawFileSet],
        retained: Mapping[Feed, RawFileSet],
        load_id: Load,
    ) -> None:
        """Roll back the ``withdrawn`` raw files. ``retained`` holds the other processed files."""

    def start(
        self, raw_feeds: FeedFrames, every: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the job. With ``every=None``, stop once caught up."""
        writer = create_checkpointed_writer(
            self.select(raw_feeds), str(self.checkpoint), every
        )
        return writer.outputMode("update").foreachBatch(self._on_batch).start()

    def take(self, batch_df: DataFrame, load_id: Load) -> None:
        """:meth:`apply` a micro-batch, caching it for the call if ``caches_batches`` is set."""
        (with_cached_batch(self.apply) if self.caches_batches else self.apply)(
            batch_df, load_id
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so the load ID includes the checkpoint's ID.
        stream_id = json.loads((self.checkpoint / "metadata").read_text())["id"]
        self.take(batch_df, Load(stream_id, batch_id))


class DatePartitionedJob(StreamJob):
    """A job whose ``table`` is partitioned by event date, with each date computed independently."""

    table: VersionedTable

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.table.read()

    def tables(self) -> list[VersionedTable]:
        """Return all tables that :meth:`apply` writes to."""
        return [self.table]

    def withdraw(
        self,
        withdrawn: Mapping[Feed, RawFileSet],
        retained: Mapping[Feed, RawFileSet],
        load_id: Load,
    ) -> None:
        """Clear the affected date partitions and rebuild them from the retained files."""
        affected_dates = {
            date for files in withdrawn.values() for date in files.dates()
        } - {None}
        for table in self.tables():
            table.replace(
                table.read([]),
                affected_dates,
                Load(f"before {load_id.source}", load_id.number),
            )
        retained_df = self.select(
            {feed: files.on(affected_dates).rows() for feed, files in retained.items()}
        )
        self.take(
            retained_df.filter(is_in_dates(retained_df["date"], affected_dates)),
            load_id,
        )
