"""Consume both feeds from a single broker-style stream of JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailhouse.feeds import FEEDS, Feed, union_feeds
from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.operators.cleaning import clean
from trailhouse.sources.landing import is_delivery, parse_lines
from trailhouse.sources.parquet import COMPRESSION
from trailhouse.streaming.job import DEFAULT_INTERVAL, create_checkpointed_writer


class MessageRouter:
    """Parses and cleans each message and appends it to its feed's table under ``folder``.

    A message has a ``line_id``, its feed name in ``folder``, its source ``file_name`` and its
    payload in ``line_text``. The queries are stateless and need no shuffle; the commit log of
    Spark's file sink guarantees exactly-once writes across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, messages_df: DataFrame, every: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start or resume one query per feed."""
        return [
            create_checkpointed_writer(
                _parse_feed_messages(messages_df, feed),
                f"{self.folder}/checkpoint/{feed.name}",
                every,
            )
            .format("parquet")
            .option("compression", COMPRESSION)
            .start(f"{self.folder}/{feed.name}")
            for feed in FEEDS
        ]

    def read(self, feed: Feed) -> DataFrame:
        """Read one feed's messages, with all cleaned fields and the raw text of corrupt records."""
        schema = f"line_id bigint, {feed.clean_schema}, corrupt_record string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{feed.name}")

    def events(self) -> DataFrame:
        """Union both feeds' messages into a common schema of visitor, event time and location."""
        events_df = union_feeds(
            {
                feed: self.read(feed).withColumnRenamed(feed.time_column, "event_time")
                for feed in FEEDS
            }
        )
        is_malformed = F.col("corrupt_record").isNotNull().alias("malformed")
        return events_df.select(
            "line_id", "feed", is_malformed, "visitor_id", "event_time", *PLACE_COLUMNS
        )


def _parse_feed_messages(messages_df: DataFrame, feed: Feed) -> DataFrame:
    feed_df = messages_df.filter(is_delivery() & (F.col("folder") == feed.name))
    lines_df = feed_df.select(
        "line_id", F.col("file_name").alias("source_file"), "line_text"
    )
    return clean(feed, parse_lines(lines_df, feed))
