"""Monitor the landing folders and ingest each file exactly once as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailhouse.feeds import FEEDS, Feed
from trailhouse.operators.joins import filter_matching
from trailhouse.plans.ingest import ingest_feed
from trailhouse.sources.landing import LandingFolder, create_file_names_df
from trailhouse.sources.parquet import collect_partition_values
from trailhouse.sources.paths import escape_glob
from trailhouse.sources.zones import RawZone
from trailhouse.streaming.job import (
    DEFAULT_INTERVAL,
    with_cached_batch,
    create_checkpointed_writer,
    create_heartbeat_stream,
)


def start_landing_ingestion(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    checkpoint_path: str,
    every: str | None = DEFAULT_INTERVAL,
    archive: str | None = None,
) -> list[StreamingQuery]:
    """Start or resume one stream per feed from its landing folder into the raw zone.

    Ingests the same files as the batch job and moves them to ``archive``, if given. The raw zone
    skips file names it already contains, so replayed micro-batches and redelivered files add no
    duplicate rows.

    Spark's file source ignores certain file names and any path it has already seen, such as the
    corrected version of a withdrawn file. Every trigger, even one without new paths, therefore
    also loads any other pending files that are missing from the zone.
    """

    def start_feed_query(feed: Feed) -> StreamingQuery:
        landing = LandingFolder(spark, landing_path, feed)
        zone = RawZone(spark, raw_path, feed)

        def ingest_batch(batch_df: DataFrame, _: int) -> None:
            ingest_feed(
                landing,
                zone,
                archive,
                lambda file_names: _read_file_lines(batch_df, landing, file_names),
            )

        lines_df = landing.stream().unionByName(
            create_heartbeat_stream(spark), allowMissingColumns=True
        )
        writer = create_checkpointed_writer(
            lines_df, f"{checkpoint_path}/{feed.name}", every
        )
        return writer.foreachBatch(with_cached_batch(ingest_batch)).start()

    return [start_feed_query(feed) for feed in FEEDS]


def _read_file_lines(
    batch_df: DataFrame, landing: LandingFolder, file_names: list[str]
) -> DataFrame:
    """Read the given files' lines from the micro-batch, falling back to the landing folder."""
    if any(escape_glob(name) != name for name in landing.folder.names()):
        # If a file name contains glob characters, Spark's file source reads other files twice.
        return landing.lines(file_names)
    streamed_names = set(file_names) & set(
        collect_partition_values(batch_df, "source_file")
    )
    streamed_df = filter_matching(
        batch_df,
        create_file_names_df(batch_df.sparkSession, streamed_names),
        "source_file",
    )
    return landing.lines(sorted(set(file_names) - streamed_names)).unionByName(
        streamed_df
    )
