"""Exactly-once ingestion from the landing folders into the raw zone."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import Feed, for_each_feed
from trailhouse.sources.landing import LandingFolder
from trailhouse.sources.paths import LakePath
from trailhouse.sources.zones import RawZone

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The files a run loaded, those it skipped as already loaded, and the zone's change number."""

    loaded: list[str]
    skipped: list[str]
    change: int | None


def ingest(
    spark: SparkSession, landing_path: str, raw_path: str, archive_path: str
) -> dict[Feed, IngestResult]:
    """Load and archive the pending files of both feeds."""
    if not LakePath(spark, landing_path).exists():
        raise FileNotFoundError(f"there is no landing folder at {landing_path}")
    return for_each_feed(
        spark,
        lambda feed: ingest_feed(
            LandingFolder(spark, landing_path, feed),
            RawZone(spark, raw_path, feed),
            archive_path,
        ),
    )


def ingest_feed(
    landing: LandingFolder,
    zone: RawZone,
    archive_path: str | None,
    read_lines: Callable[[list[str]], DataFrame] | None = None,
) -> IngestResult:
    """Load a feed's pending files in one parallel job, then move them to ``archive_path`` if set.

    The zone's manifest is the source of truth for loaded files. A file it already lists, because
    it was redelivered or a run stopped before archiving it, is archived without being reloaded.
    Files that arrive mid-run are left for the next run. ``read_lines`` optionally replaces the
    landing folder's reader; it takes file names and returns their lines.
    """
    pending_files = landing.waiting()
    new_files = zone.unloaded(pending_files)
    if new_files:
        # Skip the shuffle: each file belongs to one batch, so its rows are already co-located.
        zone.append(zone.parse((read_lines or landing.lines)(new_files)), gather=False)
    if archive_path:
        landing.archive(pending_files, archive_path)
    log.info(
        "%s: loaded %d of %d waiting files",
        zone.feed.name,
        len(new_files),
        len(pending_files),
    )
    return IngestResult(
        new_files,
        sorted(set(pending_files) - set(new_files)),
        zone.last_change if new_files else None,
    )
