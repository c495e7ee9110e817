"""Drive a streaming job from the raw zone's commits instead of its Parquet files."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql.streaming import StreamingQuery

from trailhouse.feeds import FEEDS, Feed, for_each_feed
from trailhouse.sources.ledger import CommitLog
from trailhouse.sources.versioned import Load
from trailhouse.sources.zones import RawZone
from trailhouse.streaming.job import (
    DEFAULT_INTERVAL,
    StreamJob,
    create_checkpointed_writer,
    create_heartbeat_stream,
)

# Maps each feed name to a commit number in its zone.
FeedOffsets = dict[str, int]


def start_raw_zone_stream(
    job: StreamJob, raw_path: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start or resume ``job`` on the raw zone. With ``every=None``, stop once caught up.

    Each trigger applies the deliveries and withdrawals recorded in the zone's manifests since the
    previous trigger. Compaction records neither, so rewritten files are never treated as new.
    """
    zones = {feed: RawZone(job.spark, raw_path, feed) for feed in FEEDS}
    offset_log = CommitLog(job.folder / "steps")
    writer = create_checkpointed_writer(
        create_heartbeat_stream(job.spark), str(job.folder / "clock"), every
    )
    return writer.foreachBatch(lambda _, __: _catch_up(job, zones, offset_log)).start()


def _catch_up(
    job: StreamJob, zones: Mapping[Feed, RawZone], offset_log: CommitLog
) -> None:
    """Process new commits, logging each offset range first so a restart replays the same range."""
    if not all(zone.is_settled() for zone in zones.values()):
        return
    latest_offsets = {feed.name: zone.last_change for feed, zone in zones.items()}
    record = offset_log.read_last()
    start_offsets, end_offsets = (
        json.loads(record) if record else [dict.fromkeys(latest_offsets, -1)] * 2
    )
    while start_offsets != latest_offsets:
        if start_offsets == end_offsets:
            end_offsets = latest_offsets
            offset_log.add(json.dumps([start_offsets, end_offsets]))
        _process_offset_range(job, zones, start_offsets, end_offsets, offset_log.number)
        start_offsets = end_offsets
        offset_log.add(json.dumps([start_offsets, end_offsets]))


def _process_offset_range(
    job: StreamJob,
    zones: Mapping[Feed, RawZone],
    start_offsets: FeedOffsets,
    end_offsets: FeedOffsets,
    batch_id: int,
) -> None:
    offset_ranges = {
        feed: (start_offsets[feed.name], end_offsets[feed.name]) for feed in FEEDS
    }
    withdrawn = {
        feed: zone.withdrawals(*offset_ranges[feed]) for feed, zone in zones.items()
    }
    if not all(files.listed.isEmpty() for files in withdrawn.values()):
        retained = {
            feed: zone.deliveries(up_to=start_offsets[feed.name])
            for feed, zone in zones.items()
        }
        job.withdraw(withdrawn, retained, Load("withdrawals", batch_id))
    added = {
        feed: zone.deliveries(*offset_ranges[feed]) for feed, zone in zones.items()
    }
    if not all(files.listed.isEmpty() for files in added.values()):
        raw_feeds = for_each_feed(job.spark, lambda feed: added[feed].rows())
        job.take(job.select(raw_feeds), Load("deliveries", batch_id))
