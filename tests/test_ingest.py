"""Tests for landing-to-raw ingestion: batch, streaming, schemaless and watermark-based polling."""

import datetime as dt
import gzip
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import crash_at, data_files, deliver, rows
from trailhouse.errors import ConcurrentWriteError
from trailhouse.feeds import SEARCHES, VISITORS
from trailhouse.plans.daily import run_daily_job
from trailhouse.plans.ingest import ingest
from trailhouse.plans.lake import Lake
from trailhouse.plans.polling import Poller
from trailhouse.plans.schemaless import expand_records, ingest_schemaless
from trailhouse.quality.files import summarise_batches, summarise_files
from trailhouse.sources.landing import (
    LandingFolder,
    list_feed_files,
    read_landing,
    read_landing_lines,
)
from trailhouse.sources.paths import LakePath
from trailhouse.sources.zones import RawZone
from trailhouse.streaming.ingest import start_landing_ingestion
from trailhouse.streaming.job import await_all, create_checkpointed_writer

# Synthetic landing files; one line is deliberately truncated.
FILES = {
    "a-01-0409.json": [{"visitor_id": 1}, "", '{"visitor_id": "2', {"visitor_id": 1}],
    "a 02+%41-0409.json.tmp": [{"visitor_id": " 3 ", "page_no": 1}],
    "a[3]*-409.json": ["{}"],
    "empty-1.json": [],
}
EXPECTED_ROWS = [
    ("a-01-0409.json", "0409", "1", None),
    ("a-01-0409.json", "0409", "1", None),
    ("a-01-0409.json", "0409", None, '{"visitor_id": "2'),
    ("a 02+%41-0409.json.tmp", "0409", " 3 ", None),
    ("a[3]*-409.json", "409", None, None),
]
COLUMNS = ("source_file", "batch_ts", "visitor_id", "corrupt_record")
IGNORED_ENTRIES = ["b-1.JSON", "folder.json", "notes.txt", "retry"]


class IngestEnv:
    """Test environment with a pre-populated landing area, a lake and an archive."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.landing = str(root / "landing")
        self.archive = str(root / "archive")
        self.searches = root / "landing" / "searches"
        self.lake = Lake(spark, str(root / "lake"))
        for name, lines in FILES.items():
            deliver(self.searches, name, lines)
        for name in ("b-1.JSON", "notes.txt"):
            deliver(self.searches, name, ["{}"])
        for name in ("retry", "folder.json"):
            deliver(self.searches / name, "c-1.json", ["{}"])

    def ingest(self):
        results = ingest(self.spark, self.landing, self.lake.raw_folder, self.archive)
        return {feed: result.loaded for feed, result in results.items()}

    def watch(self):
        folders = (self.landing, self.lake.raw_folder, str(self.root / "checkpoint"))
        await_all(
            start_landing_ingestion(
                self.spark, *folders, every=None, archive=self.archive
            )
        )

    def stored(self):
        return rows(self.lake.raw[SEARCHES].read().select(*COLUMNS))


@pytest.fixture
def site(spark, tmp_path):
    return IngestEnv(spark, tmp_path)


def test_read_landing_reads_only_top_level_feed_files(spark, site):
    assert rows(read_landing(spark, site.landing).select(*COLUMNS)) == rows(
        EXPECTED_ROWS
    )


def test_ingest_partitions_by_batch_and_archives_files(site, tmp_path):
    assert site.ingest() == {VISITORS: [], SEARCHES: sorted(FILES)}
    assert site.stored() == rows(EXPECTED_ROWS)
    assert sorted(os.listdir(site.searches)) == IGNORED_ENTRIES
    assert sorted(os.listdir(tmp_path / "archive" / "searches")) == sorted(FILES)
    for file in data_files(tmp_path / "lake"):
        assert file.parent.name in ("batch_ts=0409", "batch_ts=409")
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    raw_feeds = site.lake.read_raw()
    assert ("searches", "a-01-0409.json", "0409", 3, 1) in rows(
        summarise_files(raw_feeds)
    )
    assert ("searches", "0409", 2, 4, 1, 2) in rows(summarise_batches(raw_feeds))


def test_ingest_is_idempotent_and_archives_redelivered_files(site, tmp_path):
    site.ingest()
    site.ingest()
    deliver(site.searches, "a-01-0409.json", [{"visitor_id": 9}])
    deliver(tmp_path / "landing" / "visitors", "a-01-0409.json", [{"visitor_id": 9}])
    assert site.ingest() == {VISITORS: ["a-01-0409.json"], SEARCHES: []}
    assert site.stored() == rows(EXPECTED_ROWS)
    assert len(list((tmp_path / "archive" / "searches").rglob("a-01-0409.json"))) == 2


def test_late_gzip_file_is_appended_to_existing_batch(site):
    site.ingest()
    (site.searches / "z-0409.json.gz").write_bytes(
        gzip.compress(b'{"visitor_id": 7}\r\n')
    )
    site.ingest()
    assert site.stored() == rows(
        [*EXPECTED_ROWS, ("z-0409.json.gz", "0409", "7", None)]
    )


FAILURE_POINTS = {
    "after writing": (LakePath, "write_record"),
    "between two batches": (
        LakePath,
        "_rename",
        lambda path, dest: dest.name == "batch_ts=409",
    ),
    "before archiving": (LandingFolder, "archive"),
}


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_retry_after_crash_loads_rows_exactly_once(site, stop):
    with crash_at(*FAILURE_POINTS[stop]):
        site.ingest()
    assert set(FILES) <= set(os.listdir(site.searches))
    site.ingest()
    assert site.stored() == rows(EXPECTED_ROWS)
    assert sorted(os.listdir(site.searches)) == IGNORED_ENTRIES


def test_downstream_jobs_never_read_partial_append(site):
    with crash_at(*FAILURE_POINTS["between two batches"]):
        site.ingest()
    assert rows(site.lake.read_raw()[SEARCHES].select(*COLUMNS)) == rows(EXPECTED_ROWS)


def test_next_run_completes_interrupted_commit(site):
    site.ingest()
    deliver(site.searches, "z-0409.json", ["{}"])
    with crash_at(LakePath, "_rename"):
        site.ingest()
    assert not site.lake.raw[SEARCHES].is_settled()
    site.ingest()
    assert site.lake.raw[SEARCHES].is_settled()


def test_only_one_concurrent_run_commits(site, monkeypatch):
    def read_lines_after_concurrent_append(landing, names):
        monkeypatch.undo()
        other_writer = RawZone(site.spark, site.lake.raw_folder, SEARCHES)
        other_writer.append(
            other_writer.parse(landing.lines(other_writer.unloaded(names)))
        )
        return landing.lines(names)

    monkeypatch.setattr(LandingFolder, "lines", read_lines_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        site.ingest()
    site.ingest()
    assert site.stored() == rows(EXPECTED_ROWS)


def test_missing_landing_folder_raises(site):
    site.landing += "s"
    with pytest.raises(FileNotFoundError, match="landings"):
        site.ingest()


def test_stream_loads_each_file_once_across_restarts(site):
    with crash_at(*FAILURE_POINTS["between two batches"]):
        site.watch()
    site.watch()
    assert site.stored() == rows(EXPECTED_ROWS)

    deliver(site.searches, "a-01-0409.json", [{"visitor_id": 9}])
    deliver(site.searches, "empty[2].json", [])
    os.utime(deliver(site.searches, "old-1.json", [{"visitor_id": 4}]), (1e9, 1e9))
    site.watch()
    expected = rows([*EXPECTED_ROWS, ("old-1.json", "1", "4", None)])
    assert site.stored() == expected
    assert set(os.listdir(site.root / "archive" / "searches")) > {*FILES, "old-1.json"}
    assert sorted(os.listdir(site.searches)) == IGNORED_ENTRIES
    site.ingest()
    assert site.stored() == expected


EDGE_CASE_FILE_NAMES = [
    "ok-1.json",
    "_u-1.json",
    ".h+%41-1.json",
    "c-1.json._COPYING_",
    "s-10T10:00.json",
]


@pytest.mark.parametrize("job", ["scan", "ingest", "watch", "daily", "schemaless"])
def test_jobs_load_edge_case_file_names_and_skip_partition_folders(
    spark, tmp_path, job
):
    landing, lake, archive = (
        str(tmp_path / name) for name in ("landing", "lake", "archive")
    )
    searches_dir = tmp_path / "landing" / "searches"
    zone = RawZone(spark, f"{lake}/raw", SEARCHES)

    def run_job():
        if job == "scan":
            return read_landing(spark, landing)
        if job == "schemaless":
            return ingest_schemaless(spark, landing, f"{lake}/all", archive)[SEARCHES]
        if job == "ingest":
            ingest(spark, landing, f"{lake}/raw", archive)
        elif job == "watch":
            await_all(
                start_landing_ingestion(
                    spark, landing, f"{lake}/raw", f"{lake}/watch", None, archive
                )
            )
        else:
            run_daily_job(spark, landing, lake, archive, f"{lake}/result")
        return zone.read()

    delivered = []
    for run_index, names in enumerate(
        [EDGE_CASE_FILE_NAMES[:3], EDGE_CASE_FILE_NAMES[3:]]
    ):
        delivered += [
            deliver(searches_dir, name, [{"visitor_id": 1}]).name for name in names
        ]
        deliver(searches_dir / f"try={run_index}", "z-2.json", ["{}"])
        assert sorted(row.source_file for row in run_job().collect()) == sorted(
            delivered
        )
    if job != "scan":
        assert sorted(os.listdir(tmp_path / "archive" / "searches")) == sorted(
            EDGE_CASE_FILE_NAMES
        )


def test_file_stream_source_skips_subfolders_and_unsupported_names(spark, tmp_path):
    for name in EDGE_CASE_FILE_NAMES:
        deliver(tmp_path / "searches", name, ["{}"])
    deliver(tmp_path / "searches" / "try=2", "z-2.json", ["{}"])
    collected = []
    lines_df = LandingFolder(spark, str(tmp_path), SEARCHES).stream()
    writer = create_checkpointed_writer(
        lines_df, str(tmp_path / "checkpoint"), every=None
    )
    await_all(
        [
            writer.foreachBatch(
                lambda batch_df, _: collected.extend(batch_df.collect())
            ).start()
        ]
    )
    assert collected == [("ok-1.json", "{}")]


def test_unreadable_file_is_logged_and_skipped(site, monkeypatch, caplog):
    deliver(site.searches, "a:1.json", ["{}"])
    monkeypatch.setattr(LakePath, "can_be_opened", lambda _: False)
    site.ingest()
    assert site.stored() == rows(EXPECTED_ROWS)
    assert "a:1.json" in caplog.text and (site.searches / "a:1.json").exists()


def test_schemaless_ingest_handles_duplicate_nested_keys_and_long_ids(spark, tmp_path):
    lines = ['{"k": 12345678901234567, "f": {"x": 1, "x": 2}}', '{"k": 1.2E11}']
    deliver(tmp_path / "searches", "a-1.json", lines)
    raw_df = ingest_schemaless(spark, str(tmp_path), str(tmp_path / "raw"))[SEARCHES]
    expected = [("12345678901234567", 2, None), ("1.2E11", None, None)]
    assert rows(expand_records(raw_df).select("k", "f.x", "corrupt_record")) == rows(
        expected
    )


def test_schemaless_ingest_preserves_all_fields_under_schema_drift(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("landing", "raw", "archive")]
    searches_dir = tmp_path / "landing" / "searches"
    deliver(
        searches_dir,
        "a-1.json",
        [{"id": 1, "hits": 2, "device": {"width": 3}}, "made-up junk"],
    )
    ingest_schemaless(spark, *folders)
    drifted_record = {
        "id": "c1",
        "ID": True,
        "hits": 2.5,
        "device": {"tags": ["a"]},
        "batch_ts": None,
    }
    deliver(searches_dir, "a-2.json", [drifted_record])
    raw_feeds = ingest_schemaless(spark, *folders)

    expanded_df = expand_records(raw_feeds[SEARCHES]).orderBy(
        "batch_ts", "corrupt_record"
    )
    first, corrupt, second = (
        row.asDict(recursive=True) for row in expanded_df.collect()
    )
    assert (first["id_"], first["hits"], first["device"]) == (
        "1",
        2,
        {"tags": None, "width": 3},
    )
    assert (second["id_"], second["ID"], second["hits"]) == ("c1", True, Decimal("2.5"))
    assert (second["batch_ts"], second["batch_ts_"], second["device"]["tags"]) == (
        "2",
        None,
        ["a"],
    )
    assert (corrupt["corrupt_record"], corrupt["device"]) == ("made-up junk", None)
    assert expand_records(raw_feeds[VISITORS]).isEmpty()


def test_polling_reads_only_files_modified_after_feed_watermark(spark, tmp_path):
    start = dt.datetime(2021, 5, 17, tzinfo=dt.timezone.utc)

    def deliver_with_mtime(feed, name, offset_hours, lines):
        mtime = start.timestamp() + 3600 * offset_hours
        os.utime(deliver(tmp_path / feed, name, lines), (mtime, mtime))

    def poll():
        listing = list_feed_files(spark, str(tmp_path), str(tmp_path / "archive"))
        poller = Poller(spark, str(tmp_path / "marks"), start)
        polled_files = poller.poll(
            listing, read_landing_lines(spark, str(tmp_path))
        ).collect()
        return {
            row.file_name: (row.row_count, row.next_mark.hour) for row in polled_files
        }

    deliver_with_mtime(
        "searches",
        "old.json.gz",
        0,
        ["made-up junk, on which reading this file would fail"],
    )
    deliver_with_mtime("searches", "a.json", 1, ["{}", " ", "junk"])
    deliver_with_mtime("searches", "b.json", 5, [])
    deliver_with_mtime("visitors", "c.json", 2, ["{}"])
    assert poll() == {"a.json": (2, 5), "b.json": (0, 5), "c.json": (1, 2)}
    assert poll() == {}
    deliver_with_mtime("visitors", "c.json", 3, ["{}", "{}"])
    assert poll() == {"c.json": (2, 3)}


def test_poll_crash_before_watermark_update_does_not_duplicate_rows(spark, site):
    def poll():
        poller = Poller(spark, str(site.root / "marks"))
        return poller.load(
            list_feed_files(spark, site.landing), site.landing, site.lake.raw_folder
        )

    with crash_at(Poller, "_advance"):
        poll()
    assert sorted(row.file_name for row in poll().collect()) == sorted(FILES)
    written_files = data_files(site.root)
    assert poll().isEmpty()
    assert (site.stored(), data_files(site.root)) == (
        rows(EXPECTED_ROWS),
        written_files,
    )
    assert set(FILES) <= set(os.listdir(site.searches))
