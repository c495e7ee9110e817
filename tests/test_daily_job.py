"""End-to-end tests of JSON ingestion, the CSV report and batch withdrawal, mostly via the CLI."""

import json
import shutil

import pytest

from tests import sample
from tests.helpers import (
    crash_at,
    data_files,
    day,
    deliver,
    rows,
    make_search,
    corrupt_data_files,
    make_visit,
)
from trailhouse.cli import LIVE_TABLES, main
from trailhouse.errors import IntegrityError
from trailhouse.feeds import FEEDS, SEARCHES, VISITORS
from trailhouse.operators.star import build_report_from_facts
from trailhouse.plans.daily import run_daily_job
from trailhouse.plans.lake import Lake
from trailhouse.plans.restore import restore_from_archive
from trailhouse.sources.paths import LakePath
from trailhouse.sources.report_csv import read_report
from trailhouse.sources.versioned import Change, Load
from trailhouse.sources.zones import CuratedZone
from trailhouse.streaming.report import LiveReport

LATE_VISIT = make_visit(5, "2021-01-28 23:00:00", "prt", "li")
CORRECTED_REPORT = [
    *sample.EXPECTED_REPORT[:5],
    (day("2021-01-28"), "prt", "li", 1),
    sample.EXPECTED_REPORT[6],
]


class DailyJobEnv:
    """Test environment with the daily job's four directories and sample rows in the landing zone."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.folders = {
            name: str(root / name) for name in ("landing", "lake", "archive", "result")
        }
        self.deliver("visitors", "v-20210127.json", sample.VISITS)
        self.deliver("searches", "s-20210128.json", sample.SEARCH_ROWS)

    @property
    def lake(self):
        return Lake(self.spark, self.folders["lake"])

    def deliver(self, feed, file_name, lines):
        deliver(self.root / "landing" / feed, file_name, lines)

    def run(self):
        return rows(run_daily_job(self.spark, **self.folders))

    def command(self, command_line, *dir_names):
        main(
            [
                *command_line.split(),
                *(f"--{name}={self.folders[name]}" for name in ("lake", *dir_names)),
            ]
        )

    def live_report(self):
        self.command("watch --once", "landing", "archive")
        self.command("live report --once")
        return rows(
            LiveReport(self.spark, f"{self.folders['lake']}/live/report").read()
        )


@pytest.fixture
def site(spark, tmp_path):
    return DailyJobEnv(spark, tmp_path)


def test_rerun_writes_nothing_and_late_visit_updates_only_its_partition(
    spark, site, capsys
):
    site.command("daily", "landing", "archive", "result")
    assert rows(read_report(spark, site.folders["result"])) == rows(
        sample.EXPECTED_REPORT
    )
    files_before = data_files(site.root)
    assert site.run() == rows(sample.EXPECTED_REPORT)
    assert data_files(site.root) == files_before

    site.deliver("visitors", "v-20210301.json", [LATE_VISIT | {"device": "desk"}])
    site.command("status", "landing", "archive")
    status_output = capsys.readouterr().out
    assert "v-20210301.json" in status_output and "device" in status_output
    assert site.run() == rows(CORRECTED_REPORT)
    changed_dirs = {file.parent.name for file in data_files(site.root) - files_before}
    assert {name for name in changed_dirs if name.startswith("date=")} == {
        "date=2021-01-28"
    }

    site.command("show 2021-01-28")
    show_output = capsys.readouterr().out
    assert "prt" in show_output and "fra" not in show_output

    visitor_runs = (
        site.lake.runs.read().filter("feed = 'visitors'").orderBy("run").drop("feed")
    )
    assert visitor_runs.collect() == [
        (1, 1, 0, 7, 2, 7, 7, 8, 1),
        (2, 0, 0, 0, 0, 7, 7, 8, 0),
        (3, 1, 0, 1, 1, 8, 8, 8, 1),
    ]
    for command_line in ("rebalance --ranges=2", "verify", "runs"):
        site.command(command_line)
    assert "report_total" in capsys.readouterr().out
    assert site.lake.warehouse.visitors.table.partitions == ["1", "2"]


def test_run_reads_only_affected_batch_and_date_partitions(site):
    site.deliver(
        "visitors",
        "v-20210301.json",
        [make_visit(6, "2021-03-01 09:00:00", "prt", "li")],
    )
    site.run()
    site.command("curate")
    partition_globs = ["date=2021-01-*", "date=__HIVE_DEFAULT_PARTITION__"]
    corrupt_data_files(site.root / "lake" / "raw", "batch_ts=202101*")
    corrupt_data_files(site.root / "lake" / "warehouse", *partition_globs)
    corrupt_data_files(site.root / "lake" / "curated", *partition_globs)
    assert site.run() == rows(sample.EXPECTED_REPORT)

    site.deliver(
        "searches",
        "s-20210302.json",
        [make_search(6, "2021-03-01 10:00:00"), make_search(6, None)],
    )
    updated_rows = [(day("2021-03-01"), "prt", "li", 1), (None, None, None, 2)]
    assert site.run() == rows([*sample.EXPECTED_REPORT[:-1], *updated_rows])
    site.command("curate")
    assert site.lake.curated[SEARCHES].read([day("2021-03-01")]).count() == 1


def test_withdrawing_null_date_rows_does_not_read_other_batches(site):
    site.deliver(
        "searches",
        "s-20210302.json",
        [make_search(6, "2021-03-01 10:00:00"), make_search(6, None)],
    )
    site.run()
    corrupt_data_files(site.root / "lake" / "raw", "batch_ts=202101*")
    site.command("withdraw 20210302")
    assert rows(site.lake.report.read()) == rows(sample.EXPECTED_REPORT)


def test_next_run_recovers_from_crash_between_fact_commits(site):
    with crash_at(
        Change, "commit", lambda change, *_: change.table.folder.name == "fact_searches"
    ):
        site.run()
    site.deliver("visitors", "v-20210301.json", [LATE_VISIT])
    assert site.run() == rows(CORRECTED_REPORT)

    searches = site.lake.warehouse.facts[SEARCHES]
    searches.append(searches.read().limit(1))
    with pytest.raises(
        IntegrityError, match="the searches fact has 8 rows instead of 7"
    ):
        site.run()


def test_withdrawn_batch_is_deleted_from_all_tables_and_can_be_redelivered(site):
    site.deliver("visitors", "v-20210301.json", [LATE_VISIT | {"country": "wrong"}])
    site.deliver(
        "searches",
        "s-20210301.json",
        [make_search(6, "2021-03-01 10:00:00"), make_search(6, None)],
    )
    site.run()
    site.command("curate")
    unaffected_dirs = [
        name for name in site.lake.report.data_folders() if name.endswith("2021-01-27")
    ]

    with crash_at(CuratedZone, "swap"):
        site.command("withdraw 20210301")
    for token in ("20210301", "20210301", "absent"):
        site.command(f"withdraw {token}")
    assert rows(site.lake.report.read()) == rows(sample.EXPECTED_REPORT)
    assert set(unaffected_dirs) < set(site.lake.report.data_folders())
    for tables in (site.lake.raw, site.lake.curated, site.lake.warehouse.facts):
        assert [tables[feed].read().count() for feed in FEEDS] == [7, 7]

    site.deliver("visitors", "v-20210301.json", [LATE_VISIT])
    assert site.run() == rows(CORRECTED_REPORT)


def test_streaming_report_handles_compaction_withdrawal_and_redelivery(site):
    site.deliver("visitors", "v-20210301.json", [LATE_VISIT | {"country": "wrong"}])
    site.deliver("searches", "s-20210301.json", [make_search(6, None)])
    initial_report = site.live_report()
    assert (day("2021-01-28"), "wrong", "li", 1) in initial_report and (
        None,
        None,
        None,
        2,
    ) in initial_report

    with crash_at(LakePath, "move_to"):
        site.command("compact")
    assert site.live_report() == initial_report
    raw_dir = site.root / "lake" / "raw"
    site.command(f"compact --target={site.root}/compacted")
    raw_dir.rename(site.root / "uncompacted")
    (site.root / "compacted").rename(raw_dir)
    assert site.live_report() == initial_report

    site.command("withdraw 20210301")
    with crash_at(LiveReport, "apply"):
        site.live_report()
    assert site.live_report() == rows(sample.EXPECTED_REPORT)
    site.deliver("visitors", "v-20210301.json", [LATE_VISIT])
    assert site.live_report() == site.live_report() == rows(CORRECTED_REPORT)
    assert site.lake.raw[VISITORS].read().count() == 8


def test_withdrawn_batch_is_deleted_from_other_streaming_tables(spark, site):
    site.deliver("visitors", "v-20210301.json", [LATE_VISIT])
    site.deliver("searches", "s-20210301.json", [make_search(6, "2021-01-28 12:01:00")])
    site.command("poll", "landing")
    table_names = sorted(LIVE_TABLES.keys() - {"report"})
    for command_line in ("compact", "withdraw 20210301"):
        site.command(command_line)
        for name in table_names:
            site.command(f"live {name} --once")
    for name in table_names:
        streaming_table = LIVE_TABLES[name](
            spark, f"{site.folders['lake']}/live/{name}"
        )
        if name == "warehouse":
            assert rows(
                build_report_from_facts(streaming_table.warehouse.read().facts)
            ) == rows(sample.EXPECTED_REPORT)
        else:
            rebuilt_table = LIVE_TABLES[name](spark, str(site.root / name))
            rebuilt_table.apply(
                rebuilt_table.select(site.lake.read_raw()), Load("test")
            )
            assert rows(streaming_table.read()) == rows(rebuilt_table.read())


def test_restore_rewrites_only_damaged_batches_and_skips_withdrawn_ones(site):
    def restore():
        outcomes = restore_from_archive(site.lake, site.folders["archive"])
        return rows(
            outcomes.select("source_file", "outcome", "rows_before", "rows_after")
        )

    site.deliver("visitors", "v-20210301.json", [LATE_VISIT])
    site.run()
    site.command("withdraw 20210301")
    raw_dir = site.root / "lake" / "raw"
    (raw_dir / "searches" / "batch_ts=20210128").rename(site.root / "lost")
    visitor_files = data_files(raw_dir / "visitors")
    intact_outcome = ("v-20210127.json", "intact", 7, 7)
    assert restore() == rows([intact_outcome, ("s-20210128.json", "restored", 0, 7)])
    assert restore() == rows([intact_outcome, ("s-20210128.json", "intact", 7, 7)])
    assert data_files(raw_dir / "visitors") == visitor_files
    assert site.run() == rows(sample.EXPECTED_REPORT)
    site.command("verify")


def test_restore_repairs_curated_rows_derived_from_damaged_batch(site):
    site.deliver(
        "searches", "s-20210129.json", [make_search(5, "2021-01-28T09:00:00.000Z")]
    )
    site.command("ingest", "landing", "archive")
    for file in data_files(
        site.root / "lake" / "raw" / "searches" / "batch_ts=20210128"
    ):
        shutil.copy(file, file.with_name(f"doubled-{file.name}"))
    site.command("curate")
    assert site.lake.curated[SEARCHES].read().count() == 15
    visitor_files = data_files(site.root / "lake" / "curated" / "visitors")
    for _ in range(2):
        site.command("restore", "archive")
        counts_by_file = (
            site.lake.curated[SEARCHES].read().groupBy("source_file").count()
        )
        assert dict(counts_by_file.collect()) == {
            "s-20210128.json": 7,
            "s-20210129.json": 1,
        }
    assert data_files(site.root / "lake" / "curated" / "visitors") == visitor_files


def test_undeclared_fields_are_preserved_in_fact_table(site):
    extra_fields = {"device": {"width": 480}, "date": "mine", "visitorkey": [1.5, None]}
    site.deliver("visitors", "v-20210301.json", [{"visitor_id": 77} | extra_fields])
    site.run()
    (row,) = (
        site.lake.warehouse.facts[VISITORS].read().filter("visitor_id = '77'").collect()
    )
    assert (json.loads(row.other_fields), row.date) == (extra_fields, None)


def test_undeclared_fields_can_be_loaded_from_the_archive(site, capsys):
    site.deliver(
        "visitors", "v-20210301.json", [LATE_VISIT | {"device": {"width": 480}}]
    )
    site.command("ingest", "landing", "archive")
    site.command("all-fields", "archive")
    assert "width: long" in capsys.readouterr().out
    assert (site.root / "archive" / "visitors" / "v-20210301.json").exists()


def test_compacted_raw_zone_can_replace_original(site):
    site.command("ingest", "landing", "archive")
    site.command(f"compact --target={site.root}/new_lake/raw")
    site.folders["lake"] = f"{site.root}/new_lake"
    site.deliver("searches", "s-20210128.json", sample.SEARCH_ROWS)
    site.deliver("visitors", "v-20210301.json", [LATE_VISIT])
    assert site.run() == rows(CORRECTED_REPORT)
