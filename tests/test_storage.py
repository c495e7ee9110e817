"""Tests for versioned tables, the curated zone, compaction and the CSV report."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import crash_at, data_files, day, create_df, raw, rows, make_search
from trailhouse.errors import ConcurrentWriteError, IntegrityError
from trailhouse.feeds import SEARCHES
from trailhouse.operators.cleaning import clean_searches
from trailhouse.operators.reports import REPORT_SCHEMA
from trailhouse.plans import compaction
from trailhouse.sources.paths import LakePath
from trailhouse.sources.report_csv import REPORT_FILE, read_report, write_report
from trailhouse.sources.tables import read_raw_feed
from trailhouse.sources.versioned import Change, AggregatingTable, Load, VersionedTable
from trailhouse.sources.zones import CuratedZone, RawZone

SCHEMA = "date date, value int"
MONDAY = day("2021-03-01")
TUESDAY = day("2021-03-02")
INITIAL_ROWS = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "date")
    table.append(create_df(spark, SCHEMA, INITIAL_ROWS), Load("feed", 0))
    return table


def test_replace_overwrites_only_specified_partitions(spark, table):
    snapshot_df = table.read()
    folders = set(table.data_folders())
    table.replace(create_df(spark, SCHEMA, [(MONDAY, 4)]), [MONDAY, None])
    assert rows(table.read()) == rows([(MONDAY, 4), (TUESDAY, 2)])
    assert [Path(path).name for path in folders & set(table.data_folders())] == [
        "date=2021-03-02"
    ]
    assert rows(snapshot_df) == rows(INITIAL_ROWS)


def test_append_is_idempotent_across_table_instances(spark, table, tmp_path):
    new_df = create_df(spark, SCHEMA, [(None, 5)])
    for batch_id in (0, 1, 1, 0):
        VersionedTable(spark, str(tmp_path), SCHEMA, "date").append(
            new_df, Load("feed", batch_id)
        )
    assert rows(table.refresh().read([None])) == rows([(None, 3), (None, 5)])


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="provoked"):
        table.replace(
            table.read().withColumn("value", F.raise_error("provoked").cast("int"))
        )
    with crash_at(Change, "commit"):
        table.replace(table.read().limit(1), load=Load("feed", 1))
    assert rows(table.read()) == rows(INITIAL_ROWS)
    assert not table.has(Load("feed", 1))


@pytest.mark.parametrize("same_instance", [True, False])
def test_concurrent_write_is_rejected(spark, table, tmp_path, same_instance):
    other_writer = (
        table if same_instance else VersionedTable(spark, str(tmp_path), SCHEMA, "date")
    )
    stale_change = other_writer.prepare(other_writer.read().limit(2), None)
    table.replace(table.read().limit(1))
    with pytest.raises(ConcurrentWriteError):
        stale_change.commit()
    assert table.refresh().read().count() == other_writer.refresh().read().count() == 1


def test_table_compaction_preserves_rows_and_load_ids(spark, table):
    table.append(create_df(spark, SCHEMA, [(None, 4)]))
    table.compact(max_folders=1)
    assert len(table.data_folders()) == 3
    assert rows(table.read()) == rows([*INITIAL_ROWS, (None, 4)])
    assert table.has(Load("feed", 0))


def test_compaction_merges_recent_aggregates_without_rewriting_base_data(
    spark, tmp_path
):
    def sum_by_date(df):
        return df.groupBy("date").agg(F.sum("value").cast("int").alias("value"))

    table = AggregatingTable(spark, str(tmp_path), SCHEMA, sum_by_date)
    for num_appends in (4, 2):
        base_folders = table.data_folders()
        for _ in range(num_appends):
            table.append(create_df(spark, SCHEMA, [(MONDAY, 1)] * 2))
        table.compact(max_folders=1)
    assert table.data_folders()[:-1] == base_folders
    assert rows(spark.read.parquet(*table.data_folders()).select("value")) == rows(
        [(8,), (4,)]
    )
    assert table.read().collect() == [(MONDAY, 12)]


def test_curated_load_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    early = [
        make_search(1, f"{date} 10:00:00", "a-1.json") for date in (MONDAY, TUESDAY)
    ]
    late = [make_search(2, "2021-03-01 11:00:00", "a-2.json")] * 2 + [
        make_search(2, "junk", "a-2.json")
    ]
    zone = CuratedZone(spark, str(tmp_path), SEARCHES)
    zone.load(raw(spark, searches=early)[SEARCHES])
    files_before = data_files(tmp_path)
    all_searches_df = raw(spark, searches=early + late)[SEARCHES]
    for _ in range(2):
        zone.load(all_searches_df)
    changed_partitions = {
        file.parent.name for file in data_files(tmp_path) ^ files_before
    }
    assert changed_partitions == {"date=2021-03-01", "date=__HIVE_DEFAULT_PARTITION__"}
    assert rows(zone.read()) == rows(clean_searches(all_searches_df))
    partition_stats = zone.contents().select("date", "row_count", "visitors")
    assert rows(partition_stats) == rows(
        [(MONDAY, 3, 2), (TUESDAY, 1, 1), (None, 1, 1)]
    )


def test_read_range_prunes_batch_partitions(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path), SEARCHES)
    searches = [
        make_search(1, None, f"a-{batch_ts}.json")
        for batch_ts in ("0409", "409", "5", "")
    ]
    zone.append(raw(spark, searches=searches)[SEARCHES])
    for file in data_files(tmp_path / "searches" / "batch_ts=5"):
        file.write_text("made-up junk, on which reading this batch would fail")
    range_df = zone.read_range("", "409")
    assert sorted(row.batch_ts for row in range_df.collect()) == ["", "0409", "409"]
    assert not any("batch_ts=5" in file for file in range_df.inputFiles())


@pytest.mark.parametrize("rows_per_file", [1_000_000, 10])
def test_compaction_preserves_rows_without_increasing_file_count(
    spark, odd, tmp_path, rows_per_file
):
    source = read_raw_feed(spark, odd, SEARCHES)
    target = RawZone(spark, str(tmp_path), SEARCHES)
    stats = compaction.compact(source, target, rows_per_file).collect()
    files = data_files(tmp_path)
    assert rows(target.read().select(source.columns)) == rows(source)
    assert all(1 <= batch.data_files <= batch.source_files for batch in stats)
    assert (len(files) > len(stats)) == (rows_per_file == 10)
    assert sum(batch.stored_bytes for batch in stats) == sum(
        file.stat().st_size for file in files
    )
    assert pq.read_metadata(files.pop()).row_group(0).column(0).compression == "SNAPPY"


def test_compaction_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    write = compaction.write_partitions
    monkeypatch.setattr(
        compaction, "write_partitions", lambda df, *args: write(df.limit(1), *args)
    )
    source = raw(spark, searches=[make_search(1, None)] * 2)[SEARCHES]
    with pytest.raises(IntegrityError, match="has 1 rows instead of 2"):
        compaction.compact(source, RawZone(spark, str(tmp_path), SEARCHES))


def test_csv_report_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    texts += ["#a", "null", "\\N", "ñ😀", "\t", "\0", "x" * 50_000]
    report = [(None, None, None, 1)] + [(MONDAY, text, text, 2**40) for text in texts]
    write_report(create_df(spark, REPORT_SCHEMA, report), str(tmp_path))
    assert rows(read_report(spark, str(tmp_path))) == rows(report)


def test_csv_report_overwrite_is_atomic_and_preserves_other_files(spark, tmp_path):
    def make_report(count):
        return create_df(spark, REPORT_SCHEMA, [(MONDAY, "", None, count)])

    (tmp_path / "notes.txt").write_text("mine")
    write_report(make_report(1), str(tmp_path))
    write_report(make_report(2), str(tmp_path))
    assert sorted(file.name for file in tmp_path.glob("[!.]*")) == [
        REPORT_FILE,
        "notes.txt",
    ]
    with crash_at(LakePath, "replace"):
        write_report(make_report(3), str(tmp_path))
    assert (
        tmp_path / REPORT_FILE
    ).read_text() == 'date,country,region,count\n2021-03-01,"",,2\n'
    assert rows(read_report(spark, str(tmp_path))) == rows(make_report(2))
