"""Tests that streaming jobs match batch results despite out-of-order data and failures."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_tables, sample
from tests.helpers import (
    crash_at,
    day,
    create_df,
    raw,
    rows,
    make_search,
    sql_rows,
    make_visit,
)
from trailhouse.feeds import FEEDS, SEARCHES, VISITORS
from trailhouse.operators.star import build_report_from_facts
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.sources.tables import (
    SCHEMAS,
    read_raw_feeds,
    read_table,
    read_date_dimension,
)
from trailhouse.sources.versioned import Change, Load
from trailhouse.streaming.job import await_all, read_inbox_streams
from trailhouse.streaming.messages import MessageRouter
from trailhouse.streaming.report import LiveReport
from trailhouse.streaming.searches import (
    DistinctSearches,
    SearchWindows,
    UnmatchedSearches,
)
from trailhouse.streaming.visits import LiveLatestVisits
from trailhouse.streaming.warehouse import LiveWarehouse

EXPECTED_BATCH_SQL = {
    LiveReport: "SELECT * FROM report",
    LiveLatestVisits: """
        SELECT p.*, count(*) FROM places p JOIN visits USING (visitor_id, visit_start)
        GROUP BY ALL""",
    SearchWindows: """
        SELECT time_bucket(INTERVAL 10 MINUTE, date_time), count(*),
               count(*) FILTER (visitor_id = 'na')
        FROM searches WHERE date IS NOT NULL GROUP BY ALL""",
    DistinctSearches: """
        SELECT DISTINCT visitor_id, date_time, search_text, date
        FROM searches WHERE date IS NOT NULL""",
    UnmatchedSearches: """
        SELECT visitor_id, date, count(*), min(date_time), max(date_time)
        FROM searches ANTI JOIN visits USING (visitor_id, date) WHERE date IS NOT NULL
        GROUP BY ALL""",
}


def stream_edge_case_rows(job, input_dir, failing_table):
    """Stream shuffled edge-case rows in three micro-batches, restarting the job for each.

    The second micro-batch fails just before committing to ``failing_table``. The third is
    applied twice to simulate a replay after a shutdown before the checkpoint commit.
    """
    tables = odd_tables.generate_edge_case_rows()
    for feed in FEEDS:
        random.Random(1).shuffle(tables[f"raw_{feed.name}"])
        (input_dir / feed.name).mkdir(parents=True)

    def process_available():
        await_all(
            [job.start(read_inbox_streams(job.spark, str(input_dir)), every=None)]
        )

    original_apply = job.apply
    for part in range(3):
        for feed in FEEDS:
            name = f"raw_{feed.name}"
            table = pa.Table.from_pylist(
                tables[name][part::3], pa.schema(odd_tables.SCHEMAS[name])
            )
            pq.write_table(table, input_dir / feed.name / f"{part}.parquet")
        if part == 1:
            with crash_at(
                Change, "commit", lambda change, *_: change.table is failing_table
            ):
                process_available()
        if part == 2:
            job.apply = lambda batch, load: [
                original_apply(batch, load) for _ in range(2)
            ]
        process_available()


@pytest.mark.parametrize(
    "kind", EXPECTED_BATCH_SQL, ids=lambda job_class: job_class.__name__
)
def test_streaming_output_matches_batch_result(spark, odd, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    stream_edge_case_rows(job, tmp_path / "raw", job.table)
    assert rows(job.read()) == rows(
        sql_rows(odd, WITH_CLEAN_FEEDS + EXPECTED_BATCH_SQL[kind])
    )


def test_streaming_warehouse_load_preserves_existing_keys_and_all_rows(
    spark, odd, tmp_path
):
    job = LiveWarehouse(spark, str(tmp_path / "job"))
    visitors = read_table(spark, odd, "stored_visitor_dim")
    dates = read_date_dimension(spark, odd)
    job.warehouse.visitors.replace(visitors)
    job.warehouse.dates.replace(dates)
    stream_edge_case_rows(job, tmp_path / "raw", job.warehouse.facts[SEARCHES])

    job.warehouse.require_complete(read_raw_feeds(spark, odd))
    star = job.warehouse.read()
    for before, after in [
        (visitors.drop("inferred"), star.visitors),
        (dates, star.dates),
    ]:
        members = rows(after.select(before.columns))
        assert rows(before) < members
        assert (
            members.total()
            == len(dict(members.keys()))
            == len({key for _, key in members})
        )
        for fact in star.facts.values():
            assert set(rows(fact.select(before.columns).dropna(how="all"))) <= set(
                members
            )
    expected_report = sql_rows(odd, WITH_CLEAN_FEEDS + EXPECTED_BATCH_SQL[LiveReport])
    assert rows(build_report_from_facts(star.facts)) == rows(expected_report)
    activity = {
        row.visitor_id: tuple(row)[2:]
        for row in star.visitor_activity(visitors).collect()
    }
    assert activity["gone"] == (False, 0, 0, 0)
    assert activity["crawler"][0]


def test_late_visit_reattributes_searches_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    job = LiveReport(spark, str(tmp_path))
    job.apply(
        job.select(raw(spark, sample.VISITS, sample.SEARCH_ROWS)), Load("test", 0)
    )
    assert rows(job.table.read()) == rows(sample.EXPECTED_REPORT)
    folders_before = set(job.table.data_folders())
    late_feeds = raw(
        spark,
        [make_visit(5, "2021-01-28 23:00:00", "prt", "li")],
        [make_search(5, None)],
    )
    job.apply(job.select(late_feeds), Load("test", 1))
    expected = [(day("2021-01-28"), "prt", "li", 1), (None, None, None, 2)]
    assert rows(job.table.read([day("2021-01-28"), None])) == rows(expected)
    (unchanged_folder,) = folders_before & set(job.table.data_folders())
    assert unchanged_folder.endswith("date=2021-01-27")


def test_messages_are_routed_to_feed_tables_exactly_once(spark, tmp_path):
    # Synthetic messages; one is deliberately truncated.
    batches = [
        [
            (
                1,
                "visitors",
                "a.json",
                '{"visitor_id": " 7 ", "hits_avg": 3.7, "country": "esp"}',
            )
        ],
        [(2, "searches", "a.json", '{"visitor_id": 7, "country": "esp"}')],
        [(3, "searches", "a.json", '{"visitor_id": 7, "country": "esp"}')],
        [(4, "searches", "a.json", '{"visitor'), (5, "searches", "a.json", " ")],
        [(6, "searches/retry", "a.json", "{}"), (7, "visitors", "a.txt", "{}")],
    ]
    inbox = str(tmp_path / "inbox")
    schema = SCHEMAS["landing_lines"]
    router = MessageRouter(spark, str(tmp_path / "tables"))
    create_df(spark, schema, sum(batches[:2], [])).write.parquet(inbox)
    await_all(router.start(spark.readStream.schema(schema).parquet(inbox), every=None))

    queries = router.start(
        spark.readStream.schema(schema).parquet(inbox), every="1 second"
    )
    create_df(spark, schema, sum(batches[2:], [])).write.parquet(inbox, mode="append")
    for query in queries:
        query.processAllAvailable()
        query.stop()

    assert rows(router.events().drop("event_time", "region")) == rows(
        [
            (1, "visitors", False, "7", "esp"),
            (2, "searches", False, "7", None),
            (3, "searches", False, "7", None),
            (4, "searches", True, "na", None),
        ]
    )
    assert router.read(VISITORS).first().hits_avg == 3
    assert (
        router.read(SEARCHES).filter("line_id = 4").first().corrupt_record
        == '{"visitor'
    )
