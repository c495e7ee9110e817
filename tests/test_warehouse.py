"""Tests for the star schema, staged build and visitor state, including failures and reruns."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import sample
from tests.helpers import (
    crash_at,
    data_files,
    create_df,
    get_physical_plan,
    raw,
    rows,
    make_search,
    make_visit,
)
from trailhouse.errors import IntegrityError
from trailhouse.feeds import SEARCHES, VISITORS
from trailhouse.operators.cleaning import clean, clean_both_feeds
from trailhouse.operators.star import build_report_from_facts
from trailhouse.plans.staged_star import StagedStarBuild
from trailhouse.plans.visitor_state import VisitorState
from trailhouse.plans.warehouse import VISITOR_DIMENSION_SCHEMA, Warehouse
from trailhouse.quality.checks import require_reconciled
from trailhouse.queries.star import fact_searches
from trailhouse.sources.paths import LakePath
from trailhouse.sources.tables import read_raw_feeds
from trailhouse.sources.versioned import Change, Load


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def read_visitor_dimension(warehouse):
    return {
        row.visitor_id: tuple(row)[1:] for row in warehouse.visitors.read().collect()
    }


def test_merge_preserves_keys_resolves_inferred_members_and_is_idempotent(
    spark, warehouse
):
    existing = [("1", 1 << 40, True), ("5", 0, True), ("gone", 7, False)]
    warehouse.visitors.replace(create_df(spark, VISITOR_DIMENSION_SCHEMA, existing))
    feeds = clean_both_feeds(
        raw(spark, sample.VISITS, [*sample.SEARCH_ROWS, make_search("gone", None)])
    )
    with crash_at(Change, "commit"):
        warehouse.merge_visitors(*feeds)
    assert rows(warehouse.visitors.read()) == rows(existing)

    warehouse.merge_visitors(*feeds, verify=True)
    merged = read_visitor_dimension(warehouse)
    assert [merged[visitor_id] for visitor_id, *_ in existing] == [
        (1 << 40, False),
        (0, True),
        (7, False),
    ]
    assert sorted(
        merged[visitor_id][0] - (1 << 40) for visitor_id in ("2", "3", "4", "na")
    ) == [1, 2, 3, 4]
    warehouse.merge_visitors(*feeds)
    assert read_visitor_dimension(warehouse) == merged


@pytest.mark.parametrize(
    "second, complaint",
    [(("1", 2, False), "visitor_id"), (("2", 1, False), "visitorkey")],
)
def test_merge_rejects_duplicate_natural_and_surrogate_keys(
    spark, warehouse, second, complaint
):
    warehouse.visitors.replace(
        create_df(spark, VISITOR_DIMENSION_SCHEMA, [("1", 1, False), second])
    )
    with pytest.raises(IntegrityError, match=complaint):
        warehouse.merge_visitors(
            *clean_both_feeds(raw(spark, sample.VISITS)), verify=True
        )
    assert warehouse.visitors.read().count() == 2


def test_load_fails_on_duplicate_dimension_member(spark, warehouse):
    warehouse.visitors.replace(
        create_df(spark, VISITOR_DIMENSION_SCHEMA, [("5", 1, False), ("5", 2, False)])
    )
    feeds = raw(spark, sample.VISITS, sample.SEARCH_ROWS)
    with pytest.raises(
        IntegrityError, match="the searches fact has 8 rows instead of 7"
    ):
        warehouse.load(feeds)
    assert not any(fact.exists() for fact in warehouse.facts.values())
    facts = {
        feed: keyed_fact.rows for feed, keyed_fact in warehouse.add_keys(feeds).items()
    }
    with pytest.raises(
        IntegrityError, match="the searches fact has 8 rows instead of 7"
    ):
        require_reconciled(feeds, facts)


def test_load_fails_on_missing_dimension_member(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse, "extend_dates", lambda *_: warehouse.dates.read())
    with pytest.raises(IntegrityError, match="6 rows that the dimensions don't know"):
        warehouse.load(raw(spark, sample.VISITS))


def test_late_arriving_visit_reuses_inferred_member_key(spark, warehouse):
    warehouse.load(raw(spark, searches=sample.SEARCH_ROWS))
    key, inferred = read_visitor_dimension(warehouse)["1"]
    warehouse.load(raw(spark, visits=sample.VISITS))
    assert inferred
    assert read_visitor_dimension(warehouse)["1"] == (key, False)
    assert rows(build_report_from_facts(warehouse.read().facts)) == rows(
        sample.EXPECTED_REPORT
    )


def assert_even_ranges(dimension, num_ranges):
    files = [
        file
        for folder in dimension.table.data_folders()
        for file in data_files(Path(folder))
    ]
    keys_per_file = sorted(
        pq.ParquetFile(file).read()[dimension.key].to_pylist() for file in files
    )
    keys = sum(keys_per_file, [])
    assert len(keys_per_file) == num_ranges
    assert keys == sorted(set(keys))
    assert max(map(len, keys_per_file)) <= 2 * len(keys) / num_ranges


def test_dimensions_are_range_partitioned_and_can_be_rebalanced(
    spark, warehouse, small
):
    warehouse.load(read_raw_feeds(spark, small))
    for dimension in (warehouse.visitors, warehouse.dates):
        assert_even_ranges(dimension, 20)

    inferred_id = next(
        visitor_id
        for visitor_id, (_, inferred) in read_visitor_dimension(warehouse).items()
        if inferred
    )
    warehouse.load(
        raw(
            spark,
            [make_visit(inferred_id, None), make_visit("new", "2050-01-01 10:00:00")],
        )
    )
    before = read_visitor_dimension(warehouse)
    warehouse.rebalance(7)
    for dimension in (warehouse.visitors, warehouse.dates):
        assert_even_ranges(dimension, 7)
    assert read_visitor_dimension(warehouse) == before and not before[inferred_id][1]


def test_load_scans_each_feed_twice(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    feeds = raw(spark, sample.VISITS, sample.SEARCH_ROWS)
    warehouse.load({feed: df.filter(count_row_udf()) for feed, df in feeds.items()})
    assert rows_read.value == 2 * (len(sample.VISITS) + len(sample.SEARCH_ROWS))


def test_fact_filter_is_pushed_down_to_scan(spark, small):
    filtered_df = fact_searches(spark, small).filter("search_text = 'rome'")
    assert "EqualTo(search_text,rome)" in get_physical_plan(filtered_df)


def test_staged_build_resumes_with_same_keys_and_ignores_partial_output(
    spark, tmp_path
):
    def run_build():
        feeds = raw(spark, sample.VISITS, sample.SEARCH_ROWS)
        return StagedStarBuild(spark, str(tmp_path), feeds).run()

    with crash_at(
        LakePath, "write_record", lambda path, text: path.name == "date_keys"
    ):
        run_build()
    (uncommitted_dir,) = tmp_path.glob("date_keys-*")
    for file in uncommitted_dir.rglob("*.parquet"):
        file.write_text("made-up junk that stands for a half-written file")
    star = run_build()

    (first_stage_dir,) = tmp_path.glob("visitor_keys-*")
    first_stage_df = spark.read.parquet(str(first_stage_dir / "fact_searches"))
    assert rows(star.facts[SEARCHES].drop("datekey")) == rows(first_stage_df)
    assert rows(build_report_from_facts(star.facts)) == rows(sample.EXPECTED_REPORT)


def test_late_or_replayed_load_does_not_overwrite_newer_state(spark, tmp_path):
    loads = {
        "new": [
            make_visit(1, "2021-03-02 10:00:00", None, "a"),
            make_visit(2, "junk", "esp", "co"),
        ],
        "tie": [make_visit(1, "2021-03-02 10:00:00", "fra", None)],
        "old": [make_visit(1, "2021-03-01 10:00:00", "deu", "be")] * 2
        + [make_visit(1, None, "aut", "w")],
    }
    state = VisitorState(spark, str(tmp_path))
    for name in ("new", "tie", "old", "tie"):
        state.upsert(clean(VISITORS, raw(spark, loads[name])[VISITORS]), Load(name))
    first_seen = dt.datetime(2021, 3, 1, 10)
    last_seen = dt.datetime(2021, 3, 2, 10)
    expected = [
        ("1", 5, first_seen, last_seen, "fra", None),
        ("2", 1, None, None, None, None),
    ]
    assert rows(state.read()) == rows(expected)
