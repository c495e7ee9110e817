"""Test that an incremental load's write and shuffle volume is independent of stored history."""

import pytest

from tests.helpers import data_files, raw, make_search, count_parquet_rows, make_visit
from trailhouse.feeds import VISITORS
from trailhouse.operators.cleaning import clean_both_feeds, clean_visitors
from trailhouse.plans.visitor_state import VisitorState
from trailhouse.plans.warehouse import Warehouse
from trailhouse.sources.versioned import Load
from trailhouse.streaming.searches import UnmatchedSearches
from trailhouse.streaming.visits import LiveLatestVisits
from trailhouse.streaming.warehouse import LiveWarehouse

NOON = "2021-03-01 12:00:00"


@pytest.fixture
def history(spark):
    """Raw feeds for 1,000 visitors with visits and another 1,000 with only searches."""
    return raw(
        spark,
        [make_visit(n, NOON) for n in range(1000)],
        [make_search(n, NOON) for n in range(2000)],
    )


@pytest.fixture
def small_load(spark):
    """Raw feeds with an existing visitor, an inferred member's first visit, and a new searcher."""
    return raw(
        spark, [make_visit(1, NOON), make_visit(1500, NOON)], [make_search("new", NOON)]
    )


@pytest.mark.parametrize(
    "kind, written",
    [
        (LiveLatestVisits, 2),
        (UnmatchedSearches, 3),
        (LiveWarehouse, 5),
        (VisitorState, 2),
    ],
)
def test_incremental_load_writes_only_affected_rows(
    spark, tmp_path, history, small_load, kind, written
):
    job = kind(spark, str(tmp_path))
    for batch_id, feeds in enumerate([history, small_load]):
        files_before = data_files(tmp_path)
        if kind is VisitorState:
            job.upsert(clean_visitors(feeds[VISITORS]), Load("test", batch_id))
        else:
            job.apply(job.select(feeds), Load("test", batch_id))
    assert count_parquet_rows(data_files(tmp_path) - files_before) == written


def test_dimension_lookup_contains_only_visitors_in_current_load(
    spark, tmp_path, history, small_load
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_visitors(*clean_both_feeds(history))
    lookup = warehouse.merge_visitors(*clean_both_feeds(small_load))
    assert sorted(row.visitor_id for row in lookup.collect()) == ["1", "1500", "new"]
