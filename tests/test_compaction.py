"""Test in-place compaction of a zone with batches large enough to be compacted individually."""

import pytest

from tests.helpers import data_files, rows, count_shuffles_with_column, written_plans
from trailhouse.feeds import SEARCHES
from trailhouse.plans.compaction import compact_in_place
from trailhouse.sources.paths import LakePath
from trailhouse.sources.zones import RawZone


@pytest.fixture
def zone(spark, tmp_path):
    """Create a raw zone of multi-file batches: two large with edge-case tokens, and one small."""
    zone = RawZone(spark, str(tmp_path / "raw"), SEARCHES)
    token_expr = (
        "CASE WHEN id % 100 = 0 THEN 'small' WHEN id % 2 = 0 THEN 'a=b' ELSE '' END"
    )
    searches = spark.range(0, 22_000, 1, 4).selectExpr(
        *(f"string(id) AS {field}" for field in SEARCHES.fields),
        f"concat('s-', {token_expr}, '.json') AS source_file",
    )
    zone.append(searches, gather=False)
    return zone


def test_large_batches_are_compacted_without_a_shuffle(spark, zone, tmp_path):
    rows_before = rows(zone.read())
    with written_plans() as plans:
        compact_in_place(zone, LakePath(spark, str(tmp_path / "shelf")))
    batch_plans = {path: plan for path, plan in plans.items() if "batch_ts=" in path}
    assert (
        len(batch_plans) == 2
        and count_shuffles_with_column("search_text", batch_plans) == 0
    )
    assert len(data_files(tmp_path / "raw")) == 3
    assert rows(zone.read()) == rows_before


def test_compaction_moves_misplaced_rows_to_correct_partition(spark, zone, tmp_path):
    rows_before = rows(zone.read())
    feed_dir = tmp_path / "raw" / SEARCHES.name
    (feed_dir / "batch_ts=a%3Db").rename(feed_dir / "batch_ts=wrong")
    compact_in_place(zone, LakePath(spark, str(tmp_path / "shelf")))
    assert rows(zone.read()) == rows_before
