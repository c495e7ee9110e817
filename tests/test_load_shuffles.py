"""Tests that loads minimise shuffles of wide rows while still writing reasonably sized files."""

from pyspark.sql import functions as F

from tests import sample
from tests.helpers import (
    data_files,
    raw,
    rows,
    count_shuffles_with_column,
    written_plans,
)
from trailhouse.feeds import SEARCHES
from trailhouse.operators.dimensions import FeedSizes, add_visitor_key_by_date
from trailhouse.plans.lake import Lake
from trailhouse.plans.warehouse import Warehouse


def test_fact_rows_are_shuffled_once(spark, tmp_path):
    with written_plans() as plans:
        Warehouse(spark, str(tmp_path)).load(
            raw(spark, sample.VISITS, sample.SEARCH_ROWS)
        )
    assert (
        count_shuffles_with_column("search_text", plans)
        == count_shuffles_with_column("entry_page", plans)
        == 1
    )


def test_visitor_key_lookup_splits_skewed_partitions_and_keys_all_rows(spark):
    searches = spark.range(4000).selectExpr(
        "string(if(id < 2000, 0, id % 199)) AS visitor_id",
        "timestamp_seconds(id) AS date_time",
        "if(id % 2 = 0, DATE '2021-03-01', NULL) AS date",
        "'s-1.json' AS source_file",
    )
    visitors = spark.range(199).selectExpr(
        "string(id) AS visitor_id", "id AS visitorkey"
    )
    visitor_day_counts = searches.groupBy("visitor_id", "date").count()
    date_counts = searches.groupBy("date").count()
    sizes = FeedSizes(
        visitor_day_counts,
        date_counts,
        4000,
        visitor_day_counts.agg(F.max("count")).first()[0],
    )
    keyed_df = add_visitor_key_by_date(
        searches, visitors, "date_time", sizes, slice_rows=200
    )
    assert rows(keyed_df) == rows(
        searches.withColumn("key", F.col("visitor_id").cast("long"))
    )
    assert max(rows(keyed_df.select(F.spark_partition_id())).values()) < 700


def test_import_raw_shuffles_only_when_batches_span_partitions(spark, tmp_path):
    for batch_expr, expected_shuffles in [("id div 100", 0), ("id % 8", 1)]:
        searches = spark.range(0, 800, 1, 8).selectExpr(
            *(f"string(id) AS {field}" for field in SEARCHES.fields),
            f"concat('s-', {batch_expr}, '.json') AS source_file",
        )
        lake = Lake(spark, str(tmp_path / str(expected_shuffles)))
        with written_plans() as plans:
            lake.import_raw(raw(spark) | {SEARCHES: searches})
        assert count_shuffles_with_column("search_text", plans) == expected_shuffles
        assert len(data_files(tmp_path / str(expected_shuffles))) == 8
        assert rows(lake.raw[SEARCHES].read().select(searches.columns)) == rows(
            searches
        )
