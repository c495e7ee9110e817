"""Readers for the exported tables used by the named queries, each stored at ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import FEEDS, SEARCHES, VISITORS, Feed
from trailhouse.operators.cleaning import clean

SCHEMAS = {
    "raw_visitors": VISITORS.raw_schema,
    "raw_searches": SEARCHES.raw_schema,
    "landing_lines": "line_id bigint, folder string, file_name string, line_text string",
    "feed_files": "file_name string, folder string, modified_at timestamp",
    "stored_visitor_dim": "visitor_id string, visitorkey bigint, inferred boolean",
    "stored_date_dim": "calendar_date date, datekey bigint",
    "partner_visitors": VISITORS.raw_schema,
    "partner_searches": SEARCHES.raw_schema,
    "visitor_labels": "visitor_id string, automated boolean",
}


def read_table(spark: SparkSession, tables_path: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_path}/{name}.parquet")


def read_date_dimension(spark: SparkSession, tables_path: str) -> DataFrame:
    """Read the exported date dimension using the warehouse's column names."""
    return read_table(spark, tables_path, "stored_date_dim").withColumnRenamed(
        "calendar_date", "date"
    )


def read_raw_feed(spark: SparkSession, tables_path: str, feed: Feed) -> DataFrame:
    """Read the raw table for one feed."""
    return read_table(spark, tables_path, f"raw_{feed.name}")


def read_raw_feeds(spark: SparkSession, tables_path: str) -> dict[Feed, DataFrame]:
    """Read the raw tables for both feeds."""
    return {feed: read_raw_feed(spark, tables_path, feed) for feed in FEEDS}


def read_clean_feed(spark: SparkSession, tables_path: str, feed: Feed) -> DataFrame:
    """Read and clean one feed."""
    return clean(feed, read_raw_feed(spark, tables_path, feed))


def read_clean_feeds(
    spark: SparkSession, tables_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned visits and searches."""
    return read_clean_feed(spark, tables_path, VISITORS), read_clean_feed(
        spark, tables_path, SEARCHES
    )
