"""Audits of late-arriving data and its effect on the dimensions and the report.

A row's arrival date is its batch date, parsed from the source file name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, union_feeds
from trailhouse.functions.filenames import batch_date
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    count_latest_visits,
    count_searches_per_day,
)
from trailhouse.operators.reports import REPORT_KEY, count_by_location


def profile_late_arrivals(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Count rows per feed and event-to-arrival lag in days, with the cumulative share by lag."""
    lag_days = F.datediff(batch_date(F.col("source_file")), "date").alias("lag_days")
    lag_counts = (
        union_feeds({VISITORS: visits, SEARCHES: searches})
        .groupBy("feed", "source_file", "date")
        .count()
        .groupBy("feed", lag_days)
        .agg(F.sum("count").alias("row_count"))
    )
    known_lag_count = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("row_count")))
    feed_window = Window.partitionBy("feed")
    cumulative_window = feed_window.orderBy(F.asc_nulls_first("lag_days"))
    return lag_counts.withColumn(
        "cumulative_share",
        known_lag_count.over(cumulative_window) / known_lag_count.over(feed_window),
    )


def compute_late_member_delays(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return visitors whose searches arrived before any visit, with the delay in days."""
    arrival_date = batch_date(F.col("source_file"))
    first_visits = visits.groupBy("visitor_id").agg(
        F.min(arrival_date).alias("first_visit_batch")
    )
    search_batches = searches.groupBy("visitor_id", arrival_date.alias("batch")).count()
    is_early = F.coalesce(
        F.col("batch") < F.col("first_visit_batch"), F.col("batch").isNotNull()
    )
    return (
        search_batches.join(first_visits.hint("merge"), "visitor_id", "left")
        .filter(is_early)
        .groupBy("visitor_id")
        .agg(
            F.min("batch").alias("first_search_batch"),
            F.min("first_visit_batch").alias("first_visit_batch"),
            F.datediff(F.min("first_visit_batch"), F.min("batch")).alias("wait_days"),
            F.sum("count").alias("early_searches"),
        )
    )


def find_report_restatements(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the report rows whose count changed once late visits and searches were included.

    The initial and final report versions are computed in a single pass over each feed.
    """
    join_keys = ("is_final", *VISITOR_DAY_KEYS)
    report_versions = count_by_location(
        count_searches_per_day(_explode_report_versions(searches), join_keys),
        count_latest_visits(_explode_report_versions(visits), join_keys),
        join_keys,
        group_by=("is_final", *REPORT_KEY),
    )
    is_final = F.col("is_final")
    count = F.col("count")
    return (
        report_versions.groupBy(*REPORT_KEY)
        .agg(
            F.sum(F.when(~is_final, count).otherwise(0)).alias("first_count"),
            F.sum(F.when(is_final, count).otherwise(0)).alias("final_count"),
        )
        .withColumn("difference", F.col("final_count") - F.col("first_count"))
        .filter(F.col("difference") != 0)
    )


def _explode_report_versions(df: DataFrame) -> DataFrame:
    """Emit each row for the final version, and again for the initial one unless it arrived late."""
    is_late = batch_date(F.col("source_file")) > F.col("date")
    is_final_flags = F.when(is_late, F.lit([True])).otherwise(F.lit([True, False]))
    return df.withColumn("is_final", F.explode(is_final_flags))
