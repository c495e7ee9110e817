"""Visitor engagement metrics and search sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.times import time_slot
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    get_daily_locations,
    filter_valid_dates,
    join_daily_summaries,
    count_searches_per_day,
)
from trailhouse.operators.joins import null_safe_join
from trailhouse.operators.reports import REPORT_KEY

SESSION_GAP_MINUTES = 30


def search_rate_by_location(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute the fraction of visitors who searched, by date and attributed location."""
    return (
        join_daily_summaries(
            get_daily_locations(visits), count_searches_per_day(searches), "left"
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("visitors"),
            F.count("searches").alias("searchers"),
            F.zeroifnull(F.sum("searches")).alias("searches"),
        )
        .withColumn("search_rate", F.col("searchers") / F.col("visitors"))
    )


def engagement_by_login(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate engagement metrics by country and login status.

    Metrics cover visits, distinct visitors, page hits and visits with a same-day search.
    """
    group_cols = ("country", "logged_in")
    row_count = F.col("count")
    visit_counts = (
        join_daily_summaries(
            visits.groupBy(*group_cols, *VISITOR_DAY_KEYS).count(),
            count_searches_per_day(searches),
            "left",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(row_count).alias("visit_rows"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.sum(F.when(F.col("searches") > 0, row_count).otherwise(0)).alias(
                "searched_rows"
            ),
        )
    )
    return null_safe_join(
        visit_counts, _compute_means_and_median(visits, group_cols), group_cols, "inner"
    ).select(
        *group_cols,
        "visit_rows",
        "visitors",
        "mean_hits",
        "median_hits",
        "mean_visits",
        "searched_rows"
    )


def search_sessions(
    searches: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each visitor's searches, splitting on gaps longer than ``gap_minutes``.

    Searches in the same ``gap_minutes``-wide time bucket always share a session, so each bucket
    is pre-aggregated to its first and last timestamps before the shuffle. With the default gap,
    even a continuously active crawler produces only 48 rows per day.
    """
    gap_seconds = 60 * gap_minutes
    time_buckets = (
        filter_valid_dates(searches)
        .groupBy("visitor_id", time_slot(F.col("date_time"), gap_seconds))
        .agg(
            F.min("date_time").alias("first"),
            F.max("date_time").alias("last"),
            F.count("*").alias("searches"),
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("first")
    inactivity_ms = _duration_millis(F.lag("last").over(visitor_window), F.col("first"))
    return (
        time_buckets.withColumn("resumes", inactivity_ms > 1000 * gap_seconds)
        .withColumn("session", F.count_if("resumes").over(visitor_window))
        .groupBy("visitor_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("searches").alias("searches"),
            _duration_millis(F.min("first"), F.max("last")).alias("duration_ms"),
        )
        .drop("session")
    )


def _duration_millis(start: Column, end: Column) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def _compute_means_and_median(
    visits: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute means and the exact median from a histogram to avoid collecting a group's rows."""
    histogram = visits.groupBy(*group_cols, "hits_avg").agg(
        F.count("hits_avg").alias("weight"),
        F.sum(F.col("visits").cast("double")).alias("visits_sum"),
        F.count("visits").alias("visits_known"),
    )
    hits = F.col("hits_avg").cast("double")
    weight = F.col("weight")
    group_window = Window.partitionBy(*group_cols)
    cum_weight = F.sum(weight).over(group_window.orderBy("hits_avg"))
    midpoint = F.sum(weight).over(group_window) / 2
    return (
        histogram.withColumn(
            "is_middle", (cum_weight - weight <= midpoint) & (midpoint <= cum_weight)
        )
        .groupBy(*group_cols)
        .agg(
            F.try_divide(F.sum(hits * weight), F.sum(weight)).alias("mean_hits"),
            F.avg(F.when(F.col("is_middle"), hits)).alias("median_hits"),
            F.try_divide(F.sum("visits_sum"), F.sum("visits_known")).alias(
                "mean_visits"
            ),
        )
    )
