"""Resolve each visitor's daily location and attribute that day's searches to it.

A search is attributed to its visitor's latest visit on the same date, even if that visit began
after the search. Visits can tie for latest, and the feed can contain duplicate visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.places import PLACE_COLUMNS, latest_place
from trailhouse.operators.joins import repeat_rows, salted_left_join

VISITOR_DAY_KEYS = ("visitor_id", "date")
# The same grain in the star schema. The date is included alongside its surrogate key.
VISITOR_DAY_SURROGATE_KEYS = ("visitorkey", "datekey", "date")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a valid timestamp."""
    return df.filter(F.col("date").isNotNull())


def count_searches_per_day(
    searches: DataFrame, keys: Sequence[str] = VISITOR_DAY_KEYS
) -> DataFrame:
    """Count ``searches`` per visitor and day, including the null date.

    Aggregating before any join reduces a crawler to one row per day within each input split.
    """
    return searches.groupBy(*keys).agg(F.count("*").alias("searches"))


def join_daily_summaries(
    left: DataFrame, right: DataFrame, how: str, keys: Sequence[str] = VISITOR_DAY_KEYS
) -> DataFrame:
    """Sort-merge join two visitor-day summaries, reusing their existing partitioning.

    Both are already partitioned by ``keys``, so the join needs no shuffle. Without the hint, Spark
    may broadcast one side because compressed files make it underestimate the size.
    """
    return left.join(right.hint("merge"), list(keys), how)


def get_last_visit_times(visits: DataFrame) -> DataFrame:
    """Return the latest ``visit_start`` for each visitor and day."""
    return (
        filter_valid_dates(visits)
        .groupBy(*VISITOR_DAY_KEYS)
        .agg(F.max("visit_start").alias("visit_start"))
    )


def count_latest_visits(
    visits: DataFrame,
    keys: Sequence[str] = VISITOR_DAY_KEYS,
    weight: Column | None = None,
) -> DataFrame:
    """Count the rows tied for a visitor's latest visit of each day, per location, as ``copies``.

    Duplicates are aggregated before ranking, and Spark drops all but the top-ranked rows before
    the window's shuffle, so a task only receives a visitor's tied locations. To combine earlier
    results, pass their union with ``copies`` as the ``weight``.
    """
    visit_count = F.count("*") if weight is None else F.sum(weight)
    recency_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc("visit_start"))
    )
    return (
        filter_valid_dates(visits)
        .groupBy(*keys, "visit_start", *PLACE_COLUMNS)
        .agg(visit_count.alias("copies"))
        .withColumn("recency", recency_rank)
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return each visitor-day's latest visits, ties included, with the start as ``date_time``."""
    latest_visits = count_latest_visits(visits).withColumnRenamed(
        "visit_start", "date_time"
    )
    return repeat_rows(latest_visits, "copies", spread=True)


def get_daily_locations(
    visits: DataFrame, keys: Sequence[str] = VISITOR_DAY_KEYS
) -> DataFrame:
    """Return one location for each visitor and day, with the day's ``visit_rows``.

    The latest visit is used. Ties are broken by country, then region, ascending with nulls last.
    """
    return (
        filter_valid_dates(visits)
        .groupBy(*keys)
        .agg(
            latest_place(F.col("visit_start")).alias("place"),
            F.count("*").alias("visit_rows"),
        )
        .select(*keys, "place.country", "place.region", "visit_rows")
    )


def attribute_searches(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search once per visit tied for latest, or once with nulls if unmatched."""
    details = searches.select("visitor_id", "date_time", "date", "search_text")
    joined = salted_left_join(
        details, count_latest_visits(visits), VISITOR_DAY_KEYS, "date_time"
    )
    attributed = joined.select(
        *details.columns, "visit_start", *PLACE_COLUMNS, "copies"
    ).fillna({"copies": 1})
    return repeat_rows(attributed, "copies")


def summarise_visitor_days(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the row counts and location, if any, for each visitor and date in either feed."""
    search_counts = count_searches_per_day(
        filter_valid_dates(searches)
    ).withColumnRenamed("searches", "search_rows")
    return (
        join_daily_summaries(get_daily_locations(visits), search_counts, "full")
        .fillna({"visit_rows": 0, "search_rows": 0})
        .select(*VISITOR_DAY_KEYS, "visit_rows", "search_rows", *PLACE_COLUMNS)
    )
