"""Search counts per date, country and region, under several location attribution rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, FeedFrames
from trailhouse.functions.places import PLACE_COLUMNS, place_sort_key
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    get_daily_locations,
    filter_valid_dates,
    join_daily_summaries,
    count_latest_visits,
    count_searches_per_day,
)
from trailhouse.operators.cleaning import clean_for_dates

REPORT_KEY = ("date", *PLACE_COLUMNS)
REPORT_SCHEMA = "date date, country string, region string, count bigint"
PREVIEW_ROWS = 20


def build_daily_search_report(
    visits: DataFrame,
    searches: DataFrame,
    ties: Literal["all", "one"] = "all",
    keys: Sequence[str] = VISITOR_DAY_KEYS,
) -> DataFrame:
    """Count searches by the location of their visitor's latest visit on the same day.

    With ``ties="all"`` a search counts once for every visit row tied for latest; with ``"one"``
    it counts exactly once. Searches without a visit that day count under a null location. ``keys``
    are the natural or surrogate key columns that identify a visitor and day.
    """
    if ties == "all":
        latest_visits = count_latest_visits(visits, keys)
    elif ties == "one":
        latest_visits = get_daily_locations(visits, keys).withColumn("copies", F.lit(1))
    else:
        raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")
    return count_by_location(
        count_searches_per_day(searches, keys), latest_visits, keys
    )


def count_by_location(
    search_counts: DataFrame,
    latest_visits: DataFrame,
    keys: Sequence[str] = VISITOR_DAY_KEYS,
    group_by: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Build the report from daily summaries, weighting ``searches`` by a location's ``copies``."""
    weighted_count = F.col("searches") * F.coalesce("copies", F.lit(1))
    joined = join_daily_summaries(search_counts, latest_visits, "left", keys)
    return joined.groupBy(*group_by).agg(F.sum(weighted_count).alias("count"))


def build_report_for_dates(
    raw: FeedFrames, dates: Collection[dt.date | None]
) -> DataFrame:
    """Build the daily report for the given dates, using only their raw rows."""
    visits = clean_for_dates(
        VISITORS, raw[VISITORS], [day for day in dates if day is not None]
    )
    return build_daily_search_report(
        visits, clean_for_dates(SEARCHES, raw[SEARCHES], dates)
    )


def build_undated_report(search_counts: DataFrame) -> DataFrame:
    """Build the report row for the null date, if any, from the search ``row_count`` per ``date``.

    An undated search never has a location, so neither feed has to be read.
    """
    null_location = [F.lit(None).cast("string").alias(name) for name in PLACE_COLUMNS]
    undated = search_counts.filter(F.col("date").isNull())
    return undated.groupBy("date", *null_location).agg(
        F.sum("row_count").alias("count")
    )


def preview(report: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of a report, ordered by date and then by descending count."""
    return report.orderBy(
        F.asc_nulls_last("date"), F.desc("count"), *PLACE_COLUMNS
    ).limit(num_rows)


def report_last_known_location(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Build the report, forward-filling each visitor's location to days without a visit.

    ``basis`` is ``same_day``, ``earlier_day`` or ``none``. Every search counts once. The window
    runs over a visitor's days, not their raw rows, so the date range bounds its size.
    """
    locations = get_daily_locations(visits).select(
        *VISITOR_DAY_KEYS, F.struct(*PLACE_COLUMNS).alias("place")
    )
    days = join_daily_summaries(count_searches_per_day(searches), locations, "full")
    # Undated searches sort first so that no location is forward-filled into them.
    window = Window.partitionBy("visitor_id").orderBy(F.asc_nulls_first("date"))
    filled = days.withColumn("known", F.last("place", ignorenulls=True).over(window))
    basis = (
        F.when(F.col("place").isNotNull(), "same_day")
        .when(F.col("known").isNotNull(), "earlier_day")
        .otherwise("none")
    )
    return (
        filled.filter(F.col("searches").isNotNull())
        .groupBy("date", "known.country", "known.region", basis.alias("basis"))
        .agg(F.sum("searches").alias("count"))
    )


def report_at_search_time(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Build the report, attributing each search to the last visit that began at or before it.

    This as-of join runs in two steps so that no task has to sort a crawler's whole history. Visits
    begin on whole seconds, so both feeds aggregate to at most 86,400 rows per visitor and day, and
    locations are forward-filled within each day. Each day is then reduced to its distinct
    locations, and searches before the day's first visit take the last location of an earlier day.
    """
    visit_locations = (
        filter_valid_dates(visits)
        .groupBy(*VISITOR_DAY_KEYS, F.unix_seconds("visit_start").alias("second"))
        .agg(F.min(place_sort_key()).alias("place"))
    )
    search_counts = searches.groupBy(
        *VISITOR_DAY_KEYS, F.unix_seconds("date_time").alias("second")
    ).agg(F.count("*").alias("searches"))
    events = visit_locations.unionByName(search_counts, allowMissingColumns=True)
    daily_location_counts = (
        _forward_fill_location(events, VISITOR_DAY_KEYS)
        .groupBy(*VISITOR_DAY_KEYS, "place")
        .agg(F.max("second").alias("second"), F.sum("searches").alias("searches"))
    )
    return (
        _forward_fill_location(daily_location_counts, ["visitor_id"])
        .filter(F.col("searches") > 0)
        .groupBy("date", "place.country", "place.region")
        .agg(F.sum("searches").alias("count"))
    )


def _forward_fill_location(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Fill ``place`` with the last non-null value at or before each row's ``second``."""
    window = Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_first("second"))
    return df.withColumn("place", F.last("place", ignorenulls=True).over(window))
