"""Parse raw columns into typed values. No rows are dropped, and other columns pass through."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, Feed, FeedFrames
from trailhouse.functions import times
from trailhouse.functions.casts import lenient_boolean, lenient_int
from trailhouse.functions.identifiers import MISSING_ID, normalize_id


def clean_visitors(raw: DataFrame, missing_id: str = MISSING_ID) -> DataFrame:
    """Normalise ids, parse times, numbers and flags, and add ``date``. Bad values become null."""
    return raw.withColumns(
        {
            "visitor_id": normalize_id(F.col("visitor_id"), missing_id),
            "visit_start": times.visit_time(F.col("visit_start")),
            "hits_avg": lenient_int(F.col("hits_avg")),
            "logged_in": lenient_boolean(F.col("logged_in")),
            "visits": lenient_int(F.col("visits")),
            "date": times.visit_date(F.col("visit_start")),
        }
    )


def clean_searches(raw: DataFrame, missing_id: str = MISSING_ID) -> DataFrame:
    """Normalise ids, parse the timestamp and add ``date``. Invalid timestamps become null."""
    return raw.withColumns(
        {
            "visitor_id": normalize_id(F.col("visitor_id"), missing_id),
            "date_time": times.search_time(F.col("date_time")),
            "date": times.search_date(F.col("date_time")),
        }
    )


def clean(feed: Feed, raw: DataFrame) -> DataFrame:
    """Clean the rows of either feed."""
    return {VISITORS: clean_visitors, SEARCHES: clean_searches}[feed](raw)


def clean_both_feeds(raw: FeedFrames) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned visits and the cleaned searches."""
    return clean_visitors(raw[VISITORS]), clean_searches(raw[SEARCHES])


def clean_for_dates(
    feed: Feed, raw: DataFrame, dates: Collection[dt.date | None]
) -> DataFrame:
    """Return cleaned rows for the given event dates; None selects rows with no valid timestamp.

    A valid timestamp starts with its date, so rows are prefiltered on the raw string. That filter
    is pushed down to Parquet statistics, so other dates are skipped without being parsed.
    """
    date_filter = times.is_in_dates(F.col("date"), dates)
    if None in dates:
        return clean(feed, raw).filter(date_filter)
    prefixes = sorted(day.isoformat() for day in dates)
    if feed == VISITORS:
        prefixes += [prefix.removeprefix(times.CENTURY) for prefix in prefixes]
    raw_time = F.col(feed.time_column)
    return clean(
        feed, raw.filter(_any_of([raw_time.startswith(prefix) for prefix in prefixes]))
    ).filter(date_filter)


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
