"""Event time parsing, always in UTC regardless of the session time zone and parser settings.

A regex validates the format and time of day, then a cast rejects invalid calendar dates. Dates
are parsed directly from the string, so jobs that need only the date never build a timestamp.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTURY = "20"

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# Visits are sent as yyyy-MM-dd HH:mm:ss and searches as yyyy-MM-dd'T'HH:mm:ss.SSS'Z'.
_VISIT_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_SEARCH_TIME_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{1,3}}Z\z"


def has_short_year(text: Column) -> Column:
    """Check whether the year (the text before the first dash) has two characters."""
    return F.length(F.substring_index(text, "-", 1)) == 2


def repair_year(text: Column) -> Column:
    """Expand a two-digit year by prefixing ``CENTURY``, so ``99`` becomes 2099."""
    return F.when(has_short_year(text), F.concat(F.lit(CENTURY), text)).otherwise(text)


def visit_time(text: Column) -> Column:
    """Parse a visit start timestamp, returning null if it is invalid."""
    repaired = repair_year(text)
    utc_text = F.concat(repaired, F.lit("Z"))
    return F.when(repaired.rlike(_VISIT_TIME_PATTERN), utc_text.try_cast("timestamp"))


def visit_date(text: Column) -> Column:
    """Parse a visit date, returning null exactly when :func:`visit_time` does."""
    repaired = repair_year(text)
    return F.when(repaired.rlike(_VISIT_TIME_PATTERN), repaired.try_cast("date"))


def search_time(text: Column) -> Column:
    """Parse a search timestamp, returning null if it is invalid."""
    return F.when(text.rlike(_SEARCH_TIME_PATTERN), text.try_cast("timestamp"))


def search_date(text: Column) -> Column:
    """Parse a search date, returning null exactly when :func:`search_time` does."""
    return F.when(text.rlike(_SEARCH_TIME_PATTERN), text.try_cast("date"))


def is_in_dates(date: Column, dates: Collection[dt.date | None]) -> Column:
    """Check whether ``date`` is in ``dates``, where None matches null."""
    is_match = date.isin(
        [F.expr(f"DATE '{day.isoformat()}'") for day in dates if day is not None]
    )
    return is_match | date.isNull() if None in dates else is_match


def time_slot(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
