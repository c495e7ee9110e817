"""Audits of how cleaning affects raw values, and detection of duplicate or invalid rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import VISITORS, Feed, FeedFrames, union_feeds
from trailhouse.functions.casts import lenient_boolean, lenient_int
from trailhouse.functions.filenames import batch_token
from trailhouse.functions.identifiers import normalize_id
from trailhouse.functions.times import has_short_year, search_date, visit_date


class _CleaningRule(NamedTuple):
    """A column's parser, and a predicate for raw values that must be repaired to be accepted."""

    parse: Callable[[Column], Column]
    needs_repair: Callable[[Column], Column] = lambda raw_value: F.lit(False)


_CLEANING_RULES = {
    "visitor_id": _CleaningRule(
        normalize_id, lambda raw_value: normalize_id(raw_value) != raw_value
    ),
    "visit_start": _CleaningRule(visit_date, has_short_year),
    "hits_avg": _CleaningRule(lenient_int, lambda raw_value: raw_value.contains(".")),
    "logged_in": _CleaningRule(lenient_boolean),
    "visits": _CleaningRule(lenient_int, lambda raw_value: raw_value.contains(".")),
    "date_time": _CleaningRule(search_date),
}


def audit_cleaning(raw_feeds: FeedFrames) -> DataFrame:
    """Count missing, rejected and repaired values per feed, batch and cleaned column."""
    return union_feeds({feed: _audit_feed(feed, df) for feed, df in raw_feeds.items()})


def profile_rejected_patterns(raw_feeds: FeedFrames) -> DataFrame:
    """Group each column's rejected values by pattern to help the producer find the root cause.

    A ``pattern`` is a value with every digit replaced by 9. Each is reported with its row count,
    file count and minimum value as an ``example``.
    """
    value = F.col("value")
    return (
        union_feeds(
            {feed: _get_rejected_values(feed, df) for feed, df in raw_feeds.items()}
        )
        .groupBy(
            "feed", "column_name", F.regexp_replace(value, r"\d", "9").alias("pattern")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
            F.min(value).alias("example"),
        )
    )


def rejection_reason(feed: Feed) -> Column:
    """Return a raw row's rejection reason, or null if its visitor id and timestamp are valid."""
    raw_time = F.col(feed.time_column)
    return (
        F.when(normalize_id(F.col("visitor_id"), missing="") == "", "missing_id")
        .when(raw_time.isNull(), "missing_time")
        .when(_CLEANING_RULES[feed.time_column].parse(raw_time).isNull(), "bad_time")
    )


def deduplicate_visits(raw_visits: DataFrame) -> DataFrame:
    """Deduplicate raw visits, adding ``first_file`` and the ``copies`` and ``files`` counts."""
    return raw_visits.groupBy(*VISITORS.fields).agg(
        F.min("source_file").alias("first_file"),
        F.count("*").alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )


def deduplicate_feeds(raw_feeds: FeedFrames) -> dict[Feed, DataFrame]:
    """Return each feed's distinct raw rows, regardless of source file."""
    return {feed: df.select(*feed.fields).distinct() for feed, df in raw_feeds.items()}


def _get_rejected_values(feed: Feed, df: DataFrame) -> DataFrame:
    rejected_structs = [
        F.when(
            _cleaning_outcome(F.col(name), _CLEANING_RULES[name]) == "rejected",
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")),
        )
        for name in feed.fields
        if name in _CLEANING_RULES
    ]
    return df.select("source_file", F.inline(F.array(*rejected_structs))).dropna(
        subset="value"
    )


def _audit_feed(feed: Feed, df: DataFrame) -> DataFrame:
    audited_columns = [name for name in feed.fields if name in _CLEANING_RULES]
    outcomes = df.select(
        batch_token(F.col("source_file")).alias("batch_ts"),
        *(
            _cleaning_outcome(F.col(name), _CLEANING_RULES[name]).alias(name)
            for name in audited_columns
        ),
    )
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.col(name) == outcome).alias(outcome)
                for outcome in ("missing", "rejected", "repaired")
            ),
        )
        for name in audited_columns
    ]
    batch_counts = outcomes.groupBy("batch_ts").agg(
        F.array(*count_structs).alias("tallies")
    )
    return batch_counts.select("batch_ts", F.inline("tallies"))


def _cleaning_outcome(raw_value: Column, rule: _CleaningRule) -> Column:
    return (
        F.when(raw_value.isNull(), "missing")
        .when(rule.parse(raw_value).isNull(), "rejected")
        .when(rule.needs_repair(raw_value), "repaired")
    )
