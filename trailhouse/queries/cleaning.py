"""Queries for the cleaned feeds and for auditing how cleaning affects raw values."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import SEARCHES, VISITORS, Feed, for_each_feed, union_feeds
from trailhouse.plans.quarantine import quarantine
from trailhouse.quality import values
from trailhouse.queries.common_sql import (
    LOGGED_IN_SQL,
    SEARCH_TIME_SQL,
    VISIT_TIME_SQL,
    WITH_CLEAN_FEEDS,
    batch_token_sql,
    lenient_int_sql,
)
from trailhouse.session import new_work_folder
from trailhouse.sources.tables import read_clean_feed, read_raw_feed, read_raw_feeds


def clean_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Return every visit with a normalised id, typed values and its date."""
    return read_clean_feed(spark, tables, VISITORS)


CLEAN_VISITORS_SQL = f"{WITH_CLEAN_FEEDS} SELECT * FROM visits"


def clean_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Return every search with a normalised id, its parsed timestamp and its date."""
    return read_clean_feed(spark, tables, SEARCHES)


CLEAN_SEARCHES_SQL = f"{WITH_CLEAN_FEEDS} SELECT * FROM searches"


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, repaired and rejected (set to null) values per batch and column."""
    return values.audit_cleaning(read_raw_feeds(spark, tables))


_WITH_CELLS = f"""
WITH cells(feed, source_file, column_name, raw, accepted, altered) AS (
    SELECT 'visitors', source_file, 'visitor_id', visitor_id,
           true, visitor_id <> trim(visitor_id, ' ') FROM raw_visitors
    UNION ALL
    SELECT 'visitors', source_file, 'visit_start', visit_start,
           {VISIT_TIME_SQL} IS NOT NULL, visit_start LIKE '__-%' FROM raw_visitors
    UNION ALL
    SELECT 'visitors', source_file, 'hits_avg', hits_avg,
           {lenient_int_sql("hits_avg")} IS NOT NULL, contains(hits_avg, '.') FROM raw_visitors
    UNION ALL
    SELECT 'visitors', source_file, 'logged_in', logged_in,
           {LOGGED_IN_SQL} IS NOT NULL, false FROM raw_visitors
    UNION ALL
    SELECT 'visitors', source_file, 'visits', visits,
           {lenient_int_sql("visits")} IS NOT NULL, contains(visits, '.') FROM raw_visitors
    UNION ALL
    SELECT 'searches', source_file, 'visitor_id', visitor_id,
           true, visitor_id <> trim(visitor_id, ' ') FROM raw_searches
    UNION ALL
    SELECT 'searches', source_file, 'date_time', date_time,
           {SEARCH_TIME_SQL} IS NOT NULL, false FROM raw_searches
)"""
CLEANING_AUDIT_SQL = f"""{_WITH_CELLS}
SELECT feed, {batch_token_sql()} AS batch_ts, column_name, count(*) AS row_count,
       count(*) FILTER (raw IS NULL) AS missing,
       count(raw) FILTER (NOT accepted) AS rejected,
       count(raw) FILTER (accepted AND altered) AS repaired
FROM cells GROUP BY ALL
"""


def rejected_value_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the patterns of the values that cleaning sets to null, each with an example."""
    return values.profile_rejected_patterns(read_raw_feeds(spark, tables))


REJECTED_VALUE_PATTERNS_SQL = f"""{_WITH_CELLS}
SELECT feed, column_name, translate(raw, '012345678', '999999999') AS pattern,
       count(*) AS row_count, count(DISTINCT source_file) AS files, min(raw) AS example
FROM cells WHERE raw IS NOT NULL AND NOT accepted GROUP BY ALL
"""


def quarantine_bad_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Split both feeds into valid and rejected rows; return the rejected rows with the reason."""
    folder = new_work_folder(spark, "quarantine")

    def quarantine_feed(feed: Feed) -> DataFrame:
        _, rejected_df = quarantine(feed, read_raw_feed(spark, tables, feed), folder)
        return rejected_df.withColumnRenamed(feed.time_column, "raw_time")

    rejected_df = union_feeds(for_each_feed(spark, quarantine_feed))
    return rejected_df.select("feed", "source_file", "visitor_id", "raw_time", "reason")


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT feed, source_file, visitor_id, raw_time,
       CASE WHEN visitor_id IS NULL OR trim(visitor_id, ' ') = '' THEN 'missing_id'
            WHEN raw_time IS NULL THEN 'missing_time'
            WHEN time IS NULL THEN 'bad_time' END AS reason
FROM (SELECT 'visitors' AS feed, source_file, visitor_id, visit_start AS raw_time,
             {VISIT_TIME_SQL} AS time FROM raw_visitors
      UNION ALL
      SELECT 'searches', source_file, visitor_id, date_time, {SEARCH_TIME_SQL} FROM raw_searches)
WHERE reason IS NOT NULL
"""


def drop_resent_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate raw visits, counting the occurrences and source files of each."""
    return values.deduplicate_visits(read_raw_feed(spark, tables, VISITORS))


DROP_RESENT_VISITS_SQL = """
SELECT * EXCLUDE (source_file), min(source_file) AS first_file, count(*) AS copies,
       count(DISTINCT source_file) AS files
FROM raw_visitors GROUP BY ALL
"""
