"""Queries for the daily search report, its detail rows and its variants."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import VISITORS
from trailhouse.operators import attribution, reports
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.session import new_work_folder
from trailhouse.sources.report_csv import read_report, write_report
from trailhouse.sources.tables import read_clean_feed, read_clean_feeds, read_raw_feeds

# Default dates for spot checks.
SPOT_CHECK_DATES = (
    "2021-01-27",
    "2021-03-05",
    "2021-04-12",
    "2021-05-02",
    "2021-05-08",
)


def searches_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Count searches by date, country and region, joining on natural keys. Writes no output."""
    return reports.build_daily_search_report(*read_clean_feeds(spark, tables))


def daily_search_report(
    spark: SparkSession, tables: str, result: str | None = None
) -> DataFrame:
    """Write the daily report as CSV to the ``result`` path and read it back."""
    result = result or new_work_folder(spark, "report")
    write_report(searches_by_location(spark, tables), result)
    return read_report(spark, result)


DAILY_SEARCH_REPORT_SQL = f"{WITH_CLEAN_FEEDS} SELECT * FROM report"


def report_for_dates(
    spark: SparkSession, tables: str, dates: str | Collection[str] = SPOT_CHECK_DATES
) -> DataFrame:
    """Build the daily report for one or more dates in yyyy-MM-dd format."""
    days = [
        dt.date.fromisoformat(day)
        for day in ([dates] if isinstance(dates, str) else dates)
    ]
    return reports.build_report_for_dates(read_raw_feeds(spark, tables), days)


REPORT_FOR_DATES_SQL = (
    f"{WITH_CLEAN_FEEDS} SELECT * FROM report WHERE date IN {SPOT_CHECK_DATES}"
)


def report_preview(
    spark: SparkSession, tables: str, dates: str | Collection[str] = SPOT_CHECK_DATES
) -> DataFrame:
    """Return the first 20 rows of :func:`report_for_dates`."""
    return reports.preview(report_for_dates(spark, tables, dates))


REPORT_PREVIEW_SQL = f"""{REPORT_FOR_DATES_SQL}
ORDER BY date, count DESC, country NULLS FIRST, region NULLS FIRST LIMIT 20
"""


def last_visit_time(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest visit start time per visitor and day."""
    return attribution.get_last_visit_times(read_clean_feed(spark, tables, VISITORS))


LAST_VISIT_TIME_SQL = (
    f"{WITH_CLEAN_FEEDS} SELECT visitor_id, date, visit_start FROM places"
)


def latest_visit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest visit and its location per visitor and day, keeping ties."""
    return attribution.get_latest_visits(read_clean_feed(spark, tables, VISITORS))


LATEST_VISIT_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT visitor_id, date, visit_start AS date_time, country, region
FROM visits SEMI JOIN places USING (visitor_id, visit_start)
"""


def attributed_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily report's detail rows: each search joined to its attributed visit."""
    return attribution.attribute_searches(*read_clean_feeds(spark, tables))


ATTRIBUTED_SEARCHES_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT s.visitor_id, s.date_time, s.date, s.search_text, v.visit_start, v.country, v.region
FROM searches s
LEFT JOIN (SELECT * FROM visits SEMI JOIN places USING (visitor_id, visit_start)) v
       ON v.visitor_id = s.visitor_id AND v.date = s.date
"""


def report_single_location(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily report, breaking visit ties so each search is counted exactly once."""
    return reports.build_daily_search_report(
        *read_clean_feeds(spark, tables), ties="one"
    )


REPORT_SINGLE_LOCATION_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT date, country, region, count(*) AS count
FROM searches LEFT JOIN places USING (visitor_id, date) GROUP BY ALL
"""


def report_last_known_location(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily report, forward-filling each visitor's location on days with no visit."""
    return reports.report_last_known_location(*read_clean_feeds(spark, tables))


REPORT_LAST_KNOWN_LOCATION_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT s.date, p.country, p.region,
       CASE WHEN p.date = s.date THEN 'same_day'
            WHEN p.date < s.date THEN 'earlier_day' ELSE 'none' END AS basis,
       count(*) AS count
FROM searches s ASOF LEFT JOIN places p ON p.visitor_id = s.visitor_id AND p.date <= s.date
GROUP BY ALL
"""


def report_at_search_time(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily report using each visitor's last known location as of the search time."""
    return reports.report_at_search_time(*read_clean_feeds(spark, tables))


REPORT_AT_SEARCH_TIME_SQL = f"""{WITH_CLEAN_FEEDS}, moments AS (
    SELECT * FROM visits WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id, visit_start ORDER BY country NULLS LAST, region NULLS LAST) = 1
)
SELECT s.date, m.country, m.region, count(*) AS count
FROM searches s
ASOF LEFT JOIN moments m ON m.visitor_id = s.visitor_id AND m.visit_start <= s.date_time
GROUP BY ALL
"""
