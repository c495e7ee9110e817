"""Rollups, rankings, trends and alerts derived from the daily search report."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.analytics import trends
from trailhouse.feeds import VISITORS
from trailhouse.operators.dimensions import get_observed_dates
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.queries.reports import searches_by_location
from trailhouse.session import cut_lineage
from trailhouse.sources.tables import read_clean_feed

_WITH_COUNTRY_DAYS = f"""{WITH_CLEAN_FEEDS}, days AS (
    SELECT date, country, sum(count)::BIGINT AS searches
    FROM report WHERE date IS NOT NULL GROUP BY ALL
)"""


def report_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the report by month, with country and month subtotals and a grand total."""
    return trends.monthly_rollup(searches_by_location(spark, tables))


REPORT_ROLLUP_SQL = f"""{WITH_CLEAN_FEEDS}, monthly AS (
    SELECT *, date_trunc('month', date)::DATE AS month FROM report
)
SELECT 'region' AS level, month, country, region, sum(count)::BIGINT AS count
FROM monthly GROUP BY ALL
UNION ALL SELECT 'country', month, country, NULL, sum(count)::BIGINT FROM monthly GROUP BY 2, 3
UNION ALL SELECT 'month', month, NULL, NULL, sum(count)::BIGINT FROM monthly GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, coalesce(sum(count), 0)::BIGINT FROM monthly
"""


def top_regions_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three regions by search count for each country and day."""
    return trends.top_regions(searches_by_location(spark, tables))


TOP_REGIONS_DAILY_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT date, country,
       row_number() OVER (PARTITION BY date, country ORDER BY count DESC, region)::INT AS position,
       region, count, count / sum(count) OVER (PARTITION BY date, country) AS share
FROM report WHERE date IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL
QUALIFY position <= 3
"""


def country_search_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily searches per country with 7-day and running totals and week-over-week growth."""
    return trends.country_trend(searches_by_location(spark, tables))


COUNTRY_SEARCH_TREND_SQL = f"""{_WITH_COUNTRY_DAYS}
SELECT d.date, d.country, d.searches,
       sum(e.searches) FILTER (e.date > d.date - 7)::BIGINT AS searches_7d,
       coalesce(max(e.searches) FILTER (e.date = d.date - 7), 0) AS week_before,
       d.searches / nullif(week_before, 0) - 1 AS growth, sum(e.searches)::BIGINT AS running_total
FROM days d JOIN days e ON e.country IS NOT DISTINCT FROM d.country AND e.date <= d.date
GROUP BY d.date, d.country, d.searches
"""


def search_volume_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect spikes and drops in each country's daily search volume relative to prior weeks."""
    report = cut_lineage(searches_by_location(spark, tables))
    # The report already contains every search date, so only visits need a second scan.
    return trends.volume_alerts(
        report, get_observed_dates(read_clean_feed(spark, tables, VISITORS), report)
    )


SEARCH_VOLUME_ALERTS_SQL = f"""{_WITH_COUNTRY_DAYS}, observed AS (
    SELECT DISTINCT date FROM events WHERE date IS NOT NULL
), compared AS (
    SELECT o.date, d.country, coalesce(max(searches) FILTER (d.date = o.date), 0) AS searches,
           sum(d.searches) FILTER (d.date < o.date) / 4 AS baseline
    FROM observed o JOIN days d ON o.date - d.date IN (0, 7, 14, 21, 28)
    WHERE (SELECT count(*) FROM observed p WHERE o.date - p.date IN (7, 14, 21, 28)) = 4
    GROUP BY o.date, d.country
)
SELECT *, CASE WHEN searches > baseline THEN 'spike' ELSE 'drop' END AS alert
FROM compared WHERE baseline >= 5 AND searches NOT BETWEEN baseline / 2 AND baseline * 2
"""
