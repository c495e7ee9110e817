"""Approximate queries, each paired with reference SQL for the exact values."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.analytics import estimates
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.session import new_work_folder
from trailhouse.sources.parquet import store_table
from trailhouse.sources.tables import read_clean_feeds


def approx_searchers_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct searchers per country and month."""
    return estimates.searchers_by_country(*read_clean_feeds(spark, tables))


EXACT_SEARCHERS_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT date_trunc('month', date)::DATE AS month, country, count(DISTINCT visitor_id) AS searchers
FROM searches
LEFT JOIN (SELECT * FROM visits SEMI JOIN places USING (visitor_id, visit_start))
    USING (visitor_id, date)
WHERE date IS NOT NULL GROUP BY ALL
"""


def approx_reach_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Write a sketch per feed and day, then merge them to estimate distinct visitors per period."""
    sketches = estimates.daily_sketches(*read_clean_feeds(spark, tables))
    return estimates.reach_rollup(
        store_table(sketches, new_work_folder(spark, "sketches"))
    )


EXACT_REACH_SQL = f"""{WITH_CLEAN_FEEDS}, audiences AS (
    SELECT unnest([feed, 'either']) AS audience, visitor_id, date FROM events WHERE date IS NOT NULL
), periods AS (
    SELECT audience, visitor_id, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([date, date_trunc('week', date), date_trunc('month', date), NULL])::DATE
               AS period_start
    FROM audiences
)
SELECT audience, grain, period_start, count(DISTINCT visitor_id) AS reach FROM periods GROUP BY ALL
"""


def approx_search_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily quantiles of the delay between a visitor's first visit and first search."""
    return estimates.search_delay_quantiles(*read_clean_feeds(spark, tables))


SORTED_SEARCH_DELAYS_SQL = f"""{WITH_CLEAN_FEEDS}, delays AS (
    SELECT date, epoch_ms(min(time) FILTER (feed = 'searches'))
                 - epoch_ms(min(time) FILTER (feed = 'visitors')) AS delay
    FROM events GROUP BY visitor_id, date
)
SELECT date, list(delay ORDER BY delay) AS delays FROM delays WHERE delay IS NOT NULL GROUP BY date
"""


def sampled_report(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate searches per country from a 10% sample."""
    return estimates.sampled_searches_by_country(*read_clean_feeds(spark, tables))


EXACT_COUNTRY_SEARCHES_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT country, sum(weight)::BIGINT AS searches
FROM (SELECT country, 1 AS weight FROM searches LEFT JOIN places USING (visitor_id, date)
      UNION ALL SELECT country, 0 FROM visits
      UNION ALL SELECT NULL, 0)
GROUP BY country
"""
