"""Machine learning queries, with reference SQL for the columns that don't depend on training."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import FEEDS
from trailhouse.models.automation import report_without_automated, score_visitors
from trailhouse.models.forecast import forecast_searches
from trailhouse.models.labelled_machines import classify_visitors
from trailhouse.models.return_visits import predict_returns
from trailhouse.models.search_location import impute_countries
from trailhouse.models.segments import segment_visitors
from trailhouse.operators.cleaning import clean
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS, with_clean_feeds
from trailhouse.queries.reports import searches_by_location
from trailhouse.sources.tables import read_clean_feeds, read_table

FORECAST_START = dt.date(2021, 5, 3)
RETURN_CUT_OFF = dt.date(2021, 4, 26)


def visitor_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster visitors into four segments by visits, searches, page hits and login rate."""
    return segment_visitors(*read_clean_feeds(spark, tables))


VISITOR_BEHAVIOUR_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT visitor_id, count(*) AS visit_rows,
       (SELECT count(*) FROM searches s WHERE s.visitor_id = v.visitor_id) AS search_rows,
       greatest(avg(hits_avg), 0) AS mean_hits,
       count(*) FILTER (logged_in) / count(*) AS login_share
FROM visits v WHERE visitor_id NOT IN ('na', '') GROUP BY visitor_id
"""


def search_volume_forecast(
    spark: SparkSession, tables: str, start: dt.date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual search counts per country for the week beginning on ``start``."""
    return forecast_searches(searches_by_location(spark, tables), start)


FORECAST_WEEK_ACTUALS_SQL = f"""{WITH_CLEAN_FEEDS}, week AS (
    SELECT country, DATE '{FORECAST_START}' + unnest(range(7))::INT AS date
    FROM report WHERE country IS NOT NULL AND report.date < DATE '{FORECAST_START}'
    GROUP BY country
)
SELECT country, date, coalesce(sum(count), 0)::BIGINT AS actual
FROM week LEFT JOIN report USING (country, date) GROUP BY ALL
"""


def return_visit_model(
    spark: SparkSession, tables: str, cutoff_date: dt.date = RETURN_CUT_OFF
) -> DataFrame:
    """Predict the two-week return probability of each visitor seen before ``cutoff_date``."""
    return predict_returns(*read_clean_feeds(spark, tables), cutoff_date)


RETURN_OUTCOMES_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT visitor_id, (-max(day) FILTER (day < 0))::INT AS idle_days,
       bool_or(day BETWEEN 0 AND 13) AS returned
FROM (SELECT visitor_id, date - DATE '{RETURN_CUT_OFF}' AS day FROM visits)
WHERE visitor_id NOT IN ('na', '') GROUP BY visitor_id HAVING min(day) < 0
"""


def impute_search_location(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the country for each visitor and search date from the visitor's other days."""
    return impute_countries(*read_clean_feeds(spark, tables))


SEARCH_DAY_COUNTRIES_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT DISTINCT visitor_id, date, country AS actual_country
FROM searches LEFT JOIN places USING (visitor_id, date)
WHERE visitor_id NOT IN ('na', '') AND date IS NOT NULL
"""


def detect_automated_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Score each visitor for bot-like behaviour based on volume, timing and page hits."""
    return score_visitors(*read_clean_feeds(spark, tables))


def classify_partner_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the partner site's labelled IDs and predict each visitor's bot probability."""
    feeds = [
        clean(feed, read_table(spark, tables, f"partner_{feed.name}")) for feed in FEEDS
    ]
    return classify_visitors(*feeds, read_table(spark, tables, "visitor_labels"))


PARTNER_LABELS_SQL = f"""{with_clean_feeds("partner_visitors", "partner_searches")}
SELECT DISTINCT visitor_id, automated AS label
FROM events LEFT JOIN visitor_labels USING (visitor_id)
"""


def report_without_crawlers(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily search report, excluding searches by automated visitors."""
    return report_without_automated(*read_clean_feeds(spark, tables))
