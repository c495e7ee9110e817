"""Queries for visitor activity, retention, sessions and movement between locations."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.analytics import audience, engagement, locations
from trailhouse.feeds import SEARCHES, VISITORS
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.sources.tables import read_clean_feed, read_clean_feeds


def visitor_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each visitor's full history across both feeds in one row."""
    return audience.visitor_profiles(*read_clean_feeds(spark, tables))


VISITOR_PROFILE_SQL = f"""{WITH_CLEAN_FEEDS}, homes AS (
    SELECT visitor_id, count(*) AS countries, first(country ORDER BY size DESC, country) AS home
    FROM (SELECT visitor_id, country, count(*) AS size FROM visits
          WHERE country IS NOT NULL GROUP BY ALL)
    GROUP BY visitor_id
)
SELECT visitor_id, count(*) FILTER (feed = 'visitors') AS visit_rows,
       count(*) FILTER (feed = 'searches') AS search_rows, min(time) AS first_seen,
       max(time) AS last_seen, count(DISTINCT date) AS active_days,
       coalesce(max(countries), 0) AS countries, max(home) AS home_country,
       visitor_id IN (SELECT visitor_id FROM visits WHERE logged_in) AS ever_logged_in
FROM events LEFT JOIN homes USING (visitor_id) GROUP BY visitor_id
"""


def active_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active visitors, and new visitors, per day."""
    return audience.active_visitors(*read_clean_feeds(spark, tables))


ACTIVE_VISITORS_SQL = f"""{WITH_CLEAN_FEEDS}, active AS (
    SELECT DISTINCT visitor_id, date, min(date) OVER (PARTITION BY visitor_id) AS first_date
    FROM events
)
SELECT d.date, count(DISTINCT visitor_id) FILTER (a.date = d.date) AS active_1d,
       count(DISTINCT visitor_id) FILTER (a.date > d.date - 7) AS active_7d,
       count(DISTINCT visitor_id) AS active_28d,
       count(DISTINCT visitor_id) FILTER (first_date = d.date) AS new_visitors
FROM (SELECT DISTINCT date FROM active) d JOIN active a ON a.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
"""


def retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new visitors."""
    return audience.retention_cohorts(*read_clean_feeds(spark, tables))


RETENTION_COHORTS_SQL = f"""{WITH_CLEAN_FEEDS}, members AS (
    SELECT visitor_id, date_trunc('week', min(date))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM events GROUP BY visitor_id
)
SELECT cohort_week, ((date - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT visitor_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM events JOIN members USING (visitor_id) WHERE date IS NOT NULL
GROUP BY cohort_week, weeks_since, cohort_size
"""


def search_rate_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each day's visitors who also searched, by country and region."""
    return engagement.search_rate_by_location(*read_clean_feeds(spark, tables))


SEARCH_RATE_BY_LOCATION_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT p.date, country, region, count(DISTINCT p.visitor_id) AS visitors,
       count(DISTINCT s.visitor_id) AS searchers, count(s.visitor_id) AS searches,
       searchers / visitors AS search_rate
FROM places p LEFT JOIN searches s ON s.visitor_id = p.visitor_id AND s.date = p.date
GROUP BY p.date, country, region
"""


def engagement_by_login(spark: SparkSession, tables: str) -> DataFrame:
    """Compare hits, visits and search activity by country and login status."""
    return engagement.engagement_by_login(*read_clean_feeds(spark, tables))


ENGAGEMENT_BY_LOGIN_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT country, logged_in, count(*) AS visit_rows, count(DISTINCT v.visitor_id) AS visitors,
       avg(hits_avg) AS mean_hits, median(hits_avg::DOUBLE) AS median_hits,
       avg(v.visits) AS mean_visits, count(s.date) AS searched_rows
FROM visits v
LEFT JOIN (SELECT DISTINCT visitor_id, date FROM searches) s
       ON s.visitor_id = v.visitor_id AND s.date = v.date
GROUP BY country, logged_in
"""


def search_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionise each visitor's searches, splitting on more than 30 minutes of inactivity."""
    return engagement.search_sessions(read_clean_feed(spark, tables, SEARCHES))


SEARCH_SESSIONS_SQL = f"""{WITH_CLEAN_FEEDS}, starts AS (
    SELECT visitor_id, date_time AS session_start FROM searches WHERE date IS NOT NULL
    QUALIFY (date_time - lag(date_time) OVER (PARTITION BY visitor_id ORDER BY date_time)
             <= INTERVAL 30 MINUTE) IS NOT true
)
SELECT s.visitor_id, session_start, max(date_time) AS session_end, count(*) AS searches,
       epoch_ms(max(date_time)) - epoch_ms(session_start) AS duration_ms
FROM searches s ASOF JOIN starts t ON t.visitor_id = s.visitor_id AND session_start <= date_time
GROUP BY s.visitor_id, session_start
"""


def confusable_location_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of locations linked by being recorded for the same visit."""
    return locations.location_conflict_groups(read_clean_feed(spark, tables, VISITORS))


CONFUSABLE_LOCATION_GROUPS_SQL = f"""{WITH_CLEAN_FEEDS}, located AS (
    SELECT DISTINCT visitor_id, visit_start, country, region,
           dense_rank() OVER (ORDER BY country, region) AS node
    FROM visits WHERE country IS NOT NULL AND region IS NOT NULL
), nodes AS (
    SELECT DISTINCT node, country, region FROM located
), links AS (
    SELECT DISTINCT a.node, b.node AS other
    FROM located a JOIN located b USING (visitor_id, visit_start)
    WHERE visitor_id NOT IN ('na', '')
), grouped AS (
    WITH RECURSIVE reached(node, other) AS (
        SELECT node, node FROM nodes
        UNION
        SELECT r.node, l.other FROM reached r JOIN links l ON l.node = r.other
    )
    SELECT node, min(other) AS root, count(*) AS group_size FROM reached GROUP BY node
)
SELECT n.country, n.region, r.country AS group_country, r.region AS group_region, group_size
FROM grouped g JOIN nodes n ON n.node = g.node JOIN nodes r ON r.node = g.root
"""


def location_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank locations by PageRank over visitors' day-to-day location transitions."""
    return locations.location_pagerank(read_clean_feed(spark, tables, VISITORS))
