"""Audits of the report's inputs: attribution, visitor ids, and late-arriving or duplicate data."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators.cleaning import clean_both_feeds
from trailhouse.operators.reports import build_daily_search_report
from trailhouse.quality import attribution, identities, lateness, values
from trailhouse.queries.common_sql import (
    BATCH_DATE_SQL,
    WITH_CLEAN_FEEDS,
    report_sql,
    with_clean_feeds,
)
from trailhouse.sources.tables import read_clean_feeds, read_raw_feeds


def attribution_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit, per day, why searches lack a country and how much tied visits inflate the report."""
    return attribution.audit_attribution(*read_clean_feeds(spark, tables))


ATTRIBUTION_AUDIT_SQL = f"""{WITH_CLEAN_FEEDS}, latest AS (
    SELECT visitor_id, date, count(*) AS tied, bool_and(country IS NULL) AS unplaced
    FROM visits SEMI JOIN places USING (visitor_id, visit_start) GROUP BY ALL
), classed AS (
    SELECT date, tied,
           CASE WHEN date IS NULL THEN 1 WHEN visitor_id NOT IN (SELECT visitor_id FROM visits)
                THEN 2 WHEN tied IS NULL THEN 3 WHEN unplaced THEN 4 ELSE 5 END AS class
    FROM searches LEFT JOIN latest USING (visitor_id, date)
)
SELECT date, count(*) AS searches, count(*) FILTER (class = 1) AS undated,
       count(*) FILTER (class = 2) AS never_visited,
       count(*) FILTER (class = 3) AS no_visit_that_day, count(*) FILTER (class = 4) AS no_country,
       count(*) FILTER (class = 5) AS located, count(*) FILTER (tied > 1) AS tied_searches,
       coalesce(sum(tied - 1), 0)::BIGINT AS extra_counts
FROM classed GROUP BY date
"""


def report_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Return the report counts that late-arriving rows changed after initial publication."""
    return lateness.find_report_restatements(*read_clean_feeds(spark, tables))


REPORT_RESTATEMENTS_SQL = f"""{WITH_CLEAN_FEEDS},
timely_visits AS (SELECT * FROM visits WHERE ({BATCH_DATE_SQL} > date) IS NOT true),
timely_searches AS (SELECT * FROM searches WHERE ({BATCH_DATE_SQL} > date) IS NOT true),
first_report AS ({report_sql("timely_visits", "timely_searches")})
SELECT coalesce(a.date, b.date) AS date, coalesce(a.country, b.country) AS country,
       coalesce(a.region, b.region) AS region, coalesce(a.count, 0) AS first_count,
       coalesce(b.count, 0) AS final_count, final_count - first_count AS difference
FROM first_report a
FULL JOIN report b ON a.date IS NOT DISTINCT FROM b.date
      AND a.country IS NOT DISTINCT FROM b.country AND a.region IS NOT DISTINCT FROM b.region
WHERE a.count IS DISTINCT FROM b.count
"""


def report_without_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily search report from deduplicated visits and searches."""
    return build_daily_search_report(
        *clean_both_feeds(values.deduplicate_feeds(read_raw_feeds(spark, tables)))
    )


REPORT_WITHOUT_RESENDS_SQL = (
    with_clean_feeds(
        "(SELECT DISTINCT * REPLACE ('' AS source_file) FROM raw_visitors)",
        "(SELECT DISTINCT * REPLACE ('' AS source_file) FROM raw_searches)",
    )
    + " SELECT * FROM report"
)


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile event-to-arrival lag in days, which determines a refresh's lookback window."""
    return lateness.profile_late_arrivals(*read_clean_feeds(spark, tables))


LATE_ARRIVAL_PROFILE_SQL = f"""{WITH_CLEAN_FEEDS}, lags AS (
    SELECT feed, CAST({BATCH_DATE_SQL} - date AS INTEGER) AS lag_days FROM events
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed, lag_days IS NULL ORDER BY lag_days) AS share
    FROM lags
)
SELECT feed, lag_days, count(*) AS row_count,
       max(share) FILTER (lag_days IS NOT NULL) AS cumulative_share
FROM ranked GROUP BY feed, lag_days
"""


def late_member_waits(spark: SparkSession, tables: str) -> DataFrame:
    """Return visitors whose searches arrived before any visit, with the delay in days."""
    return lateness.compute_late_member_delays(*read_clean_feeds(spark, tables))


LATE_MEMBER_WAITS_SQL = f"""{WITH_CLEAN_FEEDS}, delivered AS (
    SELECT feed, visitor_id, batch,
           min(batch) FILTER (feed = 'visitors') OVER (PARTITION BY visitor_id) AS first_visit
    FROM (SELECT *, {BATCH_DATE_SQL} AS batch FROM events) WHERE batch IS NOT NULL
)
SELECT visitor_id, min(batch) AS first_search_batch, first_visit AS first_visit_batch,
       CAST(first_visit - min(batch) AS INTEGER) AS wait_days, count(*) AS early_searches
FROM delivered WHERE feed = 'searches' AND (first_visit IS NULL OR batch < first_visit)
GROUP BY visitor_id, first_visit
"""


def split_visitor_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Find visitors split across dimension rows by inconsistent id formatting in source files."""
    return identities.find_visitor_id_variants(*read_clean_feeds(spark, tables))


SPLIT_VISITOR_IDS_SQL = rf"""{WITH_CLEAN_FEEDS}, ids AS (
    SELECT visitor_id, count(*) FILTER (feed = 'visitors') AS visit_rows,
           count(*) FILTER (feed = 'searches') AS search_rows,
           translate(trim(visitor_id, ' ' || chr(9) || chr(160)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
           regexp_extract(plain, '^(\d+)(?:\.(\d+))?(?:e(\d\d?))?$', ['a', 'b', 'e']) AS part
    FROM events GROUP BY visitor_id
), numbers AS (
    SELECT *, TRY_CAST(part.a || part.b AS HUGEINT) AS digits,
           coalesce(TRY_CAST(part.e AS INTEGER), 0) - length(part.b) AS shift,
           TRY_CAST('1' || repeat('0', abs(shift)) AS HUGEINT) AS scale,
           CASE WHEN digits = 0 THEN 0 WHEN shift >= 0 THEN TRY(digits * scale)
                WHEN digits % scale = 0 THEN digits // scale END AS number
    FROM ids
), named AS (
    SELECT *, CASE WHEN length(plain) <= 24 AND number < 1000000000000000000
                   THEN CAST(number AS VARCHAR) ELSE plain END AS canonical_id
    FROM numbers
)
SELECT visitor_id, canonical_id, count(*) OVER (PARTITION BY canonical_id) AS spellings,
       visit_rows, search_rows
FROM named QUALIFY spellings > 1
"""


def heavy_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 visitor ids by row count in each feed."""
    return identities.find_top_visitors(*read_clean_feeds(spark, tables))


HEAVY_VISITORS_SQL = f"""{WITH_CLEAN_FEEDS}, sized AS (
    SELECT *, count(date) OVER (PARTITION BY feed, visitor_id, date) AS day_rows,
           count(*) OVER (PARTITION BY feed) AS feed_rows
    FROM events
)
SELECT feed,
       row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, visitor_id)::INT AS position,
       visitor_id, count(*) AS row_count, count(*) / max(feed_rows) AS share,
       max(day_rows) AS peak_day_rows
FROM sized GROUP BY feed, visitor_id QUALIFY position <= 20
"""
