"""Shared CTEs and SQL fragments for the DuckDB reference queries."""


def batch_token_sql(file_name_col: str = "source_file") -> str:
    """Return a SQL expression that extracts the batch token from a file name."""
    return f"split_part(split_part({file_name_col}, '-', -1), '.', 1)"


def lenient_int_sql(column: str) -> str:
    """Return SQL that truncates a decimal string to a 32-bit integer, or NULL on failure."""
    pattern = r"^[[:space:]]*([+-]?[0-9]+)(\.[0-9]*)?[[:space:]]*$"
    return f"TRY_CAST(regexp_extract({column}, '{pattern}', 1) AS INTEGER)"


def report_sql(visits: str = "visits", searches: str = "searches") -> str:
    """Return the daily search report query over cleaned visit and search relations."""
    return f"""
    SELECT s.date, v.country, v.region, count(*) AS count
    FROM {searches} s
    LEFT JOIN (
        SELECT * FROM {visits}
        QUALIFY visit_start = max(visit_start) OVER (PARTITION BY visitor_id, date)
    ) v ON v.visitor_id = s.visitor_id AND v.date = s.date
    GROUP BY ALL"""


BATCH_DATE_SQL = f"""
    CASE WHEN regexp_full_match({batch_token_sql()}, '[0-9]{{8}}')
          AND {batch_token_sql()} NOT LIKE '0000%'
         THEN CAST(try_strptime({batch_token_sql()}, '%Y%m%d') AS DATE) END"""

IS_DELIVERY_SQL = "folder IN ('visitors', 'searches') AND contains(file_name, '.json')"

REPAIRED_START_SQL = """
    CASE WHEN length(split_part(visit_start, '-', 1)) = 2
         THEN '20' || visit_start ELSE visit_start END"""

VISIT_TIME_SQL = rf"""
    CASE WHEN regexp_full_match(
                {REPAIRED_START_SQL}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND visit_start NOT LIKE '0000%'
         THEN TRY_CAST({REPAIRED_START_SQL} AS TIMESTAMP) END"""

SEARCH_TIME_SQL = r"""
    CASE WHEN regexp_full_match(
                date_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}Z')
          AND date_time NOT LIKE '0000%'
         THEN TRY_CAST(rtrim(date_time, 'Z') AS TIMESTAMP) END"""

LOGGED_IN_SQL = """
    CASE WHEN regexp_full_match(lower(logged_in), '[[:space:]]*(t|true|y|yes|1)[[:space:]]*')
         THEN true
         WHEN regexp_full_match(lower(logged_in), '[[:space:]]*(f|false|n|no|0)[[:space:]]*')
         THEN false END"""


def with_clean_feeds(
    raw_visits: str = "raw_visitors", raw_searches: str = "raw_searches"
) -> str:
    """Build a WITH clause that cleans the raw feeds.

    Defines the cleaned ``visits`` and ``searches``, their union ``events``, ``places``
    (the latest location per visitor and day), and the daily ``report``.
    """
    return f"""
WITH visits AS (
    SELECT coalesce(trim(visitor_id, ' '), 'na') AS visitor_id,
           {VISIT_TIME_SQL} AS visit_start, country, region,
           {lenient_int_sql("hits_avg")} AS hits_avg, {LOGGED_IN_SQL} AS logged_in,
           {lenient_int_sql("visits")} AS visits, entry_page, source_file,
           CAST({VISIT_TIME_SQL} AS DATE) AS date
    FROM {raw_visits}
), searches AS (
    SELECT coalesce(trim(visitor_id, ' '), 'na') AS visitor_id,
           {SEARCH_TIME_SQL} AS date_time, search_text, source_file,
           CAST({SEARCH_TIME_SQL} AS DATE) AS date
    FROM {raw_searches}
), events AS (
    SELECT 'visitors' AS feed, visitor_id, visit_start AS time, date, source_file FROM visits
    UNION ALL
    SELECT 'searches', visitor_id, date_time, date, source_file FROM searches
), places AS (
    SELECT visitor_id, date, visit_start, country, region FROM visits WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id, date
        ORDER BY visit_start DESC, country NULLS LAST, region NULLS LAST) = 1
), report AS ({report_sql()})"""


WITH_CLEAN_FEEDS = with_clean_feeds()

WITH_RAW_FILES = f"""
WITH raw_rows AS (
    SELECT *, {batch_token_sql()} AS batch_ts, {BATCH_DATE_SQL} AS batch_date,
           split_part(source_file, '.', 1) AS stem
    FROM (SELECT 'visitors' AS feed, source_file FROM raw_visitors
          UNION ALL
          SELECT 'searches', source_file FROM raw_searches)
)"""
