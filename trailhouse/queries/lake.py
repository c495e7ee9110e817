"""Data lake queries for file tracking, batch auditing, compaction and rollback."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailhouse.feeds import SEARCHES, for_each_feed, union_feeds
from trailhouse.operators.reports import build_daily_search_report
from trailhouse.plans.compaction import compact
from trailhouse.plans.lake import Lake
from trailhouse.plans.polling import Poller
from trailhouse.plans.rollback import withdraw_batch
from trailhouse.quality import files
from trailhouse.queries.common_sql import (
    IS_DELIVERY_SQL,
    WITH_RAW_FILES,
    batch_token_sql,
    with_clean_feeds,
)
from trailhouse.session import run_concurrently, new_work_folder
from trailhouse.sources.tables import (
    read_clean_feeds,
    read_raw_feed,
    read_raw_feeds,
    read_table,
)
from trailhouse.sources.zones import RawZone

LAST_POLL = dt.datetime(2021, 5, 17, tzinfo=dt.timezone.utc)
FIRST_BATCH, LAST_BATCH = "20210301", "20210331"
FAULTY_BATCH = "20210305"


def loaded_files(spark: SparkSession, tables: str) -> DataFrame:
    """List each file in the raw zone with its batch token, batch date, stem and row count."""
    return files.list_loaded_files(read_raw_feeds(spark, tables))


LOADED_FILES_SQL = (
    f"{WITH_RAW_FILES} SELECT *, count(*) AS row_count FROM raw_rows GROUP BY ALL"
)


def new_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find landing files that have not been loaded into the raw zone."""
    return files.find_new_files(
        read_table(spark, tables, "feed_files"), read_raw_feeds(spark, tables)
    )


NEW_FILES_SQL = f"""{WITH_RAW_FILES}
SELECT * FROM (
    SELECT folder AS feed, file_name, {batch_token_sql("file_name")} AS batch_ts,
           split_part(file_name, '.', 1) AS stem
    FROM feed_files WHERE {IS_DELIVERY_SQL}
) ANTI JOIN raw_rows USING (feed, batch_ts, stem)
"""


def files_since(
    spark: SparkSession, tables: str, mark: dt.datetime = LAST_POLL
) -> DataFrame:
    """List landing files modified after ``mark``, with row counts and the next watermark."""
    return Poller(spark, new_work_folder(spark, "poll-marks"), mark).poll(
        read_table(spark, tables, "feed_files"),
        read_table(spark, tables, "landing_lines"),
    )


FILES_SINCE_SQL = f"""
SELECT folder AS feed, file_name, modified_at AT TIME ZONE 'UTC' AS modified_at,
       (SELECT count(*) FROM landing_lines l
        WHERE l.folder = f.folder AND l.file_name = f.file_name
          AND trim(line_text, ' ' || chr(9)) <> '') AS row_count,
       max(f.modified_at) OVER (PARTITION BY folder) AT TIME ZONE 'UTC' AS next_mark
FROM feed_files f WHERE {IS_DELIVERY_SQL} AND f.modified_at > TIMESTAMPTZ '{LAST_POLL}'
"""


def raw_zone_batch_scan(
    spark: SparkSession, tables: str, first: str = FIRST_BATCH, last: str = LAST_BATCH
) -> DataFrame:
    """Write searches partitioned by batch, then read back an inclusive range of batches."""
    zone = RawZone(spark, new_work_folder(spark, "raw"), SEARCHES)
    zone.append(read_raw_feed(spark, tables, SEARCHES))
    return zone.read_range(first, last).select("batch_ts", *SEARCHES.raw_schema.names)


BATCH_RANGE_SQL = f"""
SELECT {batch_token_sql()} AS batch_ts, * FROM raw_searches
WHERE batch_ts BETWEEN '{FIRST_BATCH}' AND '{LAST_BATCH}'
"""


def load_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return row, file and batch counts and batch skew for each raw feed."""
    return files.profile_loads(read_raw_feeds(spark, tables))


# Omits the split count, which depends on the feed's storage layout.
LOAD_PROFILE_SQL = f"""{WITH_RAW_FILES}, batches AS (
    SELECT feed, count(*) AS size, count(DISTINCT source_file) AS names
    FROM raw_rows GROUP BY feed, batch_ts
)
SELECT feed, coalesce(sum(size), 0)::BIGINT AS row_count, coalesce(sum(names), 0)::BIGINT AS files,
       count(size) AS batches, coalesce(max(size), 0) AS largest_batch_rows,
       max(size) / avg(size) AS batch_skew
FROM (VALUES ('visitors'), ('searches')) feeds(feed) LEFT JOIN batches USING (feed) GROUP BY feed
"""


def compact_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Compact both feeds by batch and return storage statistics for each batch."""
    raw_feeds = read_raw_feeds(spark, tables)
    folder = new_work_folder(spark, "compact")
    stats = for_each_feed(
        spark, lambda feed: compact(raw_feeds[feed], RawZone(spark, folder, feed))
    )
    return union_feeds(stats)


# Omits the count and size of the output files.
BATCH_CONTENTS_SQL = f"""{WITH_RAW_FILES}
SELECT feed, batch_ts, count(*) AS row_count, count(DISTINCT source_file) AS source_files
FROM raw_rows GROUP BY ALL
"""


def schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """List fields and JSON types in landing files, flagging new fields and type conflicts."""
    return files.detect_schema_drift(read_table(spark, tables, "landing_lines"))


SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT folder AS feed, file_name, line_id,
           CASE WHEN json_valid(line_text) THEN line_text ELSE 'null' END AS body
    FROM landing_lines WHERE {IS_DELIVERY_SQL}
), fields AS (
    SELECT feed, file_name, entry.key AS field,
           CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                ELSE 'number' END AS json_type
    FROM objects, json_each(body) entry WHERE json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT feed, field, json_type, count(*) AS line_count, count(DISTINCT file_name) AS files,
       CASE feed WHEN 'searches' THEN field IN ('visitor_id', 'date_time', 'search_text')
            ELSE field IN ('visitor_id', 'visit_start', 'country', 'region', 'hits_avg',
                           'logged_in', 'visits', 'entry_page') END AS declared,
       count(nullif(json_type, 'null')) OVER (PARTITION BY feed, field) > 1 AS conflicting
FROM fields GROUP BY feed, field, json_type
"""


def archive_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Identify files that are safe to purge, were left by an interrupted run, or loaded no rows."""
    listing = read_table(spark, tables, "feed_files")
    return files.reconcile_archive(listing, read_raw_feeds(spark, tables))


ARCHIVE_RECONCILIATION_SQL = f"""{WITH_RAW_FILES}, loaded AS (
    SELECT feed, source_file AS file_name, count(*) AS size FROM raw_rows GROUP BY ALL
), archived AS (
    SELECT replace(folder, 'archive/', '') AS feed, file_name, true AS in_archive
    FROM feed_files WHERE folder IN ('archive/visitors', 'archive/searches')
), known AS (
    SELECT * FROM loaded FULL JOIN archived USING (feed, file_name)
)
SELECT feed, known.file_name, coalesce(size, 0) AS raw_rows, folder IS NOT NULL AS in_landing,
       CASE WHEN size IS NULL THEN 'no_rows' WHEN in_archive THEN 'archived'
            WHEN in_landing THEN 'left_in_landing' ELSE 'purged' END AS status
FROM known LEFT JOIN feed_files f ON f.folder = feed AND f.file_name = known.file_name
"""


def missing_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of consecutive days with no batch for each feed."""
    return files.find_missing_batches(read_raw_feeds(spark, tables))


MISSING_BATCHES_SQL = f"""{WITH_RAW_FILES}, calendar AS (
    SELECT feed, unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
                 AS batch_date
    FROM raw_rows GROUP BY feed
), missing AS (
    SELECT *, batch_date - row_number() OVER (PARTITION BY feed ORDER BY batch_date)::INT AS run
    FROM calendar ANTI JOIN raw_rows USING (feed, batch_date)
)
SELECT feed, min(batch_date) AS gap_start, max(batch_date) AS gap_end,
       count(*)::INT AS missing_days
FROM missing GROUP BY feed, run
"""


def rollback_batch(
    spark: SparkSession, tables: str, token: str = FAULTY_BATCH
) -> DataFrame:
    """Load the feeds and report into a lake, roll back a batch, and return the updated report."""
    lake = Lake(spark, new_work_folder(spark, "lake"))
    run_concurrently(
        spark,
        [
            lambda: lake.import_raw(read_raw_feeds(spark, tables)),
            lambda: lake.report.replace(
                build_daily_search_report(*read_clean_feeds(spark, tables))
            ),
        ],
    )
    withdraw_batch(lake, token)
    return lake.report.read()


_OTHER_BATCHES = f"WHERE {batch_token_sql()} <> '{FAULTY_BATCH}'"
REPORT_WITHOUT_BATCH_SQL = (
    with_clean_feeds(
        f"(SELECT * FROM raw_visitors {_OTHER_BATCHES})",
        f"(SELECT * FROM raw_searches {_OTHER_BATCHES})",
    )
    + " SELECT * FROM report"
)
