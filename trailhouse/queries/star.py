"""Star schema queries: full, incremental and staged builds, plus reconciliation checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, Feed
from trailhouse.operators import dimensions
from trailhouse.operators.star import build_report_from_facts
from trailhouse.plans import marts
from trailhouse.plans.staged_star import StagedStarBuild
from trailhouse.plans.warehouse import Warehouse
from trailhouse.quality.checks import require_reconciled
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.session import new_work_folder
from trailhouse.sources.parquet import DIMENSION_RANGES, write_dimension
from trailhouse.sources.tables import (
    read_clean_feed,
    read_clean_feeds,
    read_raw_feeds,
    read_table,
    read_date_dimension,
)

# The reference SQL omits surrogate keys whose values are arbitrary.


def dim_visitor(
    spark: SparkSession, tables: str, ranges: int = DIMENSION_RANGES
) -> DataFrame:
    """Build and write the visitor dimension from both feeds."""
    members = dimensions.build_visitor_dimension(*read_clean_feeds(spark, tables))
    return write_dimension(
        members, "visitorkey", new_work_folder(spark, "dim_visitor"), ranges
    )


VISITOR_MEMBERS_SQL = f"{WITH_CLEAN_FEEDS} SELECT DISTINCT visitor_id FROM events"


def dim_date(
    spark: SparkSession, tables: str, ranges: int = DIMENSION_RANGES
) -> DataFrame:
    """Build and write the date dimension from both feeds."""
    members = dimensions.build_date_dimension(*read_clean_feeds(spark, tables))
    return write_dimension(
        members, "datekey", new_work_folder(spark, "dim_date"), ranges
    )


DIM_DATE_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT date, row_number() OVER (ORDER BY bool_and(feed = 'searches'), date) AS datekey
FROM events WHERE date IS NOT NULL GROUP BY date
"""


def dim_geo(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the location dimension, and count the visits matching each member."""
    visits = read_clean_feed(spark, tables, VISITORS)
    return marts.write_geo_dimension(visits, new_work_folder(spark, "geo"))


GEO_MEMBERS_SQL = (
    "SELECT country, region, count(*) AS visit_rows FROM raw_visitors GROUP BY ALL"
)


def fact_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Return cleaned visits with their visitor and date surrogate keys."""
    return _build_facts(spark, tables, VISITORS)[VISITORS]


def fact_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Return cleaned searches with their visitor and date surrogate keys."""
    return _build_facts(spark, tables, SEARCHES)[SEARCHES]


def report_by_surrogate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily search report by joining the two fact tables on surrogate keys."""
    return build_report_from_facts(_build_facts(spark, tables, VISITORS, SEARCHES))


def reconcile_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Build both fact tables and reconcile row counts with the raw feeds, raising on a mismatch."""
    return require_reconciled(
        read_raw_feeds(spark, tables), _build_facts(spark, tables, VISITORS, SEARCHES)
    )


RECONCILE_COUNTS_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT feed, count(visitor_id) AS raw_rows, count(visitor_id) AS fact_rows,
       0::BIGINT AS missing_visitorkey, count(visitor_id) - count(date) AS missing_datekey,
       true AS ok
FROM (VALUES ('visitors'), ('searches')) feeds(feed) LEFT JOIN events USING (feed) GROUP BY feed
"""


def search_only_members(spark: SparkSession, tables: str) -> DataFrame:
    """Find visitor IDs and dates that appear in searches but not in visits."""
    return dimensions.find_search_only_members(*read_clean_feeds(spark, tables))


SEARCH_ONLY_MEMBERS_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT 'visitor' AS kind, visitor_id AS member, count(*) AS search_rows
FROM searches ANTI JOIN visits USING (visitor_id) GROUP BY ALL
UNION ALL
SELECT 'date', CAST(date AS VARCHAR), count(*)
FROM searches ANTI JOIN visits USING (date) WHERE date IS NOT NULL GROUP BY ALL
"""


def build_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Load both feeds into a new warehouse and return row and key counts for its four tables."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    warehouse.load(read_raw_feeds(spark, tables))
    return warehouse.read().table_sizes()


STAR_TABLE_SIZES_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT 'dim_visitor' AS table_name, count(DISTINCT visitor_id) AS row_count,
       count(DISTINCT visitor_id) AS visitor_keys, 0 AS date_keys, 0 AS undated_rows FROM events
UNION ALL
SELECT 'dim_date', count(DISTINCT date), 0, count(DISTINCT date), 0 FROM events
UNION ALL
SELECT 'fact_visitors', count(*), count(DISTINCT visitor_id), count(DISTINCT date),
       count(*) - count(date) FROM visits
UNION ALL
SELECT 'fact_searches', count(*), count(DISTINCT visitor_id), count(DISTINCT date),
       count(*) - count(date) FROM searches
"""


def resume_star_build(spark: SparkSession, tables: str) -> DataFrame:
    """Run the first star schema stage, resume in a new build, and aggregate activity by date."""
    folder = new_work_folder(spark, "staged-star")
    StagedStarBuild(spark, folder, read_raw_feeds(spark, tables)).visitor_stage()
    return (
        StagedStarBuild(spark, folder, read_raw_feeds(spark, tables))
        .run()
        .daily_activity()
    )


DAILY_ACTIVITY_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT date, count(*) FILTER (feed = 'visitors') AS visit_rows,
       count(*) FILTER (feed = 'searches') AS search_rows, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (feed = 'visitors')
       + count(DISTINCT visitor_id) FILTER (feed = 'searches')
       - count(DISTINCT visitor_id) AS shared_visitors
FROM events GROUP BY date
"""


def merge_late_members(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert visitor IDs into a copy of the stored dimension and return each merge outcome."""
    existing_df = read_table(spark, tables, "stored_visitor_dim")
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    warehouse.visitors.replace(existing_df)
    warehouse.merge_visitors(*read_clean_feeds(spark, tables), verify=True)
    return dimensions.classify_merge_outcomes(existing_df, warehouse.visitors.read())


MERGED_MEMBERS_SQL = f"""{WITH_CLEAN_FEEDS}, seen AS (
    SELECT visitor_id, bool_or(feed = 'visitors') AS visited FROM events GROUP BY ALL
)
SELECT visitor_id, visited IS NOT true AND stored.inferred IS NOT false AS inferred,
       CASE WHEN visitorkey IS NULL THEN 'inserted'
            WHEN stored.inferred AND visited THEN 'confirmed' ELSE 'unchanged' END AS outcome
FROM stored_visitor_dim stored FULL JOIN seen USING (visitor_id)
"""


def extend_date_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Add the feeds' dates to a copy of the stored date dimension and flag the new rows."""
    existing_df = read_date_dimension(spark, tables)
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    warehouse.dates.replace(existing_df)
    warehouse.extend_dates(*read_clean_feeds(spark, tables))
    existing_dates = existing_df.select("date", F.lit(False).alias("is_new"))
    return (
        warehouse.dates.read()
        .join(existing_dates, "date", "left")
        .fillna({"is_new": True})
    )


EXTENDED_DATES_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT calendar_date AS date, datekey, false AS is_new FROM stored_date_dim
UNION ALL
SELECT date, (SELECT greatest(max(datekey), 0) FROM stored_date_dim)
             + row_number() OVER (ORDER BY bool_and(feed = 'searches'), date), true
FROM events ANTI JOIN stored_date_dim ON date = calendar_date WHERE date IS NOT NULL GROUP BY date
"""


def rebalance_dimensions(
    spark: SparkSession, tables: str, ranges: int = DIMENSION_RANGES
) -> DataFrame:
    """Extend copies of both stored dimensions, rebalance their partitions, and list the members."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"), ranges)
    dimensions_by_name = {
        "visitor": (
            warehouse.visitors,
            read_table(spark, tables, "stored_visitor_dim"),
        ),
        "date": (warehouse.dates, read_date_dimension(spark, tables)),
    }
    for dimension, members in dimensions_by_name.values():
        dimension.replace(members)
    warehouse.add_keys(read_raw_feeds(spark, tables))
    warehouse.rebalance()

    def list_members(name: str) -> DataFrame:
        dimension, existing_df = dimensions_by_name[name]
        existing_members = existing_df.select(
            dimension.member, F.lit(False).alias("is_new")
        )
        return (
            dimension.read_ranges()
            .join(existing_members, dimension.member, "left")
            .select(
                F.lit(name).alias("dimension"),
                F.col(dimension.member).cast("string").alias("member"),
                F.col("is_new").isNull().alias("is_new"),
                F.col(dimension.key).alias("surrogate_key"),
                "range_no",
            )
        )

    return list_members("visitor").union(list_members("date"))


EXTENDED_MEMBERS_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT DISTINCT 'visitor' AS dimension, visitor_id AS member, visitorkey IS NULL AS is_new
FROM stored_visitor_dim FULL JOIN events USING (visitor_id)
UNION ALL
SELECT DISTINCT 'date', CAST(coalesce(calendar_date, date) AS VARCHAR), datekey IS NULL
FROM stored_date_dim FULL JOIN events ON date = calendar_date
WHERE coalesce(calendar_date, date) IS NOT NULL
"""


def fact_visitor_day(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the aggregate fact table with one row per visitor and day."""
    folder = new_work_folder(spark, "visitor-days")
    return marts.write_visitor_day_mart(*read_clean_feeds(spark, tables), folder)


VISITOR_DAYS_SQL = f"""{WITH_CLEAN_FEEDS}
SELECT visitor_id, date, count(*) FILTER (feed = 'visitors') AS visit_rows,
       count(*) FILTER (feed = 'searches') AS search_rows, country, region
FROM events LEFT JOIN places USING (visitor_id, date) WHERE date IS NOT NULL GROUP BY ALL
"""


def visitor_location_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each visitor's SCD Type 2 location history with validity periods."""
    return dimensions.build_location_history(read_clean_feed(spark, tables, VISITORS))


LOCATION_HISTORY_SQL = f"""{WITH_CLEAN_FEEDS}, stays AS (
    SELECT visitor_id, country, region, min(date) AS valid_from, count(*) AS visit_days
    FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY date)
                  - row_number() OVER (PARTITION BY visitor_id, country, region ORDER BY date)
                    AS days_elsewhere
          FROM places)
    GROUP BY visitor_id, country, region, days_elsewhere
)
SELECT visitor_id, CAST(row_number() OVER history AS INTEGER) AS version, country, region,
       valid_from, lead(valid_from) OVER history AS valid_to, visit_days
FROM stays WINDOW history AS (PARTITION BY visitor_id ORDER BY valid_from)
"""


def _build_facts(
    spark: SparkSession, tables: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    """Build fact tables for ``feeds``, using keys from stored dimensions that cover both feeds."""
    keyed_feeds = Warehouse(spark, new_work_folder(spark, "warehouse")).add_keys(
        read_raw_feeds(spark, tables)
    )
    return {feed: keyed_feeds[feed].rows for feed in feeds}
