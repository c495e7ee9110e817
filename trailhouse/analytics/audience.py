"""Visitor profiles, active visitor counts and cohort retention.

Every job first aggregates to one row per visitor and day or week. Window partitions by visitor
are therefore bounded by the number of periods, even for skewed keys such as crawlers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.times import week_start
from trailhouse.operators.attribution import VISITOR_DAY_KEYS, filter_valid_dates

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def visitor_profiles(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row of lifetime activity metrics for each visitor in either feed."""
    events = visits.select(
        *VISITOR_DAY_KEYS,
        F.col("visit_start").alias("time"),
        "logged_in",
        F.lit(True).alias("is_visit"),
    ).union(searches.select(*VISITOR_DAY_KEYS, "date_time", F.lit(False), F.lit(False)))
    activity_stats = events.groupBy("visitor_id").agg(
        F.count_if("is_visit").alias("visit_rows"),
        F.count_if(~F.col("is_visit")).alias("search_rows"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count_distinct("date").alias("active_days"),
        (F.count_if("logged_in") > 0).alias("ever_logged_in"),
    )
    top_country = F.min(F.struct((-F.col("count")).alias("fewer"), "country"))[
        "country"
    ]
    country_stats = (
        visits.filter(F.col("country").isNotNull())
        .groupBy("visitor_id", "country")
        .count()
        .groupBy("visitor_id")
        .agg(F.count("*").alias("countries"), top_country.alias("home_country"))
    )
    return activity_stats.join(
        country_stats.hint("merge"), "visitor_id", "left"
    ).select(
        *activity_stats.columns[:-1],
        F.zeroifnull("countries").alias("countries"),
        "home_country",
        "ever_logged_in",
    )


def active_visitors(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Count new visitors and exact rolling 1, 7 and 28-day distinct visitors per active date.

    Each visitor is counted once, based on their most recent active day. Each active day starts
    an interval that ends at the visitor's next one. Intervals are aggregated by start date and
    length before exploding, which avoids replicating visitor-level rows into 28 windows.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    visitor_window = Window.partitionBy("visitor_id").orderBy("date")
    days_until_next = F.datediff(F.lead("date").over(visitor_window), "date")
    interval_counts = (
        _active_periods(visits, searches, F.col("date"))
        .select(
            "date",
            F.least(days_until_next, F.lit(max_window_days)).alias("days"),
            F.lag("date").over(visitor_window).isNull().alias("is_first"),
        )
        .groupBy("date", "days", "is_first")
        .count()
    )
    age = F.col("age")

    def count_visitors_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(
            *(
                count_visitors_if(age < days).alias(f"active_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            ),
            count_visitors_if((age == 0) & F.col("is_first")).alias("new_visitors"),
        )
        .filter(F.col("active_1d") > 0)
    )


def retention_cohorts(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by first active week."""
    first_week = F.min("date").over(Window.partitionBy("visitor_id"))
    weeks_since = (F.datediff("date", "cohort_week") / 7).cast("int")
    return (
        _active_periods(visits, searches, week_start(F.col("date")))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("visitors"))
        # All members are active in week 0, so the maximum weekly count is the cohort size.
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def _active_periods(
    visits: DataFrame, searches: DataFrame, period: Column
) -> DataFrame:
    events = (
        filter_valid_dates(visits)
        .select(*VISITOR_DAY_KEYS)
        .union(filter_valid_dates(searches).select(*VISITOR_DAY_KEYS))
    )
    return events.select("visitor_id", period.alias("date")).distinct()
