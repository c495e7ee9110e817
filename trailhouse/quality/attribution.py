"""Audit why the report lacks a country for some searches and counts others more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    join_daily_summaries,
    count_latest_visits,
    count_searches_per_day,
)

OUTCOMES = ("undated", "never_visited", "no_visit_that_day", "no_country", "located")


def audit_attribution(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Count searches per date, classified by the first matching entry in :data:`OUTCOMES`.

    ``tied_searches`` counts searches with multiple visit rows tied for latest, and
    ``extra_counts`` is how much those ties inflate the date's total in the report.
    """
    latest_visits = (
        count_latest_visits(visits)
        .groupBy(*VISITOR_DAY_KEYS)
        .agg(F.sum("copies").alias("tied"), F.count("country").alias("countries"))
    )
    known_visitors = (
        visits.select("visitor_id").distinct().withColumn("visited", F.lit(True))
    )
    outcome = (
        F.when(F.col("date").isNull(), "undated")
        .when(F.col("visited").isNull(), "never_visited")
        .when(F.col("tied").isNull(), "no_visit_that_day")
        .when(F.col("countries") == 0, "no_country")
        .otherwise("located")
    )
    extra_rows = F.coalesce(F.col("tied") - 1, F.lit(0))

    def count_searches_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("searches")).otherwise(0))

    return (
        join_daily_summaries(count_searches_per_day(searches), latest_visits, "left")
        .join(known_visitors.hint("merge"), "visitor_id", "left")
        .groupBy("date")
        .agg(
            F.sum("searches").alias("searches"),
            *(count_searches_if(outcome == name).alias(name) for name in OUTCOMES),
            count_searches_if(extra_rows > 0).alias("tied_searches"),
            F.sum(F.col("searches") * extra_rows).alias("extra_counts"),
        )
    )
