"""Totals, rankings and trends derived from the daily report.

The report has one row per date and location, so window partitions don't grow with traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.places import PLACE_COLUMNS
from trailhouse.functions.times import month_start
from trailhouse.operators.attribution import filter_valid_dates

BASELINE_WEEKS = 4
MIN_BASELINE = 5
ALERT_FACTOR = 2


def daily_searches_by_country(report: DataFrame) -> DataFrame:
    """Sum ``searches`` by date and country, dropping null dates but keeping null countries."""
    return (
        filter_valid_dates(report)
        .groupBy("date", "country")
        .agg(F.sum("count").alias("searches"))
    )


def monthly_rollup(report: DataFrame) -> DataFrame:
    """Roll up counts by month and location. ``level`` distinguishes subtotals from null keys."""
    level = (
        F.when(F.grouping("month") == 1, "total")
        .when(F.grouping("country") == 1, "month")
        .when(F.grouping("region") == 1, "country")
        .otherwise("region")
    )
    rollup_counts = (
        report.withColumn("month", month_start(F.col("date")))
        .rollup("month", *PLACE_COLUMNS)
        .agg(level.alias("level"), F.sum("count").alias("count"))
    )
    # The rollup of an empty report has no rows, so add a zero row to guarantee a grand total.
    zero_total = report.limit(0).agg(
        F.lit("total").alias("level"), F.count("*").alias("count")
    )
    return (
        rollup_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "month", *PLACE_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )


def top_regions(report: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` regions per date and country, with their share of located searches."""
    country_day_window = Window.partitionBy("date", "country")
    position = F.row_number().over(
        country_day_window.orderBy(F.desc("count"), "region")
    )
    share = F.col("count") / F.sum("count").over(country_day_window)
    return (
        report.dropna(subset=["date", *PLACE_COLUMNS])
        .select(
            "date",
            "country",
            position.alias("position"),
            "region",
            "count",
            share.alias("share"),
        )
        .filter(F.col("position") <= top_n)
    )


def country_trend(report: DataFrame) -> DataFrame:
    """Compute rolling 7-day searches, week-over-week growth and a running total per country."""
    country_window = Window.partitionBy("country").orderBy(F.unix_date("date"))
    total = F.sum("searches")
    week_before = total.over(country_window.rangeBetween(-7, -7))
    return daily_searches_by_country(report).withColumns(
        {
            "searches_7d": total.over(country_window.rangeBetween(-6, 0)),
            "week_before": F.zeroifnull(week_before),
            "growth": F.try_divide("searches", week_before) - 1,
            "running_total": total.over(country_window),
        }
    )


def volume_alerts(report: DataFrame, observed_dates: DataFrame) -> DataFrame:
    """Flag dates when a country's search volume is above double or below half its baseline.

    The ``baseline`` is the mean for the same weekday over the previous four weeks. A date is
    evaluated only if it and all four baseline dates are in ``observed_dates``, so that a gap in
    both feeds does not trigger an alert.
    """
    weeks = F.col("weeks")
    searches = F.col("searches")
    baseline = F.col("baseline")
    eligible_dates = (
        _explode_baseline_dates(observed_dates)
        .groupBy("date")
        .count()
        .filter(F.col("count") > BASELINE_WEEKS)
    )
    alert = F.when(searches > baseline * ALERT_FACTOR, "spike").when(
        searches < baseline / ALERT_FACTOR, "drop"
    )
    return (
        _explode_baseline_dates(daily_searches_by_country(report))
        .groupBy("date", "country")
        .agg(
            F.sum(F.when(weeks == 0, searches).otherwise(0)).alias("searches"),
            (F.sum(F.when(weeks > 0, searches)) / BASELINE_WEEKS).alias("baseline"),
        )
        .withColumn("alert", alert)
        .filter((baseline >= MIN_BASELINE) & F.col("alert").isNotNull())
        .join(eligible_dates, "date", "left_semi")
    )


def _explode_baseline_dates(df: DataFrame) -> DataFrame:
    """Explode each row to its own date and every later date whose baseline includes it."""
    week_offset = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    shifted_date = F.date_add("date", 7 * F.col("weeks"))
    return df.withColumn("weeks", week_offset).withColumn("date", shifted_date)
