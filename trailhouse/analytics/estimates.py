"""Approximate metrics using sketches and sampling, where exact results need a costly shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.feeds import SEARCHES, VISITORS, union_feeds
from trailhouse.functions.times import month_start, week_start
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    filter_valid_dates,
    join_daily_summaries,
    count_latest_visits,
)
from trailhouse.operators.reports import build_daily_search_report

# 2^14 registers: about 8 KiB per sketch, with a standard error below one percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_PERCENTILES = (50, 90, 99)


def searchers_by_country(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Estimate the number of distinct visitors who searched, by month and country."""
    search_days = filter_valid_dates(searches).select(*VISITOR_DAY_KEYS).distinct()
    return (
        join_daily_summaries(search_days, count_latest_visits(visits), "left")
        .groupBy(month_start(F.col("date")).alias("month"), "country")
        .agg(F.hll_sketch_estimate(_audience_sketch()).alias("searchers"))
    )


def daily_sketches(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitor IDs for each feed and date."""
    events = union_feeds(
        {VISITORS: filter_valid_dates(visits), SEARCHES: filter_valid_dates(searches)}
    )
    return events.groupBy("feed", "date").agg(_audience_sketch().alias("sketch"))


def reach_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per day, week, month and overall from :func:`daily_sketches`.

    ``audience`` is a feed name, or ``either`` for the union of both feeds.
    """
    date = F.col("date")
    period_starts = {
        "day": date,
        "week": week_start(date),
        "month": month_start(date),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.withColumn("audience", F.explode(F.array("feed", F.lit("either"))))
        .select("audience", "sketch", F.inline(F.array(*periods)))
        .groupBy("audience", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"))
    )


def search_delay_quantiles(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the delay between a visitor's first visit and first search."""

    def get_first_event_times(df: DataFrame, time_col: str) -> DataFrame:
        return df.groupBy(*VISITOR_DAY_KEYS).agg(
            F.unix_millis(F.min(time_col)).alias(time_col)
        )

    delay_ms = F.col("date_time") - F.col("visit_start")
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    return (
        join_daily_summaries(
            get_first_event_times(visits, "visit_start"),
            get_first_event_times(searches, "date_time"),
            "inner",
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("visitors"),
            F.percentile_approx(delay_ms, probabilities, QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .withColumns(
            {f"p{p}_ms": F.col("delays")[i] for i, p in enumerate(DELAY_PERCENTILES)}
        )
        .drop("delays")
    )


def sampled_searches_by_country(
    visits: DataFrame, searches: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate search counts per country from a random sample of searches and all visits.

    The result includes every country with a visit, plus a row for the null country.
    """
    sampled_searches = searches.sample(1 / downsample_factor, seed=seed)
    sample_counts = build_daily_search_report(
        visits, sampled_searches, ties="one"
    ).select("country", "count")
    zero_counts = visits.select("country", F.lit(0))
    null_country_row = visits.limit(0).agg(F.max("country"), F.count("*"))
    return (
        sample_counts.union(zero_counts)
        .union(null_country_row)
        .groupBy("country")
        .agg(F.sum("count").alias("sampled_rows"))
        .withColumn("estimate", F.col("sampled_rows") * downsample_factor)
    )


def _audience_sketch() -> Column:
    # Hash IDs first because HLL sketches ignore the empty string, which is a valid ID here.
    return F.hll_sketch_agg(F.xxhash64("visitor_id"), SKETCH_BITS)
