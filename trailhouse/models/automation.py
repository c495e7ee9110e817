"""Unsupervised bot detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions.identifiers import is_identified_visitor
from trailhouse.operators.attribution import (
    VISITOR_DAY_KEYS,
    count_latest_visits,
    count_searches_per_day,
)
from trailhouse.operators.reports import count_by_location
from trailhouse.session import cut_lineage

# A metric is considered bot-like at this many spreads above the median across visitors, on a
# log scale. The spread is the distance from the median to the 90th percentile.
OUTLIER_THRESHOLD = 3.0
MIN_SPREAD = 0.5
# With fewer intervals between searches than this, the timing can look regular by chance.
MIN_SEARCH_INTERVALS = 10
AUTOMATION_THRESHOLD = 0.5

_METRIC_COLUMNS = (
    "searches_per_day",
    "search_days",
    "hours_per_day",
    "regularity",
    "typical_hits",
)


def score_visitors(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each visitor's ``score`` from 0 (human) to 1 (bot), with the underlying metrics.

    The score is the mean of three signals, each relative to other visitors: search volume, timing
    (searching every day, at all hours, or at regular intervals) and page hits. ``automated``
    requires two signals, so heavy human users aren't flagged. Shared IDs are never flagged.
    """
    metrics = cut_lineage(build_behaviour_features(visits, searches))
    quantiles = [
        F.percentile_approx(F.log1p(name), [0.5, 0.9]) for name in _METRIC_COLUMNS
    ]
    volume_score, *timing_scores, hits_score = map(
        _outlier_score, _METRIC_COLUMNS, metrics.agg(*quantiles).first()
    )
    score = (volume_score + F.greatest(*timing_scores) + hits_score) / 3
    is_automated = (score >= AUTOMATION_THRESHOLD) & is_identified_visitor(
        F.col("visitor_id")
    )
    return metrics.withColumns({"score": score, "automated": is_automated})


def report_without_automated(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Build the daily search report, excluding visitors flagged by :func:`score_visitors`."""
    bots = score_visitors(visits, searches).filter("automated")
    daily_searches = count_searches_per_day(searches).join(bots, "visitor_id", "left")
    return count_by_location(
        daily_searches.filter(F.col("automated").isNull()), count_latest_visits(visits)
    )


def build_behaviour_features(visits: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute each visitor's row count per feed, search volume and timing, and typical hits."""
    # Aggregate searches per second first, so a window partition holds at most 86,400 rows.
    second = F.col("second")
    prev_second = F.lag(second).over(
        Window.partitionBy(*VISITOR_DAY_KEYS).orderBy(second)
    )
    searches_by_second = (
        searches.groupBy(*VISITOR_DAY_KEYS, F.unix_seconds("date_time").alias("second"))
        .count()
        .withColumn("pause", second - prev_second)
        .withColumn(
            "opens_hour",
            ~F.floor(second / 3600).eqNullSafe(F.floor(prev_second / 3600)),
        )
    )
    search_days = F.count(second) - F.count("pause")
    dated_searches = F.sum(F.when(second.isNotNull(), F.col("count")))
    regularity = F.avg("pause") / (F.stddev_pop("pause") + F.avg("pause") / 100)
    search_metrics = searches_by_second.groupBy("visitor_id").agg(
        F.sum("count").alias("search_rows"),
        F.try_divide(dated_searches, search_days).alias("searches_per_day"),
        search_days.alias("search_days"),
        F.try_divide(F.count_if("opens_hour"), search_days).alias("hours_per_day"),
        F.when(F.count("pause") >= MIN_SEARCH_INTERVALS, regularity).alias(
            "regularity"
        ),
    )
    log_hits = F.when(F.col("hits_avg") >= 0, F.log1p("hits_avg"))
    visit_metrics = visits.groupBy("visitor_id").agg(
        F.count("*").alias("visit_rows"), F.expm1(F.avg(log_hits)).alias("typical_hits")
    )
    return (
        search_metrics.join(visit_metrics, "visitor_id", "full")
        .select("visitor_id", "visit_rows", "search_rows", *_METRIC_COLUMNS)
        .fillna({"visit_rows": 0, "search_rows": 0})
    )


def _outlier_score(metric: str, quantiles: list[float] | None) -> Column:
    if quantiles is None:
        return F.lit(0.0)
    median, p90 = quantiles
    scaled_deviation = (F.log1p(metric) - median) / max(p90 - median, MIN_SPREAD)
    return F.zeroifnull((1 + F.tanh(scaled_deviation - OUTLIER_THRESHOLD)) / 2)
