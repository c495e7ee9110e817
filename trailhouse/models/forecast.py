"""Forecast daily searches per country."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.analytics.trends import daily_searches_by_country
from trailhouse.session import cut_lineage

HALF_LIFE_DAYS = 28
# A day is an outlier (an outage or campaign) if its total differs by more than this factor from
# the median of the same weekday in the surrounding weeks.
OUTLIER_FACTOR = 1.5
WINDOW_RADIUS_WEEKS = 4
# Maximum factor by which the trend can change a level, however stale the history is.
TREND_LIMIT = 10

# Spark's weighted percentile requires integer weights.
_WEIGHT_SCALE = 10**9


def forecast_searches(
    report: DataFrame,
    start: dt.date,
    horizon: int = 7,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` searches per country for ``horizon`` days from ``start``.

    The site total is forecast from weekday levels and a growth trend, then allocated by each
    country's weekday share. Both are fitted on all dates before ``start`` except outages and
    campaigns, with weights that halve every ``half_life`` days. Later dates never affect the fit.
    """
    daily_searches = cut_lineage(
        daily_searches_by_country(report.filter(F.col("country").isNotNull())).select(
            "country", F.datediff("date", F.lit(start)).alias("day"), "searches"
        )
    )
    day = F.col("day")
    history = daily_searches.filter(F.col("day") < 0)
    baseline_days = cut_lineage(_get_baseline_days(history, half_life))
    log_limit = F.lit(math.log(TREND_LIMIT))
    trend = F.greatest(
        -log_limit, F.least(F.col("growth") * (day - F.col("centre")), log_limit)
    )
    return (
        history.select("country")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .withColumn("weekday", F.pmod(day, 7))
        .join(daily_searches, ["country", "day"], "left")
        .join(
            _estimate_weekday_shares(history, baseline_days),
            ["country", "weekday"],
            "left",
        )
        .join(F.broadcast(_fit_weekday_trend(baseline_days)), "weekday", "left")
        .select(
            "country",
            F.date_add(F.lit(start), day).alias("date"),
            F.zeroifnull("searches").alias("actual"),
            F.zeroifnull(F.col("share") * F.exp(F.col("level") + trend)).alias(
                "forecast"
            ),
        )
    )


def _get_baseline_days(history: DataFrame, half_life: float) -> DataFrame:
    """Return the site ``total`` and ``weight`` of non-outlier days, at most one row per date."""
    weekday_window = (
        Window.partitionBy("weekday")
        .orderBy("day")
        .rowsBetween(-WINDOW_RADIUS_WEEKS, WINDOW_RADIUS_WEEKS)
    )
    baseline_days = (
        history.groupBy("day", F.pmod("day", 7).alias("weekday"))
        .agg(F.sum("searches").alias("total"))
        .withColumn(
            "ratio",
            F.col("total") / F.percentile_approx("total", 0.5).over(weekday_window),
        )
        .filter(F.col("ratio").between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR))
    )
    age = baseline_days.agg(F.max("day")).scalar() - F.col("day")
    weight = F.greatest(F.pow(0.5, age / half_life), F.lit(1e-100))
    return baseline_days.select("day", "weekday", "total", weight.alias("weight"))


def _fit_weekday_trend(baseline_days: DataFrame) -> DataFrame:
    """Fit a ``level`` per weekday and one daily ``growth`` by weighted least squares on log totals."""
    day = F.col("day").cast("double")
    log_total = F.log("total")
    total_weight = F.sum("weight")
    weekday_stats = baseline_days.groupBy("weekday").agg(
        _weighted_mean(log_total).alias("level"),
        _weighted_mean(day).alias("centre"),
        (
            total_weight
            * (
                _weighted_mean(day * log_total)
                - _weighted_mean(day) * _weighted_mean(log_total)
            )
        ).alias("covariation"),
        (total_weight * (_weighted_mean(day * day) - _weighted_mean(day) ** 2)).alias(
            "variation"
        ),
    )
    growth = weekday_stats.agg(F.sum("covariation") / (F.sum("variation") + 1)).scalar()
    return weekday_stats.withColumn("growth", growth)


def _estimate_weekday_shares(history: DataFrame, baseline_days: DataFrame) -> DataFrame:
    """Estimate each country's median ``share`` of site searches per weekday.

    Most countries are too noisy to estimate their own weekly seasonality. Weekday medians are shrunk
    towards the overall median, and thus the site's seasonality, as far as noise explains their spread.
    """
    share = F.col("share")
    country_window = Window.partitionBy("country")
    median = F.percentile(share, 0.5, F.ceil(F.col("weight") * _WEIGHT_SCALE))
    calendar = baseline_days.agg(
        F.collect_list(F.struct(*baseline_days.columns))
    ).scalar()
    effective_sample_size = F.sum("weight") ** 2 / F.sum(F.col("weight") ** 2)
    variance = _weighted_mean(share * share) - _weighted_mean(share) ** 2
    weekday_stats = (
        history.select("country")
        .distinct()
        .withColumn("calendar", calendar)
        .select("country", F.inline("calendar"))
        .join(history, ["country", "day"], "left")
        .withColumn("share", F.zeroifnull("searches") / F.col("total"))
        .withColumn("overall", median.over(country_window))
        .groupBy("country", "weekday", "overall")
        .agg(
            median.alias("own"),
            (math.pi / 2 * variance / effective_sample_size).alias("noise"),
        )
    )
    deviation = F.col("own") - F.col("overall")
    noise_ratio = F.try_divide(
        F.sum("noise").over(country_window),
        F.sum(deviation * deviation).over(country_window),
    )
    reliability = F.least(F.greatest(1 - noise_ratio, F.lit(0.0)), F.lit(1.0))
    return weekday_stats.select(
        "country",
        "weekday",
        (F.col("overall") + reliability * deviation).alias("share"),
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")
