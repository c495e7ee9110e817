"""Predict the probability that each known visitor returns within a given horizon."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.functions.identifiers import is_identified_visitor
from trailhouse.operators.attribution import VISITOR_DAY_KEYS, filter_valid_dates
from trailhouse.session import cut_lineage

HORIZON_DAYS = 14
TRAINING_PERIODS = 3
HALF_LIVES_DAYS = (3, 10, 30)
REG_PARAM = 0.001


def predict_returns(
    visits: DataFrame,
    searches: DataFrame,
    cutoff_date: dt.date,
    horizon: int = HORIZON_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict the ``probability`` that each known visitor returns within ``horizon`` days.

    Scores visitors seen before ``cutoff_date`` with a logistic regression trained on earlier
    cut-offs, one horizon apart, whose outcomes are known. Data from ``cutoff_date`` onwards never
    affects the model; those visits only populate ``returned`` for evaluation.

    ``training_periods`` is the number of earlier cut-offs, and therefore the maximum number of
    labelled rows per visitor. Features cover the visitor's full history up to each cut-off.
    """
    shifts = [horizon * period for period in range(training_periods + 1)]
    snapshots = cut_lineage(
        _build_snapshots(visits, searches, cutoff_date, shifts, horizon)
    )
    examples = snapshots.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("returned").cast("double"),
        }
    )
    train_df = examples.filter("shift > 0")
    scoring_df = examples.filter("shift = 0")
    n_examples, n_returned = train_df.agg(F.count("*"), F.count_if("returned")).first()
    if 0 < n_returned < n_examples:
        # With so few features, Newton steps need far fewer passes than gradient methods.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REG_PARAM, tol=1e-4
        )
        scoring_df = estimator.fit(train_df).transform(scoring_df)
        probability = F.col("prediction")
    else:
        probability = F.lit((n_returned + 1) / (n_examples + 2))
    return scoring_df.select(
        "visitor_id", "idle_days", "returned", probability.alias("probability")
    )


def _build_snapshots(
    visits: DataFrame,
    searches: DataFrame,
    cutoff_date: dt.date,
    shifts: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Build visitor features as of ``shift`` days before the cut-off, with a ``returned`` label."""
    events = visits.select(
        *VISITOR_DAY_KEYS, F.lit(True).alias("is_visit"), "logged_in"
    ).union(searches.select(*VISITOR_DAY_KEYS, F.lit(False), F.lit(False)))
    daily_activity = (
        filter_valid_dates(events.filter(is_identified_visitor(F.col("visitor_id"))))
        .groupBy(*VISITOR_DAY_KEYS)
        .agg(
            F.count_if("is_visit").alias("visits"),
            F.count_if("logged_in").alias("logins"),
            F.count_if(~F.col("is_visit")).alias("searches"),
        )
        .withColumn("shift", F.explode(F.lit(list(shifts))))
        .withColumn("age", F.datediff(F.lit(cutoff_date), "date") - F.col("shift"))
    )
    age, has_visit = F.col("age"), F.col("visits") > 0
    visit_age = F.when(has_visit & (age > 0), age)

    def sum_before_cutoff(name: str) -> Column:
        return F.sum(F.when(age > 0, F.col(name)))

    recency = F.min(visit_age)
    tenure = F.max(visit_age)
    visit_days = F.count(visit_age)
    features = [
        recency,
        F.log(recency),
        F.log(tenure),
        F.log(visit_days),
        F.log(visit_days) * F.log(recency),
        F.log1p(recency * visit_days / tenure),
        *(
            F.log1p(F.sum(F.pow(0.5, visit_age / half_life)))
            for half_life in HALF_LIVES_DAYS
        ),
        F.try_divide(sum_before_cutoff("logins"), sum_before_cutoff("visits")),
        F.log1p(F.try_divide(sum_before_cutoff("searches"), visit_days)),
    ]
    return (
        daily_activity.groupBy("visitor_id", "shift")
        .agg(
            recency.alias("idle_days"),
            F.bool_or(has_visit & age.between(1 - horizon, 0)).alias("returned"),
            F.array(*features).alias("features"),
        )
        .filter(F.col("idle_days").isNotNull())
    )
