"""Compare the models with simple baselines on held-out data and check for data leakage."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import day, create_df, raw, rows, make_search, sql_rows, make_visit
from trailhouse.errors import ConvergenceError
from trailhouse.feeds import FEEDS
from trailhouse.models import automation, k_means
from trailhouse.models.forecast import forecast_searches
from trailhouse.models.return_visits import predict_returns
from trailhouse.models.search_location import impute_countries
from trailhouse.models.segments import segment_visitors
from trailhouse.operators.cleaning import clean, clean_both_feeds
from trailhouse.operators.reports import REPORT_SCHEMA, build_daily_search_report
from trailhouse.queries import models
from trailhouse.queries.common_sql import WITH_CLEAN_FEEDS
from trailhouse.sources.tables import read_clean_feeds, read_table


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(100):
        labels = squared_distances(points, labels).argmin(axis=1)
    return squared_distances(points, labels).min(axis=1).sum()


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("tables", ["odd", "medium"], indirect=True)
def test_segmentation_cost_is_close_to_best_of_ten_reference_runs(spark, tables):
    segments = models.visitor_segments(spark, tables).toPandas()
    points = np.c_[
        np.log1p(segments[["visit_rows", "search_rows", "mean_hits"]]),
        segments.login_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments.segment.to_numpy()
    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    best_cost = min(reference_k_means_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * best_cost


def test_identical_visitors_share_one_segment(spark):
    feeds = clean_both_feeds(
        raw(spark, [make_visit(visitor_id, None) for visitor_id in range(3)])
    )
    assert [row.segment for row in segment_visitors(*feeds).collect()] == [0, 0, 0]


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(k_means, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        k_means.cluster(
            spark.range(9).selectExpr("id", "array(id / 9) AS point"), "id", 2, 1
        )


def test_forecast_outperforms_trailing_mean_baseline(spark, medium):
    means = sql_rows(
        medium,
        f"""{WITH_CLEAN_FEEDS} SELECT country, sum(count) / 28 FROM report
        WHERE DATE '{models.FORECAST_START}' - date BETWEEN 1 AND 28 GROUP BY country""",
    )
    predictions = models.search_volume_forecast(spark, medium).toPandas()
    baseline = predictions.country.map(dict(means)).fillna(0)
    assert (predictions.forecast >= 0).all()
    assert (predictions.forecast - predictions.actual).abs().sum() < (
        baseline - predictions.actual
    ).abs().sum()


def test_forecast_ignores_outages_spikes_outlier_dates_and_future_data(spark):
    start = day("2021-05-03")

    def expected_volume(offset):
        return 10_000 * (1 + offset % 7) * 1.002**offset

    counts = {
        offset: int(expected_volume(offset)) for offset in range(-70, 0) if offset != -3
    }
    counts |= {-5: 900_000, -9: 4, -18_000: 7, 0: 1, 1: 10**9}
    report = [
        (start + dt.timedelta(offset), "esp", None, n) for offset, n in counts.items()
    ]
    report.append((start, "new", None, 10**9))
    predictions = (
        forecast_searches(create_df(spark, REPORT_SCHEMA, report), start)
        .orderBy("date")
        .collect()
    )
    assert [row.forecast for row in predictions] == pytest.approx(
        [expected_volume(n) for n in range(7)], rel=1e-3
    )


def test_forecast_learns_weekend_seasonality_from_stale_history(spark):
    start = day("2021-05-03")
    dates = [start - dt.timedelta(days_ago) for days_ago in range(57, 401)]
    report = [(date, "esp", None, 1_000) for date in dates]
    report += [(date, "fra", None, 300) for date in dates if date.weekday() >= 5]
    predictions = forecast_searches(
        create_df(spark, REPORT_SCHEMA, report), start
    ).orderBy("country", "date")
    expected = [1_000] * 7 + [0] * 5 + [300] * 2
    assert [row.forecast for row in predictions.collect()] == pytest.approx(
        expected, abs=0.01
    )


def test_return_model_outperforms_recency_and_constant_baselines_without_leakage(
    spark, medium
):
    visits, searches = read_clean_feeds(spark, medium)
    predictions = (
        models.return_visit_model(spark, medium).orderBy("visitor_id").toPandas()
    )
    labels = predictions.returned
    recency_auc = area_under_curve(-predictions.idle_days, labels)
    assert area_under_curve(predictions.probability, labels) > recency_auc
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)

    before_cutoff = F.col("date") < F.lit(models.RETURN_CUT_OFF)
    pre_cutoff_predictions = predict_returns(
        visits.where(before_cutoff),
        searches.where(before_cutoff),
        models.RETURN_CUT_OFF,
    )
    assert np.allclose(
        pre_cutoff_predictions.orderBy("visitor_id").toPandas().probability,
        predictions.probability,
    )


def test_country_imputation_matches_mode_baseline_accuracy(spark, medium):
    baseline_accuracy = sql_rows(
        medium,
        f"""{WITH_CLEAN_FEEDS}
        SELECT avg((country = coalesce(
            (SELECT v.country FROM visits v
             WHERE v.visitor_id = p.visitor_id AND v.date <> p.date AND v.country IS NOT NULL
             GROUP BY v.country ORDER BY count(*) DESC, v.country LIMIT 1),
            (SELECT mode(country) FROM visits)))::INT)
        FROM places p SEMI JOIN searches USING (visitor_id, date)
        WHERE visitor_id NOT IN ('na', '')""",
    )[0][0]
    predictions = models.impute_search_location(spark, medium).toPandas()
    labelled = predictions.dropna(subset="actual_country")
    assert predictions.predicted_country.notna().all()
    assert (
        labelled.predicted_country == labelled.actual_country
    ).mean() >= baseline_accuracy - 0.002


def test_same_day_visits_do_not_leak_into_imputed_country(spark):
    other_day_visits = [
        make_visit(1, f"2021-01-0{day_of_month} 10:00:00", "fra")
        for day_of_month in (1, 3)
    ]
    other_day_visits += [make_visit(2, "2021-01-01 10:00:00", "esp")] * 20
    same_day_visits = [
        make_visit(visitor_id, "2021-01-02 10:00:00", "deu") for visitor_id in (1, 3)
    ] * 5
    searches = [make_search(visitor_id, "2021-01-02 11:00:00") for visitor_id in (1, 3)]
    for visits, actual_country in [
        (other_day_visits, None),
        (other_day_visits + same_day_visits, "deu"),
    ]:
        predictions = impute_countries(
            *clean_both_feeds(raw(spark, visits, searches))
        ).drop("date")
        assert rows(predictions) == rows(
            [("1", actual_country, "fra"), ("3", actual_country, "esp")]
        )


def test_same_day_visits_do_not_leak_into_most_frequent_country(spark):
    visits = [make_visit(2, "2021-01-01 10:00:00", "esp")] * 20
    visits += [
        make_visit(3, "2021-01-02 10:00:00", country)
        for country in ("deu", "fra", "ita")
    ] * 21
    feeds = clean_both_feeds(
        raw(spark, visits, [make_search(3, "2021-01-02 11:00:00")])
    )
    assert rows(impute_countries(*feeds).drop("date")) == rows([("3", "deu", "esp")])


def test_score_visitors_distinguishes_bots_from_humans(spark):
    rng = random.Random(0)
    midnight = dt.datetime(2021, 1, 1)
    profiles = {
        f"person {i}": (rng.randint(1, 12), rng.sample(range(5000), rng.randint(1, 14)))
        for i in range(150)
    }
    all_day_offsets = rng.sample(range(86_400), 400)
    profiles |= {
        "crawler": (500, all_day_offsets),
        "metronome": (5, range(0, 3000, 10)),
        "keen reader": (500, [0, 70]),
        None: (5, all_day_offsets),
    }
    visits = [
        make_visit(name, str(midnight), name, hits_avg=hits)
        for name, (hits, _) in profiles.items()
    ]
    searches = [
        make_search(name, str(midnight + dt.timedelta(seconds=offset)))
        for name, (_, offsets) in profiles.items()
        for offset in offsets
    ]
    feeds = clean_both_feeds(raw(spark, visits, searches))
    bots = automation.score_visitors(*feeds).where("automated").collect()
    assert {row.visitor_id for row in bots} == {"crawler", "metronome"}
    removed = rows(build_daily_search_report(*feeds)) - rows(
        automation.report_without_automated(*feeds)
    )
    assert {country for _, country, _, _ in removed} == {"crawler", "metronome"}


@pytest.mark.parametrize("tables", ["odd", "small", "empty"], indirect=True)
def test_all_visitors_are_scored_and_report_excludes_only_bots(spark, tables):
    scores = models.detect_automated_visitors(spark, tables).collect()
    all_visitors = sql_rows(
        tables, f"{WITH_CLEAN_FEEDS} SELECT DISTINCT visitor_id FROM events"
    )
    assert rows([row[:1] for row in scores]) == rows(all_visitors)
    assert all(0 <= row.score <= 1 for row in scores)
    visits, searches = read_clean_feeds(spark, tables)
    human_searches = searches.where(
        ~searches.visitor_id.isin([row[0] for row in scores if row.automated])
    )
    expected = build_daily_search_report(visits, human_searches)
    assert rows(models.report_without_crawlers(spark, tables)) == rows(expected)


@pytest.mark.parametrize("tables", ["small", "medium"], indirect=True)
def test_top_searcher_is_only_bot_in_generated_data(spark, tables):
    top_searcher = sql_rows(
        tables, f"{WITH_CLEAN_FEEDS} SELECT mode(visitor_id) FROM searches"
    )
    bots = models.detect_automated_visitors(spark, tables).where("automated")
    assert rows(bots.select("visitor_id")) == rows(top_searcher)


def test_bot_classifier_outperforms_unsupervised_score_on_held_out_data(spark, medium):
    feeds = [
        clean(feed, read_table(spark, medium, f"partner_{feed.name}")) for feed in FEEDS
    ]
    held_out = (
        models.classify_partner_visitors(spark, medium).where("held_out").dropna()
    )
    predictions = held_out.join(
        automation.score_visitors(*feeds), "visitor_id"
    ).toPandas()
    baseline_auc = area_under_curve(predictions.score, predictions.label)
    assert area_under_curve(predictions.probability, predictions.label) > max(
        baseline_auc, 0.8
    )
