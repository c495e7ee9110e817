"""Tests for report logic on hand-written rows, surrogate keys and data skew handling."""

import pytest
from pyspark.sql import functions as F

from tests import sample
from tests.helpers import (
    day,
    create_df,
    get_physical_plan,
    raw,
    rows,
    make_search,
    make_visit,
)
from trailhouse.analytics.engagement import search_sessions
from trailhouse.feeds import SEARCHES
from trailhouse.operators import dimensions, joins, reports
from trailhouse.operators.cleaning import clean_both_feeds, clean_searches
from trailhouse.operators.keys import assign_keys
from trailhouse.queries import reports as report_queries
from trailhouse.queries import star as star_queries


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled, so small tables use shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_report_counts_search_once_per_tied_visit(spark):
    feeds = clean_both_feeds(raw(spark, sample.VISITS, sample.SEARCH_ROWS))
    assert rows(reports.build_daily_search_report(*feeds)) == rows(
        sample.EXPECTED_REPORT
    )
    expected_without_ties = [row for row in sample.EXPECTED_REPORT if row[2] != "by"]
    assert rows(reports.build_daily_search_report(*feeds, ties="one")) == rows(
        expected_without_ties
    )
    with pytest.raises(ValueError, match="ties"):
        reports.build_daily_search_report(*feeds, ties="some")


@pytest.mark.parametrize("dates", [[], [day("2021-01-27")], [None, day("2021-01-28")]])
def test_report_for_dates_matches_filtered_full_report(spark, dates):
    report = reports.build_report_for_dates(
        raw(spark, sample.VISITS, sample.SEARCH_ROWS), dates
    )
    assert rows(report) == rows(
        [row for row in sample.EXPECTED_REPORT if row[0] in dates]
    )


def test_search_is_attributed_to_latest_visit_as_of_search_time(spark):
    visits = [
        make_visit(1, "2021-01-01 10:00:00", "old"),
        make_visit(1, "2021-01-01 11:00:00", "mid"),
        make_visit(1, "2021-01-01 12:00:00", "old"),
        make_visit(1, "2021-02-01 10:00:00", "new"),
        make_visit(1, "2021-02-01 11:00:00", None),
    ]
    search_times = ["09:59:59.999", "10:00:00.000", "10:00:00.001", "11:30:00.000"]
    searches = [
        make_search(1, f"2021-02-01T{search_time}Z") for search_time in search_times
    ]
    report = reports.report_at_search_time(
        *clean_both_feeds(raw(spark, visits, searches))
    )
    assert dict(report.select("country", "count").collect()) == {
        "old": 1,
        "new": 2,
        None: 1,
    }


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark):
    timestamps = [
        "01T23:45:00.000",
        "02T00:15:00.000",
        "02T00:15:00.000",
        "02T00:45:00.001",
    ]
    raw_feeds = raw(
        spark, searches=[make_search(1, f"2021-01-{ts}Z") for ts in timestamps]
    )
    sessions = search_sessions(clean_searches(raw_feeds[SEARCHES]))
    assert rows(sessions.select("searches", "duration_ms")) == rows(
        [(3, 1_800_000), (1, 0)]
    )


def test_cleaning_preserves_extra_columns(spark):
    searches = raw(spark, searches=sample.SEARCH_ROWS)[SEARCHES].withColumn(
        "filters", F.lit(["a"])
    )
    assert clean_searches(searches).first().filters == ["a"]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small):
    full_plan = get_physical_plan(report_queries.searches_by_location(spark, small))
    assert full_plan.count("ReadSchema") == 2
    assert not any(
        column in full_plan for column in ("search_text", "entry_page", "source_file")
    )
    assert "WindowGroupLimit" in full_plan
    single_date_plan = get_physical_plan(
        report_queries.report_for_dates(spark, small, "2021-03-05")
    )
    assert "StringStartsWith(date_time,2021-03-05)" in single_date_plan
    assert "StringStartsWith(visit_start,21-03-05)" in single_date_plan


def test_keys_are_dense_and_independent_of_partitioning(spark):
    def build_key_map(num_partitions):
        members = spark.range(3000).repartition(num_partitions)
        return dict(
            assign_keys(
                members, ["id"], "key", after=10, last=members.id < 500
            ).collect()
        )

    key_map = build_key_map(3)
    assert key_map == build_key_map(20)
    assert sorted(key_map.values()) == list(range(11, 3011))
    assert {member for member, key in key_map.items() if key > 2510} == set(range(500))


def test_search_only_members_get_highest_surrogate_keys(spark):
    early_searches = [make_search(0, "2020-01-01 00:00:00")]
    visits, searches = clean_both_feeds(
        raw(spark, sample.VISITS, sample.SEARCH_ROWS + early_searches)
    )
    visitor_keys = dict(dimensions.build_visitor_dimension(visits, searches).collect())
    assert {visitor_keys["0"], visitor_keys["5"]} == {6, 7}
    dates = (
        dimensions.build_date_dimension(visits, searches).orderBy("datekey").collect()
    )
    assert [row.date.day for row in dates] == [26, 27, 1, 28]
    assert (
        dimensions.build_visitor_dimension(visits.limit(0), searches).dropna().count()
        == 7
    )


@pytest.mark.parametrize(
    "query",
    [star_queries.fact_searches, star_queries.fact_visitor_day, star_queries.dim_geo],
    ids=lambda query: query.__name__,
)
def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, odd, query):
    result = query(spark, odd).collect()
    natural_keys = {
        "visitorkey": ["visitor_id"],
        "datekey": ["date"],
        "geokey": ["country", "region"],
    }
    for key_col in natural_keys.keys() & result[0].asDict():
        pairs = {
            (row[key_col], tuple(row[name] for name in natural_keys[key_col]))
            for row in result
        }
        assert len(pairs) == len(dict(pairs)) == len({member for _, member in pairs})
        assert all(
            key is None if member == (None,) else key > 0 for key, member in pairs
        )


def test_dimension_files_are_range_partitioned_by_key(spark, small):
    grouped_by_file = star_queries.dim_visitor(spark, small).groupBy(
        F.input_file_name()
    )
    file_stats = grouped_by_file.agg(F.min("visitorkey"), F.max("visitorkey")).collect()
    ranges = sorted(row[1:] for row in file_stats)
    assert len(ranges) == 20
    assert all(
        prev_max + 1 == next_min
        for (_, prev_max), (next_min, _) in zip(ranges, ranges[1:])
    )


def test_salted_join_reduces_skew_and_matches_unsalted_join(shuffling):
    join_key = F.when(F.col("id") % 2 == 0, -1).when(
        F.col("id") % 7 > 0, F.col("id") % 1000
    )
    skewed_df = shuffling.range(0, 30_000, 1, 4).withColumn("key", join_key)
    lookup_df = create_df(
        shuffling, "key bigint, value string", [(-1, "a"), (-1, "b"), (1, "c")]
    )
    unsalted_df = skewed_df.join(lookup_df, "key", "left")
    salted_df = joins.salted_left_join(skewed_df, lookup_df, ["key"], "id")
    assert rows(salted_df) == rows(unsalted_df)
    assert largest_partition_share(unsalted_df) > 0.6
    assert largest_partition_share(salted_df) < 0.25


def test_salted_join_distributes_duplicate_rows_of_hot_key(shuffling):
    duplicates_df = shuffling.range(0, 30_000, 1, 40).selectExpr(
        "least(id, 0) AS key", "1 AS time"
    )
    lookup_df = create_df(shuffling, "key bigint, value string", [(0, "a")])
    assert (
        largest_partition_share(
            joins.salted_left_join(duplicates_df, lookup_df, ["key"], "time")
        )
        < 0.35
    )


def test_repeat_rows_distributes_large_counts_across_partitions(shuffling):
    counts = {
        "one": 1,
        "chunk": joins.COPIES_PER_CHUNK,
        "many": 50 * joins.COPIES_PER_CHUNK + 1,
    }
    counts_df = create_df(shuffling, "name string, copies bigint", list(counts.items()))
    repeated_df = joins.repeat_rows(counts_df, "copies", spread=True)
    assert dict(repeated_df.groupBy("name").count().collect()) == counts
    assert largest_partition_share(repeated_df) < 0.35


@pytest.mark.parametrize("wanted", [0, 3, joins.MAX_IN_LIST_VALUES + 1])
def test_filter_matching_below_and_above_in_list_limit(spark, wanted):
    filtered_df = joins.filter_matching(spark.range(5000), spark.range(wanted), "id")
    assert rows(filtered_df) == rows(spark.range(wanted))


@pytest.mark.parametrize(
    "words, most", [(5_000_000, 1_000), (100, 11_000)], ids=["roomy", "full"]
)
def test_broadcast_prefilter_keeps_all_matches_with_bounded_false_positives(
    shuffling, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    candidates_df = joins.prefilter_by_keys(
        shuffling.range(100_000), shuffling.range(1_000), ["id"]
    )
    assert candidates_df.filter("id < 1000").count() == 1_000
    assert candidates_df.count() <= most
    assert "BroadcastHashJoin" in get_physical_plan(
        candidates_df
    ) and "SortMergeJoin" not in get_physical_plan(candidates_df)


def test_find_hot_keys_returns_all_skewed_keys_and_no_unique_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 8_000)
    key_counts = spark.range(100_000).withColumn(
        "count", F.when(F.col("id") < 300, 2_000).otherwise(1)
    )
    assert rows(joins.find_hot_keys(key_counts, ["id"]).select("_slices")) == {
        (4,): 300
    }
    assert joins.find_hot_keys(key_counts.filter("count = 1"), ["id"]).isEmpty()


def test_location_history_supports_point_in_time_lookup(spark):
    country_by_day = {"02": "esp", "03": "esp", "05": "fra", "07": "esp"}
    visits = [
        make_visit(1, f"2021-01-{day_of_month} 10:00:00", country)
        for day_of_month, country in country_by_day.items()
    ]
    history = dimensions.build_location_history(
        clean_both_feeds(raw(spark, visits))[0]
    ).cache()
    versions = [
        [
            row.version
            for row in dimensions.get_locations_as_of(
                history, day(f"2021-01-0{n}")
            ).collect()
        ]
        for n in (1, 2, 4, 5, 9)
    ]
    assert versions == [[], [1], [1], [2], [3]]
