"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import sql_rows
from trailhouse.queries import estimates

pytestmark = pytest.mark.parametrize(
    "tables", ["odd", "medium", "empty"], indirect=True
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (estimates.approx_searchers_by_location, estimates.EXACT_SEARCHERS_SQL),
        (estimates.approx_reach_rollup, estimates.EXACT_REACH_SQL),
    ],
    ids=["searchers", "reach"],
)
def test_distinct_counts_are_within_three_percent(spark, tables, query, sql):
    estimated = query(spark, tables).collect()
    exact = {row[:-1]: row[-1] for row in sql_rows(tables, sql)}
    assert len(estimated) == len(exact)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(exact, rel=0.03)


def test_quantiles_are_observed_delays_within_rank_tolerance(spark, tables):
    delays = dict(sql_rows(tables, estimates.SORTED_SEARCH_DELAYS_SQL))
    estimated = estimates.approx_search_delay_quantiles(spark, tables).collect()
    assert {row.date: row.visitors for row in estimated} == {
        d: len(v) for d, v in delays.items()
    }
    for date, num_visitors, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays[date], value) + 1
            max_rank = bisect_right(delays[date], value)
            tolerance = 0.001 * num_visitors + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * num_visitors
                <= max_rank + tolerance
            )


def test_sampled_country_estimates_are_within_five_standard_errors(spark, tables):
    exact = dict(sql_rows(tables, estimates.EXACT_COUNTRY_SEARCHES_SQL))
    estimated = estimates.sampled_report(spark, tables).collect()
    assert len(estimated) == len(exact)
    for country, sample_count, estimated_count in estimated:
        assert estimated_count == 10 * sample_count
        assert sample_count <= exact[country]
        assert abs(estimated_count - exact[country]) <= 15 * math.sqrt(exact[country])
