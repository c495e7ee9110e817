"""Test connected components and PageRank against reference solutions."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import HOT_KEY_COLUMNS, broadcast_columns, create_df, sql_rows
from trailhouse.operators.graphs import connected_components, page_rank
from trailhouse.queries.audience import location_flow_rank
from trailhouse.queries.common_sql import with_clean_feeds


def reference_pagerank(nodes, weights, damping=0.85):
    """Compute the random walk's stationary distribution from its dense transition matrix."""
    adjacency = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def test_long_shuffled_chain_is_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (201, 200), (200, 201), (202, 200), (300, 300)]
    roots = dict(
        connected_components(
            create_df(spark, "source int, target int", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | {201: 200, 202: 200}


def test_connected_components_broadcasts_only_hot_keys(spark):
    edges = create_df(spark, "source int, target int", [(1, 2), (2, 3), (3, 4)])
    assert (
        broadcast_columns(spark, lambda: connected_components(edges)) == HOT_KEY_COLUMNS
    )


@pytest.mark.parametrize("shape", ["random", "chain into a ring"])
def test_page_rank_with_defaults_matches_reference(spark, shape):
    rng = random.Random(0)
    names = [f"node {i}" for i in range(25)]
    weights = {tuple(rng.sample(names[:22], 2)): rng.randint(1, 9) for _ in range(45)}
    if shape != "random":
        weights = dict.fromkeys(zip(names[:6], [*names[1:6], names[3]]), 1)
    nodes = create_df(spark, "node string", [(name,) for name in names])
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores = page_rank(
        nodes, create_df(spark, "source string, target string, weight int", edges)
    )
    assert dict(scores.collect()) == pytest.approx(
        reference_pagerank(names, weights), abs=1e-12
    )


@pytest.mark.parametrize("tables", ["odd", "small"], indirect=True)
def test_location_flow_rank(spark, tables):
    visits_with_location_sql = (
        "(SELECT * FROM raw_visitors WHERE country IS NOT NULL AND region IS NOT NULL)"
    )
    daily_locations = sql_rows(
        tables,
        f"""{with_clean_feeds(visits_with_location_sql)}
        SELECT visitor_id, country, region FROM places
        WHERE visitor_id NOT IN ('na', '') ORDER BY visitor_id, date""",
    )
    transitions = Counter(
        (a[1:], b[1:])
        for a, b in zip(daily_locations, daily_locations[1:])
        if a[0] == b[0] and a != b
    )
    expected = reference_pagerank(
        sorted({row[1:] for row in daily_locations}), transitions
    )

    ranked = location_flow_rank(spark, tables).collect()
    assert len(ranked) == len(expected)
    assert {row[:2]: row.score for row in ranked} == pytest.approx(expected, rel=1e-9)
    for row in ranked:
        assert row.moves_in == sum(
            n for (_, target), n in transitions.items() if target == row[:2]
        )
        assert row.moves_out == sum(
            n for (source, _), n in transitions.items() if source == row[:2]
        )


def test_location_flow_rank_is_empty_without_visits(spark, empty):
    assert location_flow_rank(spark, empty).isEmpty()
