"""Tests for top-k search against a brute-force reference implementation."""

import random

import pytest

from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import table
from trailhouse.llm.search import top_k

SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, corpus, k):
    scores_by_query = {}
    for query_id, *query in queries:
        for vec_id, *vector in corpus:
            score = sum(
                a * b for s, a in zip(*query) for t, b in zip(*vector) if s == t
            )
            if vec_id != query_id:
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda v: (-scores[v], v))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    "k, shard_rows, block_queries", [(5, 99, 99), (5, 20, 4), (200, 3, 9)]
)
def test_sparse_top_k_matches_brute_force_with_ties_duplicates_and_nulls(
    spark, k, shard_rows, block_queries
):
    rng, corpus = random.Random(0), []
    for vec_id in [*range(80), 3, 3, 40]:
        terms = rng.choices([0, 1, 2, 3, 5, 8, 2**40], k=rng.randrange(5))
        corpus.append((vec_id, terms, [rng.randint(-2, 2) for _ in terms]))
    invalid_records = [
        (None, [1], [9]),
        (90, None, None),
        (91, [1], [None]),
        (92, [1, 2], [9]),
    ]
    queries = corpus[:10] + corpus[-3:]
    input_dfs = [
        table(spark, SCHEMA, records + invalid_records, "score shard")
        for records in (queries, corpus)
    ]
    result_df = top_k(*input_dfs, k, shard_rows, block_queries)
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert rows(result_df) == rows(brute_force_top_k(queries, corpus, k))


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = table(spark, SCHEMA, [(1, [0], [1])])
    empty_df = table(spark, SCHEMA, [])
    for queries, corpus in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(queries, corpus).collect() == []


def test_scores_are_exact_within_int64_and_overflow_raises(spark):
    large_weights_df = table(
        spark, SCHEMA, [(1, [0], [2**31 + 1]), (2, [0], [2**31 + 3])]
    )
    assert top_k(large_weights_df, large_weights_df).first().score == (2**31 + 1) * (
        2**31 + 3
    )
    with pytest.raises(Exception, match="too large"):
        top_k(table(spark, SCHEMA, [(3, [0], [2**33])]), large_weights_df).collect()
