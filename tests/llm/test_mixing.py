"""Tests for raking (iterative proportional fitting) and sampling to target token shares."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import table
from trailhouse.llm.mixing import UnreachableMixWarning, fit_mixture, mix

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents skewed toward one source, with language correlated with source."""
    rng, records = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        records.append((doc_id, source, lang, rng.choice("xxy"), rng.randint(1, 99)))
    return table(spark, SCHEMA, records, clashing="probability sampled _cell")


def sum_tokens_by(records, group_column, weight_column):
    totals = Counter()
    for row in records:
        totals[row[group_column]] += row.n_tokens * row[weight_column]
    return totals


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(docs):
    targets = {
        "source": {"web": 0.4, "books": 0.35, None: 0.25},
        "lang": {"en": 0.55, "de": 0.45},
        "topic": {"x": 0.5, "y": 0.5},
    }
    mixed_df = mix(docs, targets, token_share=0.4)
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    actual = mixed_df.collect()
    token_budget = 0.4 * sum(row.n_tokens for row in actual)
    for column, shares in targets.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by(actual, column, "probability") == pytest.approx(
            expected, rel=1e-4
        )
        assert sum_tokens_by(actual, column, "sampled") == pytest.approx(
            expected, rel=0.06
        )
    assert rows(mix(docs.repartition(5), targets, token_share=0.4)) == rows(actual)


def test_fully_samples_undersized_source_and_excludes_unlisted_source(docs):
    actual = mix(
        docs, {"source": {"web": 1, "books": 9, "absent": 5}}, token_share=0.5
    ).collect()
    probabilities = {row.source: row.probability for row in actual}
    assert (probabilities["books"], probabilities[None]) == pytest.approx((1, 0))
    assert sum_tokens_by(actual, "source", "probability").total() == pytest.approx(
        0.5 * sum(row.n_tokens for row in actual)
    )


def test_exponent_zero_gives_uniform_shares_and_one_preserves_shares(docs):
    actual = mix(docs, {"source": 0.0, "lang": 1.0}, token_share=0.3).collect()
    tokens_by_source = sum_tokens_by(actual, "source", "probability")
    assert tokens_by_source["web"] == pytest.approx(tokens_by_source["books"], rel=1e-4)
    german_tokens = sum(row.n_tokens for row in actual if row.lang == "de")
    assert sum_tokens_by(actual, "lang", "probability")["de"] == pytest.approx(
        0.3 * german_tokens, rel=1e-4
    )


def test_conflicting_targets_warn_and_first_column_takes_precedence(spark):
    docs = table(spark, SCHEMA, [(1, "a", "en", "x", 100), (2, "b", "de", "x", 100)])
    with pytest.warns(UnreachableMixWarning):
        mixed_df = mix(docs, {"source": {"a": 3, "b": 1}, "lang": 0.0})
    assert [row.probability for row in mixed_df.collect()] == pytest.approx(
        [0.75, 0.25]
    )


def test_preserves_nulls_duplicates_and_rows_without_tokens(spark):
    records = [(None, None, None, None, None), (1, "a", "en", "x", -5)]
    records += [(2, "a", "de", "x", 9)] * 2
    actual = mix(table(spark, SCHEMA, records), {"source": 0.5, "lang": 0.5}).collect()
    assert len(actual) == 4 and actual[2] == actual[3]
    assert all(0 <= row.probability <= 1 and row.sampled is not None for row in actual)


def test_raises_when_max_cells_exceeded(docs):
    with pytest.raises(ValueError, match="more than 5 ways"):
        mix(docs, {"source": 1.0, "lang": 1.0}, max_cells=5)


def test_sample_preserves_all_input_columns_without_shuffle(docs):
    targets = {"source": 0.5, "topic": 0.9}
    topic_col = F.col("doc_id") % 3 == 0
    with_topic_df = docs.withColumn("topic", topic_col)
    selected_df = mix(with_topic_df, targets, seed=7).filter("sampled")
    conflicting_df = docs.withColumns(
        dict.fromkeys(["_row", "_probability"], F.lit("junk"))
    )
    sample_df = fit_mixture(with_topic_df, targets).sample(
        conflicting_df, seed=7, topic=topic_col
    )
    assert "hashpartitioning" not in get_physical_plan(sample_df)
    assert sample_df.dtypes == conflicting_df.dtypes
    assert rows(sample_df) == rows(
        conflicting_df.join(selected_df.select("doc_id"), "doc_id", "left_semi")
    )


def test_never_samples_cells_unseen_during_calibration(spark, docs):
    records = [(1, "news", "en", "x", 5), (2, None, "en", "x", 5)]
    new_docs = table(spark, SCHEMA, records, clashing="probability _cell _probability")
    result_df = fit_mixture(docs, {"source": 1.0}, token_share=1).draw(new_docs)
    assert result_df.columns == [*new_docs.columns, "sampled"]
    assert dict(result_df.select("doc_id", "sampled").collect()) == {1: False, 2: True}
