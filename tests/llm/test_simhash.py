"""Test Golay bucket keys exhaustively and SimHash grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import HOT_KEY_COLUMNS, broadcast_columns, get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from trailhouse.llm import golay, simhash
from trailhouse.llm.simhash import near_duplicate_groups, near_duplicate_edges
from trailhouse.session import cut_lineage


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_golay_code_is_perfect():
    codeword_indices = golay.nearest_codeword_indices(
        np.arange(1 << 23, dtype=np.int32)
    )
    assert np.bincount(codeword_indices).tolist() == [2048] * 4096


@pytest.mark.parametrize(
    "original", [0, -1, 0x1234_5678_9ABC_DEF0, -0x0F1E_2D3C_4B5A_6978]
)
def test_every_fingerprint_within_three_bits_shares_a_key(original):
    bits = [1 << bit for bit in range(64)]
    error_masks = np.array(
        [sum(flipped) for n in range(4) for flipped in combinations(bits, n)], np.uint64
    )
    original_keys, _ = golay.fuzzy_keys(np.array([original]))
    keys, fingerprint_indices = golay.fuzzy_keys(original ^ error_masks.view(np.int64))
    assert len(np.unique(fingerprint_indices[np.isin(keys, original_keys)])) == len(
        error_masks
    )


def test_random_fingerprints_have_few_key_collisions():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )
    assert len(keys) < 60 * 10_000
    assert len(keys) - len(np.unique(keys)) < 20


@pytest.mark.parametrize("max_distance, block_size", [(3, 2_000), (3, 5), (1, 5)])
def test_edge_components_match_brute_force_across_block_sizes(
    spark, max_distance, block_size
):
    rng = random.Random(0)
    bits = [1 << bit for bit in range(0, 63, 2)]
    fingerprints = {-77 ^ sum(rng.sample(bits, i % 7)) for i in range(300)}
    df = table(spark, "fingerprint long", [(value,) for value in fingerprints])
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    actual = reference_components(
        fingerprints, near_duplicate_edges(df, max_distance, block_size).collect()
    )
    assert actual == reference_components(fingerprints, near_pairs)
    assert 1 < len(set(actual.values())) < len(fingerprints)


def test_groups_edge_case_and_near_duplicate_texts(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 300) for _ in range(4)]
    texts = EDGE_CASE_TEXTS + [
        f"{text} {generate_text(rng, n)}" for text in originals for n in range(12)
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    expected = [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_components(fingerprints, near_pairs).items()
    ]

    records = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    docs = table(
        spark,
        "doc_id long, text string",
        records,
        "fingerprint component_id count root",
    )
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in near_duplicate_groups(docs).collect()
    ]
    assert rows(actual) == rows([*expected, expected[4], (None, *expected[4][1:])])


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_edges(table(spark, "fingerprint long", []), max_distance=4)


@pytest.fixture
def key_joins(monkeypatch):
    """Record the join strategies used for joins on bucket keys."""
    join_strategies = set()

    def cut_lineage_spy(df):
        materialized_df = cut_lineage(df)
        join_strategies.update(
            re.findall(
                r"(\w+Join).*\nLeft keys \[\d+\]: \[key#\w+, _salt",
                get_physical_plan(df),
            )
        )
        return materialized_df

    monkeypatch.setattr(simhash, "cut_lineage", cut_lineage_spy)
    return join_strategies


def test_exploded_bucket_keys_are_not_broadcast(spark, key_joins):
    edges = near_duplicate_edges(table(spark, "fingerprint long", [(0,), (1,), (-1,)]))
    assert set(edges.collect()) == {(1, 0)}
    assert key_joins == {"SortMergeJoin"}


def test_grouping_documents_does_not_broadcast_bucket_keys(spark, key_joins):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    texts = [f"{original} {generate_text(rng, n)}" for n in range(12)]
    docs = table(spark, "doc_id long, text string", list(enumerate(texts)))
    assert near_duplicate_groups(docs).count() == len(texts)
    assert key_joins == {"SortMergeJoin"}


def test_large_bucket_blocks_are_not_broadcast(spark):
    fingerprints = table(spark, "fingerprint long", [(1 << bit,) for bit in range(12)])
    assert (
        broadcast_columns(
            spark, lambda: near_duplicate_edges(fingerprints, block_size=3)
        )
        == HOT_KEY_COLUMNS
    )


def test_grouping_documents_broadcasts_only_hot_keys(spark):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    texts = [f"{original} {generate_text(rng, n)}" for n in range(12)]
    docs = table(spark, "doc_id long, text string", list(enumerate(texts)))
    assert (
        broadcast_columns(spark, lambda: near_duplicate_groups(docs)) == HOT_KEY_COLUMNS
    )
