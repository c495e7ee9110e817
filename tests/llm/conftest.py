"""Fixtures for corpus data directories and tokenizer files."""

import random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_tables
from trailhouse.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Path to unsorted edge-case tables with nulls, duplicates, ties and very long texts."""
    rng = random.Random(0)
    texts = (
        EDGE_CASE_TEXTS * 2
        + [generate_text(rng, 30) for _ in range(40)]
        + ["hot copy"] * 40
    )
    doc_ids = rng.sample(range(-50, 500), len(texts))
    docs = [
        (
            doc_id,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["a", "a", "b", None]),
            None,
        )
        for doc_id, text in zip(doc_ids, texts)
    ]
    vectors = [[rng.choice([-0.5, 0, 0.25]) for _ in range(4)] for _ in range(40)]
    vectors += [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [1.0, None],
        [float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=docs,
        labels=[
            (i, rng.choice([0, 1, None]), rng.choice([0, 0, 0, 1, None]))
            for i in doc_ids
        ],
        embeddings=[(50 * i - 200, vector) for i, vector in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Path to empty corpus tables."""
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return corpus.tokenizer_file(corpus.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return corpus.tokenizer_file(corpus.WORD_TOKENIZER)
