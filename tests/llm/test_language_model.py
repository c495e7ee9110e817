"""Tests for the log-bilinear language model: gradient, normalisation and training."""

import random

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, table
from trailhouse.llm.language_model import fit_language_model
from trailhouse.llm.log_bilinear import LogBilinear

WORD_CYCLE = "red green blue cyan pink grey".split()


@pytest.fixture
def network():
    network = LogBilinear(np.array([0.4, 0.3, 0.2, 0.1]), context=2, dimensions=3)
    network.state[0] = np.random.default_rng(0).normal(0, 0.5, network.state.shape[1])
    return network


def scores_above_prior(weights, context):
    input_embeddings, context_weights, output_embeddings, bias = np.split(
        weights, [15, 33, 45]
    )
    predicted_embedding = input_embeddings.reshape(5, 3)[
        context
    ].ravel() @ context_weights.reshape(6, 3)
    return output_embeddings.reshape(4, 3) @ predicted_embedding + bias


def test_probabilities_match_full_softmax(network):
    contexts = np.repeat([[4, 4], [0, 3], [3, 0], [0, 3]], 4, axis=0)
    actual = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(4), 4))
    ).reshape(4, 4)
    for context, probabilities in zip(contexts[::4], actual):
        expected = network.prior * np.exp(scores_above_prior(network.state[0], context))
        assert probabilities == pytest.approx(expected / expected.sum(), rel=1e-5)


def test_gradient_matches_finite_differences_of_noise_contrastive_loss(network):
    contexts = np.array([[4, 4], [0, 4], [1, 0], [1, 1]])
    targets = np.array([0, 1, 1, 3])
    noise = np.array([[0, 0, 2], [1, 2, 3]])

    def nce_loss(weights):
        total = 0
        for i, (context, target) in enumerate(zip(contexts, targets)):
            logits = scores_above_prior(weights, context) - np.log(3)
            total += np.logaddexp(0, -logits[target])
            total += np.logaddexp(0, logits[noise[i // 2]]).sum()
        return total

    weights = network.state[0].astype(float)
    numerical_gradient = [
        (nce_loss(weights + h) - nce_loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_learns_word_order_and_counts_rare_tokens_exactly(spark):
    rng = random.Random(0)
    texts = [
        " ".join((WORD_CYCLE * 60)[rng.randrange(6) :]) + f" rare{n % 40}"
        for n in range(200)
    ]
    model = fit_language_model(
        create_documents_df(spark, texts, clashing="token count"), head_tokens=8
    )
    assert (len(model.symbols.head), model.vocabulary_size) == (7, 47)

    eval_texts = [
        " ".join(WORD_CYCLE * 5),
        " ".join(WORD_CYCLE[::-1] * 5),
        "RARE7 unseen rare7",
        None,
        "",
    ]
    records = [*enumerate(eval_texts), (None, eval_texts[2]), (None, eval_texts[2])]
    docs = table(spark, "doc_id long, text string", records, clashing="score n_tokens")
    actual = {row.doc_id: row for row in model.score(docs).collect()}
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[0].score > actual[0].base_score + 10 > actual[1].score + 20
    unigram_probabilities = (np.array([5, 0, 5, 200]) + 0.1) / (
        model.train_tokens + 4.8
    )
    assert actual[2][1:3] == (4, 3)
    assert actual[2].base_score == pytest.approx(np.log10(unigram_probabilities).sum())
    assert actual[3][1:] == pytest.approx(actual[4][1:]) and actual[3].n_tokens == 1
    assert actual[None][1:] == pytest.approx([2 * value for value in actual[2][1:]])


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    (row,) = (
        fit_language_model(create_documents_df(spark, []))
        .score(create_documents_df(spark, ["a b"]))
        .collect()
    )
    assert row[1:4] == pytest.approx((3, 0, 0))
    assert -10 < row.score < 0
