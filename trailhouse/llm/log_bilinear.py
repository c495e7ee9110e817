"""The log-bilinear network used by :mod:`trailhouse.llm.language_model`.

The context symbols' embeddings are multiplied by position-specific matrices and summed into a
predicted embedding. A symbol's score is the dot product of its embedding with that prediction,
plus a bias. See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic
Language Models" (2012).
"""

import numpy as np
import pandas as pd

LEARNING_RATE = 0.1
NOISE_SAMPLES = 16

_MINIBATCH = 2048
_TOKENS_PER_NOISE_DRAW = 32
_CONTEXTS_PER_PRODUCT = 128


class LogBilinear:
    """Predicts one of ``len(prior)`` symbols. Context symbol ``len(prior)`` marks start of text.

    ``prior`` is the unigram distribution. It serves as the noise distribution in training and as
    part of the bias, so an untrained network predicts exactly the prior. ``state`` holds all
    weights and their AdaGrad accumulators, and can be averaged over networks that were trained
    from the same initial state.
    """

    def __init__(
        self, prior: np.ndarray, context: int, dimensions: int, seed: int = 0
    ) -> None:
        self.prior, self.context = prior, context
        n_symbols = len(prior)
        self._shapes = [
            (n_symbols + 1, dimensions),
            (context * dimensions, dimensions),
            (n_symbols, dimensions),
            (n_symbols,),
        ]
        self._ends = np.cumsum([np.prod(shape) for shape in self._shapes])
        self.state = np.zeros((2, self._ends[-1]), np.float32)
        self.state[1] = 1
        input_emb, projection, _, _ = self._split(self.state[0])
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        projection[:] = np.tile(np.eye(dimensions), (context, 1))

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over the shuffled examples, using noise-contrastive estimation."""
        n_draws = -(-len(targets) // _TOKENS_PER_NOISE_DRAW)
        order = np.resize(
            rng.permutation(len(targets)), n_draws * _TOKENS_PER_NOISE_DRAW
        )
        counts = rng.multinomial(n_draws * NOISE_SAMPLES, self.prior)
        noise = rng.permutation(np.repeat(np.arange(len(counts)), counts)).reshape(
            n_draws, -1
        )
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        weights, squared_grad_sums = self.state
        for start in range(0, len(order), _MINIBATCH):
            stop = start + _MINIBATCH
            batch_noise = noise[
                start // _TOKENS_PER_NOISE_DRAW : stop // _TOKENS_PER_NOISE_DRAW
            ]
            gradient = self.gradient(
                contexts[start:stop], targets[start:stop], batch_noise
            )
            squared_grad_sums += gradient * gradient
            weights -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss for classifying targets versus noise.

        Examples are split into equal-sized contiguous groups, each sharing one row of ``noise``.
        """
        input_emb, projection, output_emb, bias = self._split(self.state[0])
        log_k = np.float32(np.log(noise.shape[1]))
        context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_emb @ projection
        groups = predicted.reshape(len(noise), -1, predicted.shape[1])
        pos_emb = output_emb.take(targets, axis=0)
        neg_emb = output_emb.take(noise, axis=0)
        pos_error = (
            _sigmoid(np.einsum("ij,ij->i", predicted, pos_emb) + bias[targets] - log_k)
            - 1
        )
        neg_error = _sigmoid(
            groups @ neg_emb.transpose(0, 2, 1) + (bias[noise] - log_k)[:, None]
        )
        grad_pred = pos_error[:, None] * pos_emb + (neg_error @ neg_emb).reshape(
            predicted.shape
        )

        gradient = np.zeros_like(self.state[0])
        grad_input_emb, grad_projection, grad_output_emb, grad_bias = self._split(
            gradient
        )
        _scatter_add(grad_input_emb, contexts, grad_pred @ projection.T)
        grad_projection += context_emb.T @ grad_pred
        _scatter_add(grad_output_emb, targets, pos_error[:, None] * predicted)
        _scatter_add(grad_output_emb, noise, neg_error.transpose(0, 2, 1) @ groups)
        _scatter_add(grad_bias[:, None], targets, pos_error)
        _scatter_add(grad_bias[:, None], noise, neg_error.sum(axis=1))
        return gradient

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalised over all symbols.

        The normaliser is computed once for each distinct context.
        """
        input_emb, projection, output_emb, bias = self._split(self.state[0])
        weights = np.column_stack(
            [output_emb, bias + np.log(self.prior, dtype=np.float32)]
        )
        distinct, inverse = _distinct_rows(contexts, len(input_emb))
        predicted = np.ones((len(distinct), weights.shape[1]), np.float32)
        predicted[:, :-1] = (
            input_emb.take(distinct, axis=0).reshape(-1, len(projection)) @ projection
        )
        exp_sums = np.empty(len(distinct), np.float32)
        ones = np.ones(len(weights), np.float32)
        weights_t = np.ascontiguousarray(weights.T)
        for start in range(0, len(distinct), _CONTEXTS_PER_PRODUCT):
            logits = predicted[start : start + _CONTEXTS_PER_PRODUCT] @ weights_t
            exp_sums[start : start + _CONTEXTS_PER_PRODUCT] = (
                np.exp(logits, out=logits) @ ones
            )
        log_probs = -np.log(exp_sums)[inverse]
        for start in range(0, len(targets), _MINIBATCH):
            batch = slice(start, start + _MINIBATCH)
            operands = predicted.take(inverse[batch], axis=0), weights.take(
                targets[batch], axis=0
            )
            log_probs[batch] += np.einsum("ij,ij->i", *operands)
        return log_probs

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of context embeddings, position matrices, target embeddings and biases."""
        parts = np.split(flat, self._ends[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add in place like ``np.add.at``, which is many times slower on unpickled arrays."""
    width = table.shape[1]
    flat_indices = row_indices.reshape(-1, 1) * np.int64(width) + np.arange(width)
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )


def _distinct_rows(rows: np.ndarray, radix: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and inverse indices. All values must be less than ``radix``."""
    inverse = rows[:, 0].astype(np.int64)
    for column in rows.T[1:]:
        inverse, _ = pd.factorize(inverse * radix + column)
    distinct_indices = np.zeros(inverse.max(initial=-1) + 1, np.int64)
    distinct_indices[inverse] = np.arange(len(rows))
    return rows.take(distinct_indices, axis=0), inverse
