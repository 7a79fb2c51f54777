"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are multiplied by position-specific matrices and summed to predict the
next symbol's embedding. A symbol's score is the dot product of its embedding with that prediction, plus a bias and
its log frequency.
"""

import math
from typing import NamedTuple

import numpy as np

# End-of-document symbol. Also pads the context before the first document.
END_SYMBOL = 0

EMBEDDING_DIM = 24

# Examples per gradient step. Each group of NOISE_GROUP_SIZE examples shares NUM_NOISE_SAMPLES noise samples.
BATCH_SIZE = 2048
NOISE_GROUP_SIZE = 32
NUM_NOISE_SAMPLES = 16

# Symbols per scoring batch.
SCORING_BATCH_SIZE = 1 << 14


class Weights(NamedTuple):
    """Model parameters. The last column of ``targets`` is the bias."""

    contexts: np.ndarray
    positions: np.ndarray
    targets: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def replaced(self, flat_weights: np.ndarray) -> "Weights":
        chunks = np.split(
            flat_weights.astype(np.float32), np.cumsum([param.size for param in self])
        )
        return Weights(
            *(values.reshape(param.shape) for values, param in zip(chunks, self))
        )


def initialise_weights(num_symbols: int, seed: int) -> Weights:
    """Return initial weights that make the model equivalent to a unigram model."""
    contexts = (
        np.random.default_rng(seed)
        .normal(0, 0.1, (num_symbols, EMBEDDING_DIM))
        .astype(np.float32)
    )
    positions = np.stack([np.eye(EMBEDDING_DIM, dtype=np.float32)] * 2)
    return Weights(
        contexts, positions, np.zeros((num_symbols, EMBEDDING_DIM + 1), np.float32)
    )


def build_contexts(symbols: np.ndarray) -> np.ndarray:
    """Return the two symbols preceding each position in concatenated documents, never crossing a document boundary."""
    padded = np.concatenate([np.full(2, END_SYMBOL, symbols.dtype), symbols])
    return np.stack(
        [padded[1:-1], np.where(padded[1:-1] == END_SYMBOL, END_SYMBOL, padded[:-2])]
    )


def _scatter_add(
    row_indices: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    flat_indices = row_indices.reshape(-1, 1).astype(np.int64) * like.shape[
        1
    ] + np.arange(like.shape[1])
    return (
        np.bincount(flat_indices.ravel(), values.ravel(), like.size)
        .astype(np.float32)
        .reshape(like.shape)
    )


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a symbol came from the data rather than the noise distribution.

    The frequency term cancels because noise is sampled from the same unigram distribution.
    """
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(NUM_NOISE_SAMPLES)))


def compute_nce_gradients(
    weights: Weights,
    context_ids: np.ndarray,
    target_ids: np.ndarray,
    noise_ids: np.ndarray,
) -> Weights:
    """Compute the gradient of the NCE log-likelihood for discriminating ``target_ids`` from ``noise_ids``.

    ``noise_ids`` has one row per group of examples that share noise samples.
    """
    context_vectors = weights.contexts.take(context_ids, axis=0)
    predictions = np.ones((len(target_ids), EMBEDDING_DIM + 1), context_vectors.dtype)
    predictions[:, :-1] = (
        context_vectors[0] @ weights.positions[0]
        + context_vectors[1] @ weights.positions[1]
    )
    grouped_predictions = predictions.reshape(len(noise_ids), -1, EMBEDDING_DIM + 1)
    target_vectors = weights.targets.take(target_ids, axis=0)
    noise_vectors = weights.targets.take(noise_ids, axis=0)
    target_score_grad = (
        1 - _nce_posterior(np.einsum("ij,ij->i", predictions, target_vectors))[:, None]
    )
    noise_score_grad = -_nce_posterior(
        grouped_predictions @ noise_vectors.transpose(0, 2, 1)
    )
    prediction_grad = (
        target_score_grad * target_vectors
        + (noise_score_grad @ noise_vectors).reshape(predictions.shape)
    )[:, :-1]
    noise_vector_grad = (
        noise_score_grad.transpose(0, 2, 1) @ grouped_predictions
    ).reshape(-1, EMBEDDING_DIM + 1)
    return Weights(
        _scatter_add(
            context_ids,
            prediction_grad @ weights.positions.transpose(0, 2, 1),
            weights.contexts,
        ),
        context_vectors.transpose(0, 2, 1) @ prediction_grad,
        _scatter_add(
            np.append(target_ids, noise_ids),
            np.concatenate([target_score_grad * predictions, noise_vector_grad]),
            weights.targets,
        ),
    )


def train(
    initial_weights: Weights,
    symbols: np.ndarray,
    frequencies: np.ndarray,
    learning_rate: float,
    num_epochs: int,
    seed: int,
) -> Weights:
    """Run AdaGrad over ``symbols`` for ``num_epochs`` with seeded shuffling, and return the trained weights."""
    rng = np.random.default_rng(seed)
    weights = Weights(*map(np.copy, initial_weights))
    squared_grad_sums = Weights(*map(np.ones_like, initial_weights))
    context_ids = build_contexts(symbols)
    for _ in range(num_epochs):
        order = np.resize(
            rng.permutation(len(symbols)),
            (math.ceil(len(symbols) / NOISE_GROUP_SIZE), NOISE_GROUP_SIZE),
        )
        noise_ids = rng.choice(
            len(frequencies), (len(order), NUM_NOISE_SAMPLES), p=frequencies
        )
        for offset in range(0, len(order), BATCH_SIZE // NOISE_GROUP_SIZE):
            batch = slice(offset, offset + BATCH_SIZE // NOISE_GROUP_SIZE)
            indices = order[batch].ravel()
            grads = compute_nce_gradients(
                weights,
                context_ids.take(indices, axis=1),
                symbols[indices],
                noise_ids[batch],
            )
            for param, squared_grad_sum, grad in zip(weights, squared_grad_sums, grads):
                squared_grad_sum += grad * grad
                param += learning_rate * grad / np.sqrt(squared_grad_sum)
    return weights


def compute_log_normalisers(weights: Weights, frequencies: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of all symbol scores for every two-symbol context.

    A score is a sum over the two positions, so its exponential factorises and all normalisers can be computed in one
    matrix multiplication. This avoids relying on the scores being self-normalised.
    """
    scores = weights.contexts @ weights.positions @ weights.targets[:, :-1].T
    scores[0] += weights.targets[:, -1] + np.log(frequencies).astype(np.float32)
    max_scores = scores.max(axis=2, keepdims=True)
    scores -= max_scores
    lag1_factors, lag2_factors = np.exp(scores, out=scores)
    return np.log(lag1_factors @ lag2_factors.T) + max_scores[0] + max_scores[1].T


def compute_log_probabilities(
    weights: Weights,
    frequencies: np.ndarray,
    log_normalisers: np.ndarray,
    symbols: np.ndarray,
) -> np.ndarray:
    """Return the natural log probability of each symbol given the two preceding symbols."""
    lag1_ids, lag2_ids = build_contexts(symbols)
    lag1_projections, lag2_projections = weights.contexts @ weights.positions
    log_probs = (np.log(frequencies) + weights.targets[:, -1])[
        symbols
    ] - log_normalisers[lag1_ids, lag2_ids]
    target_vectors = np.ascontiguousarray(weights.targets[:, :-1])
    for offset in range(0, len(symbols), SCORING_BATCH_SIZE):
        batch = slice(offset, offset + SCORING_BATCH_SIZE)
        predictions = lag1_projections.take(
            lag1_ids[batch], axis=0
        ) + lag2_projections.take(lag2_ids[batch], axis=0)
        log_probs[batch] += np.einsum(
            "ij,ij->i", predictions, target_vectors.take(symbols[batch], axis=0)
        )
    return log_probs
