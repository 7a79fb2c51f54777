import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourpanel.llm import language_model, log_bilinear
from tests.llm.support import EDGE_CASE_DOCUMENTS, VOCABULARY, documents
from tests.support import assert_rows_equal


def generate_random_weights(num_symbols):
    rng = np.random.default_rng(0)
    shapes = (param.shape for param in log_bilinear.initialise_weights(num_symbols, 0))
    return log_bilinear.Weights(*(rng.normal(0, 0.3, shape) for shape in shapes))


def compute_logits(weights, prev1, prev2):
    predicted = (
        weights.contexts[prev1] @ weights.positions[0]
        + weights.contexts[prev2] @ weights.positions[1]
    )
    return weights.targets @ np.append(predicted, 1)


def test_log_probabilities_match_full_softmax():
    weights = generate_random_weights(9)
    frequencies = np.arange(1, 10) / 45
    normalisers = log_bilinear.compute_log_normalisers(weights, frequencies)
    log_probs = log_bilinear.compute_log_probabilities(
        weights, frequencies, normalisers, np.array([3, 5, 8, 0, 2, 0])
    )
    for log_prob, (symbol, prev1, prev2) in zip(
        log_probs, [(3, 0, 0), (5, 3, 0), (8, 5, 3), (0, 8, 5), (2, 0, 0), (0, 2, 0)]
    ):
        unnormalised = frequencies * np.exp(compute_logits(weights, prev1, prev2))
        assert log_prob == pytest.approx(
            math.log(unnormalised[symbol] / unnormalised.sum()), abs=1e-5
        )


def test_nce_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = generate_random_weights(9)
    history = rng.integers(9, size=(2, 6))
    targets = rng.integers(9, size=6)
    noise = rng.integers(9, size=(2, log_bilinear.NUM_NOISE_SAMPLES))
    direction = [rng.normal(size=param.shape) for param in weights]

    def compute_objective(step):
        perturbed = log_bilinear.Weights(
            *(param + step * delta for param, delta in zip(weights, direction))
        )
        odds = [
            np.exp(compute_logits(perturbed, *history[:, n]))
            / log_bilinear.NUM_NOISE_SAMPLES
            for n in range(6)
        ]
        return -sum(
            np.log1p(1 / odds[n][targets[n]]) + np.log1p(odds[n][noise[n // 3]]).sum()
            for n in range(6)
        )

    derivative = sum(
        map(
            np.vdot,
            log_bilinear.compute_nce_gradients(weights, history, targets, noise),
            direction,
        )
    )
    assert derivative == pytest.approx(
        (compute_objective(1e-6) - compute_objective(-1e-6)) / 2e-6, rel=1e-4
    )


def test_counts_and_base_scores_are_exact_beyond_broadcast_vocabulary(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(language_model, "HEAD_TOKENS", 50)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "KaKaKa unseen " + "y" * 100 + " zuzuzu"),
        (2, "y" * 100),
    ]
    tokenised_docs = [[*(row[1] or "").encode().lower().split(), None] for row in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenised_docs)
        if row[0] != 1
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            row[0] == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )
        for row, tokens in zip(rows, tokenised_docs)
        for base_score in [
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        ]
    ]
    docs_df = documents(spark, rows).withColumn("score", F.lit("clash"))
    scored = language_model.score_documents(docs_df, F.col("doc_id") == 1).toArrow()
    assert_rows_equal(scored.drop_columns(["score", "perplexity"]), expected)
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_symbol_mass_sums_smoothed_token_counts_and_one_unknown_token(spark):
    vocabulary = language_model.build_vocabulary(documents(spark, EDGE_CASE_DOCUMENTS))
    masses = np.bincount(
        vocabulary.head["symbol"], np.asarray(vocabulary.head["count"]) + 0.5
    )
    masses[: 1 + language_model.CLASSES] += 0.5
    masses[log_bilinear.END_SYMBOL] += len(EDGE_CASE_DOCUMENTS)
    assert masses.tolist() == vocabulary.masses.tolist()
    hashed_rows = [
        row
        for row in vocabulary.head.to_pylist()
        if row["symbol"] <= language_model.CLASSES
    ]
    assert hashed_rows and all(
        row["symbol"] == language_model._hash_token_to_class(row["token"])
        for row in hashed_rows
    )


def test_model_learns_word_order_independently_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 40_000)
    rng = random.Random(0)

    def generate_random_walk():
        indices = np.cumsum(rng.choices([1, 2], k=200)) + rng.randrange(40)
        return [VOCABULARY[index % 40] for index in indices]

    held_out_words = generate_random_walk()
    texts = [
        held_out_words,
        rng.sample(held_out_words, len(held_out_words)),
        *(generate_random_walk() for _ in range(500)),
    ]
    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    scored, scored_repartitioned = (
        language_model.score_documents(df, F.col("doc_id") < 2)
        .toArrow()
        .sort_by("doc_id")
        for df in (docs_df, docs_df.repartition(3))
    )
    ordered, shuffled = scored[:2].to_pylist()
    assert shuffled["score"] < ordered["base_score"] < ordered["score"]
    assert 2 < ordered["perplexity"] < 4
    assert_rows_equal(scored, scored_repartitioned)
