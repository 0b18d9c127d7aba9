"""Tests for the Pitman-Yor language model: token counts, normalization and sampling against exact enumeration."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    make_edge_case_rows,
    get_texts_by_id,
    documents,
    prose,
    words_of,
)
from tests.support.tables import assert_same_rows
from tickertalk.llm.language_model import SamplerConfig, score_texts
from tickertalk.llm.queries import language_model_scores
from tickertalk.llm.restaurants import PitmanYorPrior

FAST_SAMPLER = SamplerConfig(burn_in=1, samples=2)


def exact_table_count_distribution(
    customers: int, rate: float, discount: float
) -> np.ndarray:
    """Return the Chinese restaurant process table count PMF, summing seating weights one customer at a time."""
    weights = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        weights = np.append(
            weights * (num_seated - discount * np.arange(num_seated + 1)), 0
        ) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


def test_counts_and_base_scores_with_multiple_partitions_and_edge_cases(spark):
    rows = [(seed, prose(seed % 50, 300)) for seed in range(80)] + make_edge_case_rows()
    tokens_by_id = {
        doc_id: [*words_of(text), None]
        for doc_id, text in get_texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if doc_id % 7
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id % 7 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    ]
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") % 7 == 0, FAST_SAMPLER, part_bytes=50_000
    )
    assert_same_rows(scores_df.drop("score", "perplexity"), expected, tolerance=1e-6)


def test_mcmc_average_approximates_exact_posterior_predictive(spark):
    """Use identical one-word texts so each context has one successor and the posterior can be enumerated."""
    num_copies = 12
    context_prior = PitmanYorPrior(0.5, 4)
    root_prior = PitmanYorPrior(0.1, 300)
    docs = documents(
        spark, [*((doc_id, "a") for doc_id in range(num_copies)), (-1, "")]
    )
    scores_df = score_texts(
        docs,
        col("doc_id") < 0,
        SamplerConfig(context_prior, root_prior, burn_in=1, samples=8),
    )

    # The strong root prior keeps "a", the end token and the unknown token near probability 1/3 each.
    table_counts = np.arange(num_copies + 1)
    new_table_weights = np.cumprod(
        context_prior.strength + context_prior.discount * (table_counts - 1)
    )
    posterior_weights = (
        exact_table_count_distribution(num_copies, 1 / 3, context_prior.discount)
        * new_table_weights
    )
    expected_backoff = (
        context_prior.strength
        + context_prior.discount
        * posterior_weights
        @ table_counts
        / posterior_weights.sum()
    ) / (context_prior.strength + num_copies)
    initial_backoff = (context_prior.strength + context_prior.discount) / (
        context_prior.strength + num_copies
    )
    actual_backoff = 3 * 10 ** scores_df.filter("held_out").first().score
    assert (
        abs(actual_backoff - expected_backoff)
        < abs(expected_backoff - initial_backoff) / 2
    )


def test_initial_state_matches_kneser_ney(spark):
    """The initial state is deterministic: one customer per word at the root and one table per bigram."""
    rows = [(1, "a b"), (2, "a b"), (3, "b a z")]
    config = SamplerConfig(
        PitmanYorPrior(0.5, 1), PitmanYorPrior(0.5, 1), burn_in=0, samples=1
    )
    scores_df = score_texts(documents(spark, rows), col("doc_id") == 3, config)
    unknown_prob = (1 + 0.5 * 3) / (1 + 3) / 4
    unigram_prob = 0.5 / (1 + 3) + unknown_prob
    bigram_prob = (2 - 0.5 + 1.5 * unigram_prob) / 3
    backoff_weight = 1.5 / 3
    assert bigram_prob + backoff_weight * (
        2 * unigram_prob + unknown_prob
    ) == pytest.approx(1)
    doc_probs = [
        bigram_prob**3,
        bigram_prob**3,
        (backoff_weight * unigram_prob) ** 2
        * backoff_weight
        * unknown_prob
        * unigram_prob,
    ]
    assert_same_rows(
        scores_df.select("doc_id", "score"), zip((1, 2, 3), map(math.log10, doc_probs))
    )


def test_held_out_perplexity_beats_unigram_baseline(spark, sample_data):
    held_out_df = language_model_scores(spark, sample_data).filter("held_out")
    model_score, base_score = held_out_df.selectExpr(
        "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)"
    ).first()
    assert 10**-model_score < 10**-base_score / 3


def test_empty_training_set_and_empty_input(spark):
    config = SamplerConfig(burn_in=1, samples=1)
    scores_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), config
    )
    assert_same_rows(
        scores_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_texts(documents(spark, []), lit(None), config).collect() == []


@pytest.mark.parametrize(
    "customers, rate", [(2, 0.3), (7, 2.0), (40, 0.01), (128, 30.0)]
)
def test_table_counts_match_exact_conditional_distribution(customers, rate):
    samples = PitmanYorPrior(0.75, 1).draw_tables(
        np.full(40_000, customers), np.full(40_000, rate), np.random.default_rng(0)
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert frequencies == pytest.approx(
        exact_table_count_distribution(customers, rate, 0.75), abs=0.01
    )


@pytest.mark.parametrize(
    "customers, rate",
    [(129, 0.5), (500, 40.0), (3000, 900.0), (200, 1e6), (1000, 1e-9)],
)
def test_table_counts_match_exact_mean_for_large_customer_counts(customers, rate):
    samples = PitmanYorPrior(0.75, 1).draw_tables(
        np.full(20_000, customers), np.full(20_000, rate), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        exact_table_count_distribution(customers, rate, 0.75)
        @ np.arange(customers + 1),
        rel=0.02,
    )
