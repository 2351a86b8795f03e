"""Tests for Pitman-Yor sampling against exact distributions, and for scores against token counts and held-out text."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.llm.gibbs import SamplingSettings
from fitloom.llm.jobs import language_model_scores
from fitloom.llm.language_model import score_documents
from fitloom.llm.seating import PitmanYor, log_stirling_numbers
from tests.llm.corpus import (
    make_dataframe,
    lowercase_ascii,
    make_mixed_corpus,
    read_rows,
    split_words,
)

SHORT_SAMPLING = SamplingSettings(n_burn_in=1, n_samples=2)


def tokenize(text):
    return [*split_words(lowercase_ascii(text)), None]


def assert_counts_and_base(scores, rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize(text)
    )
    expected, total = [], counts.total()
    for doc_id, text in rows:
        token_counts = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10((token_counts + 1) / (total + len(counts) + 1)).sum()
        expected.append(
            (
                str(doc_id),
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                base_score,
            )
        )
    actual = [
        (str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scores
    ]
    assert sorted(actual) == [pytest.approx(row) for row in sorted(expected)]


@pytest.mark.parametrize(
    ("customers", "appeal"),
    [(2, 1), (9, 0.3), (300, 20), (2000, 0.2), (2000, 30), (2000, 900)],
)
def test_sampled_table_counts_match_exact_distribution(customers, appeal):
    process = PitmanYor(0.7, 1.0)
    counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers, 0.7)[-1] + counts * math.log(
        0.7 * appeal
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    stddev = math.sqrt(probs @ (counts - mean) ** 2)

    samples = process.draw_tables(
        np.full(20_000, customers), np.full(20_000, appeal), np.random.default_rng(1)
    )

    assert abs(samples.mean() - mean) < 0.08 * stddev
    assert samples.std() == pytest.approx(stddev, rel=0.05)


def test_gibbs_sampler_converges_to_enumerated_posterior():
    process = PitmanYor(0.6, 1.5)
    counts = np.array([5, 2])
    base_prob = 1 / 3
    rng = np.random.default_rng(2)
    stirling = np.exp(log_stirling_numbers(5, 0.6))

    def compute_weight(customers, tables):
        new_table_factor = math.prod(1.5 + 0.6 * i for i in range(sum(tables)))
        return (
            new_table_factor
            / math.prod(1.5 + i for i in range(sum(customers)))
            * stirling[customers, tables].prod()
        )

    def enumerate_table_counts(customers):
        return itertools.product(*(range(1, count + 1) for count in customers))

    states = [
        (lower, upper)
        for lower in enumerate_table_counts(counts)
        for upper in enumerate_table_counts(lower)
    ]
    weights = [
        compute_weight(counts, lower)
        * compute_weight(lower, upper)
        * base_prob ** sum(upper)
        for lower, upper in states
    ]

    lower, upper, samples = np.array([1, 1, 0]), np.array([1, 1, 0]), []
    for _ in range(4000):
        upper_weight = process.draw_mass(upper.sum(), rng) * base_prob
        upper = process.draw_tables(lower, np.full(3, upper_weight), rng)
        word_weights = process.draw_shares(lower, upper, upper_weight, rng)
        lower_weights = (
            process.draw_mass(lower.sum(), rng) * word_weights / word_weights.sum()
        )
        lower = process.draw_tables(np.append(counts, 0), lower_weights, rng)
        samples.append([lower[:2], upper[:2]])

    assert np.mean(samples, axis=0) == pytest.approx(
        np.average(states, axis=0, weights=weights), abs=0.1
    )


def test_scoring_handles_edge_cases_and_is_independent_of_partitioning(
    spark, small_blocks
):
    rows = make_mixed_corpus()
    train_filter = col("doc_id") % 3 != 0

    scores = score_documents(
        make_dataframe(spark, rows), train_filter, sampling=SHORT_SAMPLING
    ).collect()
    reordered_scores = score_documents(
        make_dataframe(spark, rows[::-1]).coalesce(1),
        train_filter,
        sampling=SHORT_SAMPLING,
    ).collect()

    assert_counts_and_base(
        scores, rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert Counter(scores) == Counter(reordered_scores)


def test_text_probabilities_sum_to_one(spark, small_blocks):
    rng = random.Random(5)
    train_texts = [
        " ".join(rng.choices("ab", k=rng.choice([0, 1, 1, 1, 1, 1, 2])))
        for _ in range(6000)
    ]
    texts = [
        " ".join(words)
        for length in range(8)
        for words in itertools.product(["a", "b", "new"], repeat=length)
    ]
    rows = [*((0, text) for text in train_texts), *((1, text) for text in texts)]

    scores = score_documents(
        make_dataframe(spark, rows), col("doc_id") == 0, sampling=SHORT_SAMPLING
    )

    assert scores.filter("doc_id = 1").selectExpr("sum(pow(10, score))").first()[
        0
    ] == pytest.approx(1, abs=1e-5)


def test_scores_are_zero_with_empty_training_set(spark):
    scores = score_documents(
        make_dataframe(spark, [(1, "a b"), (2, None)]),
        False,
        sampling=SamplingSettings(n_burn_in=1, n_samples=1),
    )

    assert sorted(scores.collect()) == [
        (1, False, 3, 0, 0, 0, 0, 1),
        (2, False, 1, 0, 0, 0, 0, 1),
    ]


def test_job_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    scores = language_model_scores(spark, sample_dir).collect()

    assert_counts_and_base(
        scores, read_rows(sample_dir, "documents", "doc_id", "text"), is_training
    )
    assert all(row.held_out != is_training(row.doc_id) for row in scores)
    assert np.median([row.score - row.base_score for row in scores if row.held_out]) > 0
