"""Tests for source mixing: target sizes, sampling rates and copy counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fitloom.llm.jobs import source_mix
from fitloom.llm.mixing import explode_copies, fixed_weights, plan_mix, cyclic_weights
from tests.llm.corpus import (
    assert_rows_equal,
    make_dataframe,
    make_mixed_corpus,
    read_rows,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped
        }


def assert_follows_targets(plan_rows: list, sources: list):
    sizes = Counter()
    sampled_sizes = Counter()
    variances = Counter()
    for row, source in zip(plan_rows, sources, strict=True):
        sizes[source] += row.size
        sampled_sizes[source] += row.size * row.n_copies
        variances[source] += row.size**2 / 4
    targets = compute_expected_targets(sizes)
    for row, source in zip(plan_rows, sources, strict=True):
        rate = targets[source] / (sizes[source] or 1)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert math.floor(rate) <= row.n_copies <= math.ceil(rate)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 4 * math.sqrt(variances[source])
        for source in sizes
    )


def test_mix_handles_edge_cases_skew_and_capped_sources(spark, as_if_huge):
    sources = [None, "", "Z", "a", "\uffff", "😀"]
    rows = [(*row, sources[i % 6]) for i, row in enumerate(make_mixed_corpus())]
    rows += [(i, "w " * (i % 50), "hot") for i in range(1000, 5000)] + [
        (1, None, "hollow"),
        (2, "one", "tiny"),
    ]
    docs = make_dataframe(spark, rows, SCHEMA)

    plan_rows = plan_mix(docs, cyclic_weights([1, 2, 3])).collect()

    assert Counter((row.doc_id, row.size, row.key) for row in plan_rows) == Counter(
        (doc_id, len(split_words(text)), "own") for doc_id, text, _ in rows
    )
    assert_follows_targets(plan_rows, [row.source for row in plan_rows])
    assert_rows_equal(
        plan_mix(docs.repartition(5, "text"), cyclic_weights([1, 2, 3])),
        map(tuple, plan_rows),
    )


def test_fixed_weights_and_size_column_produce_expected_copies(spark):
    rows = [(1, 10, "a"), (2, 10, None), (3, 20, "b"), (4, None, "a")]
    docs = make_dataframe(spark, rows, "doc_id long, n long, source string")

    mixed_df = explode_copies(
        plan_mix(docs, fixed_weights({"a": 2, None: 1}), budget=0.75, size_col="n")
    )

    assert_rows_equal(
        mixed_df.select("doc_id", "copy_no"), [(1, 0), (1, 1), (2, 0), (4, 0), (4, 1)]
    )


def test_multiple_trials_reduce_error_for_small_sources_and_preserve_sampling_rates(
    spark,
):
    rows = [(i, 5 + i // 100 % 4 * 30, str(i % 100)) for i in range(8000)]
    docs = make_dataframe(spark, rows, "doc_id long, n long, source string")

    def compute_max_relative_error(plan_df):
        errors = plan_df.groupBy("source").agg(
            expr("abs(sum(size * n_copies) / max(target) - 1) AS miss")
        )
        return errors.agg(F.max("miss")).first()[0]

    single_trial_df, multi_trial_df = (
        plan_mix(docs, fixed_weights({}, 1), budget=0.3, size_col="n", n_trials=n)
        for n in (1, 64)
    )

    assert (
        compute_max_relative_error(multi_trial_df)
        < 0.03
        < 0.3
        < compute_max_relative_error(single_trial_df)
    )
    assert [
        row[1] for row in multi_trial_df.groupBy("size").avg("n_copies").collect()
    ] == pytest.approx([0.3] * 4, abs=0.035)


def test_job_meets_targets_on_sample_corpus(spark, sample_dir):
    sources = dict(read_rows(sample_dir, "documents", "doc_id", "source"))

    plan_rows = source_mix(spark, sample_dir).collect()

    assert sorted(row.doc_id for row in plan_rows) == sorted(sources)
    assert all(row.taken == row.size * row.n_copies for row in plan_rows)
    assert_follows_targets(plan_rows, [sources[row.doc_id] for row in plan_rows])
