"""Tests for quality rule metrics, quantile sketches and adaptive outlier thresholds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitloom.llm.jobs import quality_verdicts
from fitloom.llm.quality import evaluate_quality
from fitloom.llm.quantiles import QuantileSketch
from fitloom.sources.tables import create_small_table
from tests.llm.corpus import (
    assert_rows_equal,
    find_covered_positions,
    make_dataframe,
    make_mixed_corpus,
    generate_text,
    read_rows,
    sliding_windows,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_row(doc_id, text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(sliding_windows(words, 8))
    n_repeated = len(
        find_covered_positions(words, 8, lambda window: window_counts[window] > 1)
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rows = [
        *make_mixed_corpus(),
        (900, "a #\na #\r\n \n \na #\n<b>"),
        (901, "x " * 9 + generate_text(6, 21, 10**9)),
    ]

    result = evaluate_quality(
        make_dataframe(spark, [(*row, None, None) for row in rows], SCHEMA)
    )

    assert_rows_equal(
        result.select(BASE_COLUMNS), [expected_base_row(*row) for row in rows]
    )
    assert result.filter(
        "kept IS NULL OR kept AND base_failed OR size != 'own'"
    ).isEmpty()


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.random.default_rng(1).lognormal(size=5000) * (np.arange(5000) % 10 > 0)
    sketch = QuantileSketch()
    df = create_small_table(
        spark, zip(np.arange(5000) % 7, values), "part long, x double"
    ).withColumn("all", lit(0))
    levels = {"a": 0.05, "b": 0.25, "c": 0.75, "d": 1.0}

    merged = sketch.merge(sketch.build(df, ["all", "part"], df.x), ["all"])

    exact = np.quantile(values, list(levels.values()), method="inverted_cdf")
    assert sketch.quantiles(merged, ["all"], levels).first()[1:] == pytest.approx(
        [5000, *exact], rel=0.01, abs=1e-8
    )
    assert_rows_equal(merged, map(tuple, sketch.build(df, ["all"], df.x).collect()))


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, as_if_huge):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace(" ", "* ", 30)

    rows = [(0, generate_text(seed, 60), "en", "news") for seed in range(800)]
    rows += [
        (0, make_symbol_heavy_text(seed), lang, "code")
        for seed in range(110)
        for lang in ("en", None)
    ]
    groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "tiny"),
        (None, "tiny"),
        ("code", None),
    ]
    rows += [
        (doc_id, make_symbol_heavy_text(doc_id), *group)
        for doc_id, group in enumerate(groups, 1)
    ]
    rows += [
        (6, generate_text(6, 60).upper(), "en", "news"),
        (7, generate_text(7, 60) + " & co", "en", "news"),
    ]

    rejected = (
        evaluate_quality(make_dataframe(spark, rows, SCHEMA))
        .filter("NOT kept")
        .selectExpr("doc_id", "failed_rules[0]")
    )

    assert_rows_equal(
        rejected, [(1, "symbols"), (3, "symbols"), (5, "symbols"), (6, "capitals")]
    )


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))

    confusion_counts = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in verdicts.filter("NOT base_failed").collect()
    )

    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        verdicts.select(BASE_COLUMNS), [expected_base_row(*row) for row in rows]
    )
    assert confusion_counts[1, False] <= 0.01 * confusion_counts[1, True]
    assert confusion_counts[0, True] <= 0.1 * confusion_counts[0, False]
