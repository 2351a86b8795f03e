"""Tests for removing passages that already appear in an earlier document."""

import math

import pytest

from fitloom.llm.jobs import repeated_passages
from fitloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_rows_equal,
    find_covered_positions,
    sha256_hex,
    make_dataframe,
    make_mixed_corpus,
    read_rows,
    sliding_windows,
    split_words,
)


def expected_word_dedup_rows(rows, window_size):
    ranked = [
        (math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    first_seen = {
        window: rank
        for rank, words in sorted(ranked, reverse=True)
        for window in sliding_windows(words, window_size)
    }
    for (doc_id, _), (rank, words) in zip(rows, ranked, strict=True):
        removed = find_covered_positions(
            words, window_size, lambda window, rank=rank: first_seen[window] < rank
        )
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(("window", "counters"), [(13, 4.0), (13, 0.01), (1, 4.0)])
def test_matches_brute_force_regardless_of_sketch_collisions(
    spark, small_blocks, window, counters
):
    rows = make_mixed_corpus()

    result = remove_repeated_passages(
        make_dataframe(spark, rows), window=window, counters_per_window=counters
    ).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(
        expected_word_dedup_rows(rows, window), key=str
    )


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x\n\na  b\tc d e\n"),
        (3, " c d e f"),
        (4, "A b c"),
        (5, None),
    ]

    result = remove_repeated_passages(
        make_dataframe(spark, rows, "no int, body string"),
        window=3,
        id_col="no",
        text_col="body",
    )

    expected = [
        (1, "a b c a b c", 6, 0),
        (2, "x\n\nd e\n", 6, 3),
        (3, " f", 4, 3),
        (4, "A b c", 3, 0),
        (5, "", 0, 0),
    ]
    assert_rows_equal(result, expected)


def test_all_passes_reuse_single_text_shuffle(spark, sample_dir):
    result = repeated_passages(spark, sample_dir)
    expected = expected_word_dedup_rows(
        read_rows(sample_dir, "documents", "doc_id", "text"), 13
    )

    assert_rows_equal(
        result,
        [
            (*counts, sha256_hex(deduplicated_text))
            for *counts, deduplicated_text in expected
        ],
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
