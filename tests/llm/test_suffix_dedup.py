"""Tests for difference-cover suffix sorting and exact substring deduplication."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import suffix_dedup
from fitloom.llm.anchors import find_segments
from fitloom.llm.jobs import repeated_strings
from fitloom.llm.suffix_array import COVER, PERIOD, SuffixSorter
from fitloom.llm.suffix_dedup import remove_repeated_strings
from fitloom.llm.text import Texts
from tests.llm.corpus import (
    assert_rows_equal,
    find_covered_positions,
    sha256_hex,
    make_dataframe,
    make_mixed_corpus,
    read_rows,
    sliding_windows,
    split_words,
    write_corpus,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"\0", b"ab", b"\xff", b"aab\n"]), st.integers(1, 150)
    )
).map(lambda runs: b"".join(pattern * n_repeats for pattern, n_repeats in runs))


def expected_byte_dedup_rows(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(substring) for text in texts for substring in sliding_windows(text, length)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = find_covered_positions(
            text, length, lambda substring: counts[hash(substring)] > 1
        )
        n_spans = sum(position - 1 not in removed for position in removed)
        yield doc_id, len(text), len(removed), n_spans, bytes(
            byte for i, byte in enumerate(text) if i not in removed
        )


def find_repeated_word_positions(rows, window_size):
    texts = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        hash(window)
        for words in texts
        for window in sliding_windows(words, window_size)
    )
    for words in texts:
        yield find_covered_positions(
            words, window_size, lambda window: counts[hash(window)] > 1
        )


def test_difference_cover_generates_all_residues():
    assert set(np.subtract.outer(COVER, COVER).ravel() % PERIOD) == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY.filter(len), st.integers(8, 500))
def test_concatenated_buckets_form_suffix_array(data, bucket_size):
    buckets = list(SuffixSorter(data).buckets(np.arange(len(data)), bucket_size))

    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_bucket_size_is_bounded_when_all_bytes_are_identical():
    assert (
        max(map(len, SuffixSorter(b"a" * 20_000).buckets(np.arange(20_000), 500))) < 600
    )


@settings(deadline=None)
@given(
    st.lists(
        REPETITIVE_BYTES_STRATEGY | st.binary(max_size=300), min_size=1, max_size=4
    ),
    st.integers(1, 70),
)
def test_segments_cover_each_substring_once_and_duplicates_share_anchor(docs, length):
    texts = Texts(pa.array(docs))
    anchors = {}
    starts = []

    for first_start, n_starts, n_repeats, anchor, key in zip(
        *find_segments(texts, length), strict=True
    ):
        for offset in range(n_starts + n_repeats):
            starts.append(first_start + offset)
            substring_anchor = key, anchor - offset % n_starts
            assert (
                anchors.setdefault(
                    texts.data[first_start + offset : first_start + offset + length],
                    substring_anchor,
                )
                == substring_anchor
            )

    assert starts == [
        pos
        for start, end in zip(texts.starts, texts.ends)
        for pos in range(start, end - length + 1)
    ]


@pytest.mark.parametrize("length", [400, 30])
def test_matches_brute_force_when_frequent_anchors_are_split(
    spark, small_blocks, monkeypatch, length
):
    rows = make_mixed_corpus()
    strides = []
    original_split = suffix_dedup._split
    monkeypatch.setattr(suffix_dedup, "_KEYS_PER_SHARD", 4000 // length)
    monkeypatch.setattr(
        suffix_dedup,
        "_split",
        lambda *args: strides.append(args[-1]) or original_split(*args),
    )

    result = remove_repeated_strings(make_dataframe(spark, rows), length=length)

    assert_rows_equal(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept"),
        expected_byte_dedup_rows(rows, length),
    )
    assert strides[-1] == 1


def test_matches_can_overlap_but_never_cross_documents(spark):
    rows = [
        (1, "xaaaaay"),
        (2, "12"),
        (3, "34"),
        (4, "12\n34"),
        (5, "-bcdé"),
        (6, "bcdè+"),
        (7, None),
    ]

    result = {
        row.doc_id: row
        for row in remove_repeated_strings(
            make_dataframe(spark, rows), length=4
        ).collect()
    }

    assert [result[doc_id].kept for doc_id in range(1, 8)] == [
        b"xy",
        b"12",
        b"34",
        b"12\n34",
        b"-\xa9",
        b"\xa8+",
        b"",
    ]
    assert result[1].spans == [(1, 6)]


def test_passages_match_brute_force_without_affecting_byte_dedup(spark, small_blocks):
    rows = make_mixed_corpus()
    expected = zip(
        expected_byte_dedup_rows(rows, 400),
        find_repeated_word_positions(rows, 51),
        strict=True,
    )

    result = remove_repeated_strings(make_dataframe(spark, rows), passage_words=51)

    actual = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept", "n_passage_words"
    )
    assert_rows_equal(
        actual,
        [(*dedup_row, len(word_positions)) for dedup_row, word_positions in expected],
    )


def test_passages_match_whole_words_ignore_spacing_and_never_cross_documents(spark):
    rows = [
        (1, "é a b c d"),
        (2, "a\tb\n c dx"),
        (3, "p q"),
        (4, "r"),
        (5, "p q r"),
        (6, "z z z z"),
        (7, None),
    ]

    result = (
        remove_repeated_strings(make_dataframe(spark, rows), passage_words=3)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.passages for row in result] == [
        [(3, 8)],
        [(0, 6)],
        [],
        [],
        [],
        [(0, 7)],
        [],
    ]
    assert [row.n_passage_words for row in result] == [3, 3, 0, 0, 0, 4, 0]


def test_job_reports_passages_over_fifty_words_below_removal_threshold(spark, tmp_path):
    text_51_words, text_50_words = (
        " ".join(f"{letter}{i}" for i in range(n_words))
        for letter, n_words in [("a", 51), ("b", 50)]
    )
    rows = [
        (1, f"one {text_51_words} two"),
        (2, f"three {text_51_words}"),
        (3, f"{text_50_words} four"),
        (4, f"{text_50_words} five"),
    ]

    result = repeated_strings(spark, write_corpus(tmp_path, rows))

    assert_rows_equal(
        result,
        [
            (
                doc_id,
                len(text),
                0,
                0,
                sha256_hex(text),
                51 if text_51_words in text else 0,
            )
            for doc_id, text in rows
        ],
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    reference_results = zip(
        expected_byte_dedup_rows(rows, 400),
        find_repeated_word_positions(rows, 51),
        strict=True,
    )
    expected = [
        (*counts, sha256_hex(kept_bytes), len(word_positions))
        for (*counts, kept_bytes), word_positions in reference_results
    ]

    assert_rows_equal(repeated_strings(spark, sample_dir), expected)
