"""Tests for Wu-Manber phrase search and benchmark contamination detection."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.decontamination import mark_contamination
from fitloom.llm.jobs import benchmark_contamination
from fitloom.llm.text import Texts, Words
from fitloom.llm.wu_manber import PhraseSearch
from tests.llm.corpus import (
    assert_rows_equal,
    expected_contamination_rows,
    sha256_hex,
    make_dataframe,
    make_mixed_corpus,
    generate_text,
    read_rows,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_STRATEGY = st.sampled_from([b"a", b"b", b"ab"])


def make_words(*texts) -> Words:
    return Words(Texts(pa.array(texts, pa.binary())))


def summarize_contamination(marked_df):
    return marked_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )


@settings(deadline=None)
@given(
    st.lists(WORD_STRATEGY, max_size=600),
    st.lists(st.lists(WORD_STRATEGY, min_size=1, max_size=7), max_size=6),
)
def test_search_finds_every_occurrence_once(text, patterns):
    phrases = [b" ".join(pattern) for pattern in patterns]
    search = PhraseSearch(make_words(*phrases), 7)

    starts, ends, phrase_ids = search.find(make_words(b"  ".join(text)))

    matches = zip(
        starts,
        ends,
        (phrases[search.holders(phrase_id)[0]] for phrase_id in phrase_ids),
    )
    spans = (
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 7, len(text)) + 1)
    )
    passages = ((start, end, b" ".join(text[start:end])) for start, end in spans)
    assert sorted(matches) == [passage for passage in passages if passage[2] in phrases]


def test_search_shifts_skip_most_words(monkeypatch):
    search = PhraseSearch(make_words(generate_text(1, 13)), 13)
    words = make_words(generate_text(2, 50_000))
    visited = []
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: visited.extend(indices) or Words.hashes(words, indices),
    )

    assert search.find(words).size == 0
    assert len(visited) < len(words) / 3


@pytest.mark.parametrize("part_bytes", [2**20, 200])
def test_matches_brute_force_with_one_or_many_partitions(spark, part_bytes):
    rows = make_mixed_corpus()
    passage = generate_text(1, 120).split()
    items = [
        (i, ", ".join(passage[i * 5 : i * 5 + 20]).upper().replace("É", "é"))
        for i in (1, 2, 9, 10)
    ]
    items += [
        (9, "One!"),
        (9, "One!"),
        (None, "ab ab"),
        (20, None),
        (21, "?!"),
        (22, "nul byte"),
        (23, "unseen"),
    ]

    marked_df = mark_contamination(
        make_dataframe(spark, rows),
        make_dataframe(spark, items, ITEM_SCHEMA),
        part_bytes=part_bytes,
    )

    assert_rows_equal(
        summarize_contamination(marked_df), expected_contamination_rows(rows, items)
    )
    assert marked_df.select("spans", "`a.b`").distinct().collect() == [("own", "own")]


def test_five_percent_threshold_is_inclusive_and_matches_do_not_span_documents(spark):
    rows = [(1, "p q" + " x" * 38), (2, "x " * 39 + "p q"), (3, "p q x p"), (4, "q")]
    docs = make_dataframe(spark, rows).coalesce(1).sortWithinPartitions("doc_id")

    marked_df = mark_contamination(
        docs, make_dataframe(spark, [(7, "P-Q")], ITEM_SCHEMA)
    )

    expected = [
        (1, [(0, 2)], True),
        (2, [(39, 41)], False),
        (3, [(0, 2)], True),
        (4, [], False),
    ]
    assert marked_df.select("doc_id", "hit_spans", "contaminated").collect() == expected
    assert_rows_equal(
        summarize_contamination(
            mark_contamination(docs, make_dataframe(spark, [], ITEM_SCHEMA))
        ),
        expected_contamination_rows(rows, []),
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids_csv.split(",")) if ids_csv else 0,
            sha256_hex(ids_csv),
            is_contaminated,
        )
        for *counts, ids_csv, is_contaminated in expected_contamination_rows(
            rows, items
        )
    ]

    assert_rows_equal(benchmark_contamination(spark, sample_dir), expected)
    assert any(row[-1] for row in expected)
