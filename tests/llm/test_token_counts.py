"""Tests comparing trie-based token counts with an independent unigram tokenizer."""

import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from fitloom.llm.jobs import VOCABULARY_FILE, document_token_counts
from fitloom.llm.token_counts import PreTokenTrie, Vocabulary, count_tokens
from tests.llm.corpus import (
    assert_rows_equal,
    make_dataframe,
    make_mixed_corpus,
    read_rows,
)


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder that holds the vocabulary file")
    return str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def make_reference_counter(vocabulary: Vocabulary):
    pieces = [
        (piece, score)
        for piece, score in vocabulary.endings.items()
        if score > -float("inf")
    ]
    fallback = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    model = Unigram([("<unk>", 0.0), *pieces, *fallback], 0, True)
    return lambda text: (
        sum(len(model.tokenize(f"▁{word}")) for word in text.split(" ")) if text else 0
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("▁ab", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé", min_size=1, max_size=12)),
)
def test_matches_reference_tokenizer_on_ties_and_unknown_characters(scores, words):
    vocabulary = Vocabulary(scores, byte_fallback=True)
    trie = PreTokenTrie(vocabulary, max_nodes=30)

    assert [trie.insert(f"▁{word}") for word in words] == list(
        map(make_reference_counter(vocabulary), words)
    )


def test_shared_prefix_is_scored_once():
    trie = PreTokenTrie(Vocabulary({"tok": -1.0, "en": -1.0, "s": -1.0}), max_nodes=100)

    assert [trie.insert(word) for word in ("tokens", "token", "toké", "tokens")] == [
        3,
        2,
        2,
        3,
    ]
    assert len(trie) == len("tokens") + 2


def test_handles_edge_cases_with_frequent_trie_resets(spark, model_path):
    rows = make_mixed_corpus()
    vocabulary = Vocabulary.from_sentencepiece(model_path)
    count_reference_tokens = make_reference_counter(vocabulary)

    result = count_tokens(make_dataframe(spark, rows), vocabulary, max_trie_nodes=500)

    assert_rows_equal(
        result.select("doc_id", "n_tokens", "count"),
        [(doc_id, count_reference_tokens(text), "own") for doc_id, text in rows],
    )


def test_job_matches_unigram_counts_and_approximates_bpe_counts(
    spark, sample_dir, model_path
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    count_reference_tokens = make_reference_counter(
        Vocabulary.from_sentencepiece(model_path)
    )

    counts = dict(
        document_token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )

    bpe_token_ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        [text for _, text in rows]
    )
    assert counts == {doc_id: count_reference_tokens(text) for doc_id, text in rows}
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.05)
