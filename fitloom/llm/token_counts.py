"""Per-document token counts under a unigram model, using a trie to cache prefix scores."""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.functions.arrays import segment_sums
from fitloom.llm.text import temp_column_name, with_text_metrics

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


class Vocabulary:
    """Subword pieces and their log probabilities. An unknown character is one token, or one per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = False):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Index every suffix of each piece so a search over increasingly long suffixes can stop at the first miss.
        self.endings = {
            piece[start:]: -math.inf
            for piece in scores
            for start in range(1, len(piece))
        } | dict(scores)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model file. The file is read on the driver only.

        BPE models store merge ranks instead of probabilities, so the ranks are converted using Zipf's law. Token
        counts then come from a unigram model over the same pieces and only approximate the BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        ids = range(len(model))
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            total = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    max_trie_nodes: int = 1_000_000,
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` (the number of pieces in each text's most probable segmentation).

    Texts are split on spaces into pre-tokens, each prefixed with U+2581. No other normalization is applied. Each
    task inserts a batch's distinct pre-tokens into a trie that is reused across batches and reset once it exceeds
    ``max_trie_nodes``. This bounds memory usage without affecting the counts. No shuffle is required. The new
    columns overwrite existing columns with the same names; all other columns are preserved.

    Null and empty texts have zero tokens, and long texts are not truncated. Ties between segmentations are broken
    in favor of the longest final piece. Duplicate rows get equal counts. Empty input returns no rows.
    """
    temp_col = temp_column_name()
    trie = PreTokenTrie(vocabulary, max_trie_nodes)
    counts_df = with_text_metrics(
        docs, text_col, temp_col, "n_pre_tokens long, n_tokens long", trie.count_batch
    )
    return counts_df.withColumns(
        {field: col(temp_col)[field] for field in ("n_pre_tokens", "n_tokens")}
    ).drop(temp_col)


class PreTokenTrie:
    """A trie that stores the Viterbi score and piece count of the best segmentation of each prefix."""

    def __init__(self, vocabulary: Vocabulary, max_nodes: int):
        self._vocabulary = vocabulary
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def count_batch(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.cast(pa.binary()).fill_null(b"")
        pre_tokens = pc.split_pattern(texts, b" ")
        has_text = pc.binary_length(texts).to_numpy() > 0
        encoded = pre_tokens.values.dictionary_encode()
        offsets = pre_tokens.offsets.to_numpy()
        counts = [
            self.insert(_SPACE_MARK + word.decode(errors="replace"))
            for word in encoded.dictionary.to_pylist()
        ]
        return [
            np.diff(offsets).astype(np.int64) * has_text,
            segment_sums(np.array(counts)[encoded.indices], offsets) * has_text,
        ]

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its piece count. Only uncached prefixes are scored."""
        if len(self._scores) > self._max_nodes:
            self._clear()
        children, path, node = self._children, [0], 0
        for character in pre_token:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self._counts[node]

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add a node extending ``path`` by one character, scored by the best ancestor plus one final piece."""
        vocabulary = self._vocabulary
        scores = self._scores
        end = len(path)
        last_char = pre_token[end - 1]
        best_ancestor = path[-1]
        n_pieces = 1
        score = vocabulary.endings.get(last_char, -math.inf)
        if score == -math.inf:
            score = vocabulary.unknown_score
            n_pieces = len(last_char.encode()) if vocabulary.byte_fallback else 1
        best_score = scores[best_ancestor] + score
        for start in range(end - 2, -1, -1):
            score = vocabulary.endings.get(pre_token[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                best_ancestor = path[start]
                n_pieces = 1
        scores.append(best_score)
        self._counts.append(self._counts[best_ancestor] + n_pieces)
        return len(scores) - 1

    def _clear(self) -> None:
        self._children, self._scores, self._counts = (
            {},
            array("d", [0.0]),
            array("q", [0]),
        )
