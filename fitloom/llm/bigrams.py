"""Encode a corpus as word ids and count its bigrams on a 2D grid of shards.

A bigram's context determines its grid row and its word the column, which spreads a frequent word's bigrams over a
whole row and column. Per-word statistics are partitioned by word id modulo the shard count and stored in arrays.
Id 0 is reserved for out-of-vocabulary words, which do not occur in the training documents.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.arrays import hash_to_partition, sum_by_group
from fitloom.llm.blocks import Block, Blocks
from fitloom.llm.text import LOWER_CASE, Texts, Words
from fitloom.operators.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Route,
    pack,
    receive,
    unpack,
)

_END_HASH = 0


@dataclass(frozen=True)
class Grid:
    """Partitioner that assigns words and bigrams to a ``side`` by ``side`` grid of shards."""

    side: int

    @classmethod
    def covering(cls, n_shards: int) -> "Grid":
        return cls(math.ceil(math.sqrt(n_shards)))

    @property
    def n_shards(self) -> int:
        return self.side**2

    def route_words(self, word_ids: np.ndarray) -> Route:
        return Route(word_ids % self.n_shards)

    def slots(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's index into its shard's arrays."""
        return word_ids // self.n_shards

    def route_pairs(self, context_ids: np.ndarray, word_ids: np.ndarray) -> Route:
        return Route(context_ids % self.side * self.side + word_ids % self.side)

    def keys(self, context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Encode each bigram as an integer key that is unique within its shard."""
        return context_ids // self.side << 32 | word_ids // self.side

    def pairs(self, shard_id: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode a shard's bigram keys into context ids and word ids."""
        grid_row, grid_col = divmod(shard_id, self.side)
        return (keys >> 32) * self.side + grid_row, (
            keys & (2**32 - 1)
        ) * self.side + grid_col


class EncodedBlock:
    """A block's distinct bigrams and its tokens, stored as indices into its ``vocabulary`` of word ids.

    Each text ends in an end token, which is also the context of the next text's first token.
    """

    def __init__(self, grid: Grid, row: dict):
        self.number = row["to"]
        self.doc_ids, self.lacks_id, self.is_training, self.n_tokens = unpack(
            row["documents"]
        )
        (self.vocabulary,), (self.tokens,) = unpack(row["vocabulary"]), unpack(
            row["tokens"]
        )
        unique_pairs, self.pair_nos = np.unique(
            np.roll(self.tokens, 1) << 32 | self.tokens, return_inverse=True
        )
        self.contexts = unique_pairs >> 32
        self.words = unique_pairs & (2**32 - 1)
        ids = self.vocabulary[self.contexts], self.vocabulary[self.words]
        self.keys = grid.keys(*ids)
        self.pair_route = grid.route_pairs(*ids)
        self.word_route = grid.route_words(self.vocabulary)


def encode(blocks: Blocks, grid: Grid) -> DataFrame:
    """Assign ids to the words in ``is_training`` documents, frequent words first, and encode each block as one row."""
    word_ids = receive(
        blocks.map(partial(_send_word_counts, grid)),
        grid.n_shards,
        partial(_assign_word_ids, grid),
    )
    return blocks.receive(
        word_ids,
        _encode_block,
        "to long, documents binary, vocabulary binary, tokens binary",
    )


def map_encoded_blocks(
    encoded: DataFrame, grid: Grid, func: Callable[[EncodedBlock], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each encoded block and return the resulting messages."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from func(EncodedBlock(grid, row)).to_batches()

    return encoded.mapInArrow(map_batches, MESSAGE_SCHEMA)


def count_pairs(encoded: DataFrame, grid: Grid) -> DataFrame:
    """Return one ``counts`` message per shard, with its sorted bigram keys and their training counts."""
    return receive(
        map_encoded_blocks(encoded, grid, _send_pair_counts),
        grid.n_shards,
        _merge_pair_counts,
    )


def _tokenize_block(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct token hashes, each token's index into them, and the token count per text."""
    words = Words(Texts(block.rows["text"], LOWER_CASE))
    return (
        *np.unique(
            np.insert(words.hashes(), words.offsets[1:], _END_HASH), return_inverse=True
        ),
        words.counts + 1,
    )


def _send_word_counts(grid: Grid, block: Block) -> pa.Table:
    hashes, tokens, n_tokens = _tokenize_block(block)
    counts = sum_by_group(
        tokens, np.repeat(block.rows["is_training"].to_numpy(), n_tokens), len(hashes)
    )
    return Route(hash_to_partition(hashes, grid.n_shards)).send(
        block.number, "words", hashes, counts
    )


def _assign_word_ids(grid: Grid, inbox: Inbox) -> pa.Table:
    hashes, counts = inbox.read("words", 2)
    unique_hashes, word_idx = np.unique(hashes, return_inverse=True)
    totals = sum_by_group(word_idx, counts, len(unique_hashes))
    ranks = np.empty_like(totals)
    ranks[np.argsort(-totals, kind="stable")] = np.arange(1, len(totals) + 1)
    return inbox.answer(
        "words", np.where(totals > 0, ranks * grid.n_shards + inbox.number, 0)[word_idx]
    )


def _encode_block(block: Block, inbox: Inbox) -> pa.Table:
    _, tokens, n_tokens = _tokenize_block(block)
    # The sorted hashes and the responses are both in shard order, so they align by position.
    vocab, vocab_idx = np.unique(inbox.read("words", 1)[0], return_inverse=True)
    doc_ids = block.rows["doc_id"]
    is_training = block.rows["is_training"].to_numpy()
    documents = pack(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        is_training,
        n_tokens,
    )
    row = {
        "to": block.number,
        "documents": documents,
        "vocabulary": pack(vocab),
        "tokens": pack(vocab_idx[tokens]),
    }
    return pa.Table.from_pylist([row])


def _send_pair_counts(block: EncodedBlock) -> pa.Table:
    counts = sum_by_group(
        block.pair_nos, np.repeat(block.is_training, block.n_tokens), len(block.keys)
    )
    return block.pair_route.send(block.number, "counts", block.keys, counts)


def _merge_pair_counts(inbox: Inbox) -> pa.Table:
    keys, counts = inbox.read("counts", 2)
    keys, pair_idx = np.unique(keys, return_inverse=True)
    totals = sum_by_group(pair_idx, counts, len(keys))
    return inbox.keep("counts", keys[totals > 0], totals[totals > 0])
