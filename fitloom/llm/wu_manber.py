"""Word-level Wu-Manber multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from fitloom.functions.arrays import (
    is_run_start,
    mix_hash64,
    concat_ranges,
    hash_to_partition,
)
from fitloom.llm.text import Words

_STRIPE_WORDS = 256
_SLOTS_PER_BLOCK = 16


class PhraseSearch:
    """Searches for phrases from source texts: every ``width``-word n-gram, or the whole text if it is shorter.

    Each phrase length has its own tables, so short phrases do not reduce the shift distances of longer ones.
    Phrases are stored as offsets into the sources. In total, the tables take about 12 times the sources' size.
    """

    def __init__(self, sources: Words, width: int):
        rows, starts, ends = sources.windows(width, or_whole=True)
        fingerprints = [sources.hash_windows(starts, ends, seed) for seed in (0, 1)]
        order = np.lexsort(fingerprints)
        distinct = np.flatnonzero(
            is_run_start(*(hashes[order] for hashes in fingerprints))
        )
        self._holders = rows[order]
        self._holder_offsets = np.append(distinct, len(order))

        starts, lengths = starts[order[distinct]], (ends - starts)[order[distinct]]
        by_length = {
            length: np.flatnonzero(lengths == length)
            for length in np.unique(lengths).tolist()
        }
        self._tables = [
            _WuManberTables(sources, starts, phrase_ids, length)
            for length, phrase_ids in by_length.items()
        ]

    def find(self, words: Words) -> np.ndarray:
        """Return the start and end word indices and phrase ID of every match contained in a single text."""
        return np.hstack(
            [
                np.zeros((3, 0), np.int64),
                *(tables.find(words) for tables in self._tables),
            ]
        )

    def holders(self, phrase_id: int) -> np.ndarray:
        """Return the row indices of the source texts that contain the phrase."""
        return self._holders[
            self._holder_offsets[phrase_id] : self._holder_offsets[phrase_id + 1]
        ]


class _WuManberTables:
    """The shift table and hash buckets for phrases of a single length."""

    def __init__(
        self, sources: Words, starts: np.ndarray, phrase_ids: np.ndarray, length: int
    ):
        self._sources = sources
        self._firsts = starts
        self._length = length
        self._block = min(3, (length + 1) // 2)
        last_indices = starts[phrase_ids] + length - 1

        max_shift = length - self._block + 1
        n_slots = (
            _SLOTS_PER_BLOCK * min(max_shift * len(last_indices), len(sources)) + 2**16
        )
        self._shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[
                hash_to_partition(
                    self._hash_blocks(sources, last_indices - shift), n_slots
                )
            ] = shift

        keys = self._bucket_keys(sources, last_indices)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._phrase_nos = phrase_ids[order]

    def find(self, words: Words) -> np.ndarray:
        last_indices = self._stops(words)
        last_indices = last_indices[
            words.row_at(last_indices) == words.row_at(last_indices - self._length + 1)
        ]
        keys = self._bucket_keys(words, last_indices)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(last_indices, high - low) - self._length + 1
        phrase_ids = self._phrase_nos[concat_ranges(low, high - low)]
        candidates = zip(
            self._spell(words, starts),
            self._spell(self._sources, self._firsts[phrase_ids]),
            strict=True,
        )
        is_match = np.fromiter(
            (passage == phrase for passage, phrase in candidates), bool
        )
        return np.stack([starts, starts + self._length, phrase_ids])[:, is_match]

    def _spell(self, words: Words, starts: np.ndarray) -> Iterator[list[bytes]]:
        return map(
            bytes.split,
            words.texts.cut(
                words.starts[starts], words.ends[starts + self._length - 1]
            ),
        )

    def _stops(self, words: Words) -> np.ndarray:
        """Return the word indices with a zero shift. Stripes are scanned in lockstep, with one cursor each."""
        cursors = np.arange(self._length - 1, len(words), _STRIPE_WORDS)
        limits = np.minimum(cursors + _STRIPE_WORDS, len(words))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                hash_to_partition(self._hash_blocks(words, cursors), len(self._shifts))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        """Build keys that bucket phrases by their last block's hash, then sort them by their first block's hash."""
        prefix_hashes = self._hash_blocks(
            words, last_indices - self._length + self._block
        )
        return self._hash_blocks(words, last_indices) << 32 | prefix_hashes >> 32

    def _hash_blocks(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(last_indices), np.uint64)
        for word_hashes in words.hashes(
            (last_indices - np.arange(self._block)[:, None]).ravel()
        ).reshape(self._block, -1):
            hashes = mix_hash64(hashes + word_hashes)
        return hashes
