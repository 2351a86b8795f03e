"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for text within a single task.

Suffixes starting at difference cover positions are ranked first. For any two suffixes, some offset within one
period puts both on cover positions, so comparing one period of bytes and then two ranks determines their order,
regardless of common prefix length. The suffix array is yielded one bucket at a time and never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from fitloom.functions.arrays import is_run_start

# A minimum difference cover modulo 64: every residue is the difference of two of its members.
PERIOD = 64
COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_REACHES_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_STEP = (
    (_REACHES_COVER[:, None] & _REACHES_COVER[None, :]).argmax(axis=2).astype(np.uint8)
)


def strings_at(data: bytes, length: int) -> np.ndarray:
    """Return a sliding-window view of ``length`` bytes at each position, zero-padded past the end."""
    return np.ndarray((len(data),), f"S{length}", data + bytes(length), strides=(1,))


class SuffixSorter:
    """Sorts any subset of the suffixes of ``data``, holding one bucket and the ranks of about 1/7 of all suffixes."""

    def __init__(self, data: bytes):
        self._heads = strings_at(data, PERIOD)
        sample = np.add.outer(
            np.arange(0, len(data) + 2 * PERIOD, PERIOD), COVER
        ).ravel()
        # Ranks past the end are negative and decreasing, so a suffix sorts before any suffix it is a prefix of.
        self._ranks = len(data) - 1 - sample
        self._sorted_sample = sample[self._rank_sample(sample[sample < len(data)])]

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 2**15
    ) -> Iterator[np.ndarray]:
        """Yield the given positions in suffix order, in consecutive buckets of about ``bucket_size``."""
        n_buckets = max(1, min(len(suffixes) // bucket_size, len(self._sorted_sample)))
        splitters = self._sorted_sample[
            np.arange(1, n_buckets) * len(self._sorted_sample) // n_buckets
        ]
        chunks = np.array_split(suffixes, n_buckets)
        bucket_ids = np.concatenate(
            [self._count_before(splitters, chunk) for chunk in chunks]
        )
        for bucket_id in range(n_buckets):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample suffixes by their first ``PERIOD`` bytes, then by prefix doubling.

        Doubling works because a sample position shifted by a multiple of the period is also a sample position.
        """
        order, is_first = self._order_by_head(sample)
        pending, step = np.arange(len(sample)), len(COVER)
        while len(pending):
            self._ranks[order[pending]] = np.maximum.accumulate(
                np.where(is_first[pending], pending, 0)
            )
            pending = pending[_is_tied(is_first[pending])]
            _break_ties(
                order,
                is_first,
                pending,
                self._ranks[order[pending] + step] + 2 * PERIOD,
            )
            step *= 2
        return order

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break all ties with a vectorized quicksort on sample ranks."""
        order, is_first = self._order_by_head(suffixes)
        suffixes = suffixes[order]
        tied = np.flatnonzero(_is_tied(is_first))
        rng = np.random.default_rng(0)
        while len(tied):
            starts = np.flatnonzero(is_first[tied])
            sizes = np.diff(starts, append=len(tied))
            pivots = np.repeat(suffixes[tied[starts + rng.integers(sizes)]], sizes)
            _break_ties(
                suffixes, is_first, tied, self._compare_tied(suffixes[tied], pivots) + 1
            )
            tied = tied[_is_tied(is_first[tied])]
        return suffixes

    def _count_before(self, splitters: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that precede each suffix, using binary search."""
        splitter_prefixes = self._heads[splitters]
        prefixes = self._heads[suffixes]
        low, high = (
            np.searchsorted(splitter_prefixes, prefixes, side)
            for side in ("left", "right")
        )
        while len(tied := np.flatnonzero(low < high)):
            mid = (low[tied] + high[tied]) // 2
            is_after = self._compare_tied(suffixes[tied], splitters[mid]) > 0
            low[tied[is_after]], high[tied[~is_after]] = (
                mid[is_after] + 1,
                mid[~is_after],
            )
        return low.astype(np.min_scalar_type(len(splitters)))

    def _order_by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes)
        return order, is_run_start(prefixes[order])

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        offset = _COMMON_STEP[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + offset) - self._rank_at(right + offset))

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]
        ]


def _is_tied(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.roll(is_first, -1))


def _break_ties(
    items: np.ndarray, is_first: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort the items at ``tied`` in place by key within each tie group, and mark new group starts in ``is_first``."""
    keys = np.cumsum(is_first[tied]) << 32 | keys
    order = np.argsort(keys)
    items[tied] = items[tied[order]]
    is_first[tied] = is_run_start(keys[order])
