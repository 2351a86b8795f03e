"""Split texts into overlapping segments so that identical substrings always get the same segment key.

The anchor of a sliding window is its minimizer: the n-gram with the smallest hash, leftmost on ties. It depends only
on the window's content, and adjacent windows usually share it. A segment is a run of windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from fitloom.functions.arrays import is_run_start
from fitloom.llm.text import Texts

_GRAM_BYTES = 32
_CHUNK_BYTES = 2**15


class Segments(NamedTuple):
    """Parallel arrays of segments, each covering ``n_starts`` consecutive windows starting at offset ``first``.

    ``anchor`` is relative to ``first`` and ``key`` is the hash of the anchor n-gram. Consecutive identical segments
    in periodic text are stored once, and ``n_echoes`` counts the windows in the omitted repeats.
    """

    first: np.ndarray
    n_starts: np.ndarray
    n_echoes: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def find_segments(texts: Texts, window_size: int) -> Segments:
    """Return segments that cover every window of ``window_size`` bytes within each text exactly once."""
    gram_size = min(_GRAM_BYTES, 2 ** (window_size // 4).bit_length())
    starts, anchors = _find_anchor_runs(
        np.frombuffer(texts.data, np.uint8), window_size, gram_size
    )

    rows = texts.row_at(anchors).clip(0)
    ends = np.minimum(
        starts + np.diff(starts, append=len(texts.data)),
        texts.ends[rows] - window_size + 1,
    )
    starts = np.maximum(starts, texts.starts[rows])
    starts, ends, anchors = (
        values[starts < ends] for values in (starts, ends, anchors)
    )
    keys = texts.hash_spans(anchors, anchors + gram_size)

    is_repeat = ~is_run_start(keys, ends - starts) & (starts == np.roll(ends, 1))
    candidates = np.flatnonzero(is_repeat)
    current, previous = (
        texts.cut(starts[idx], ends[idx] + window_size - 1)
        for idx in (candidates, candidates - 1)
    )
    is_repeat[candidates] = [
        left == right for left, right in zip(current, previous, strict=True)
    ]

    deduped_idx = np.flatnonzero(~is_repeat)
    n_windows = (ends - starts)[deduped_idx]
    n_repeated = (np.diff(deduped_idx, append=len(starts)) - 1) * n_windows
    return Segments(
        starts[deduped_idx],
        n_windows,
        n_repeated,
        (anchors - starts)[deduped_idx],
        keys[deduped_idx],
    )


def _find_anchor_runs(data: np.ndarray, window_size: int, gram_size: int) -> np.ndarray:
    """Return the start and anchor of each run of windows sharing an anchor. Works in chunks for CPU cache locality."""
    runs = [np.zeros((2, 0), np.int64)]
    for offset in range(0, len(data) - window_size + 1, _CHUNK_BYTES):
        anchors = _find_anchor_positions(
            data[offset : offset + _CHUNK_BYTES + window_size - 1],
            window_size,
            gram_size,
        )
        run_starts = np.flatnonzero(is_run_start(anchors))
        runs.append(np.stack([run_starts, anchors[run_starts]]) + offset)
    runs = np.hstack(runs)
    return runs[:, is_run_start(runs[1])]


def _find_anchor_positions(
    data: np.ndarray, window_size: int, gram_size: int
) -> np.ndarray:
    """Return each window's anchor position. The hashes and their sliding minimum are both computed by doubling."""
    hashes, width = data.astype(np.uint32) + 1, 1
    while width < gram_size:
        hashes = (hashes[:-width] * np.uint32(0x9E3779B1) + hashes[width:]) * np.uint32(
            0x85EBCA6B
        )
        hashes ^= hashes >> 15
        width *= 2

    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    n_grams = window_size - gram_size + 1
    while width < n_grams:
        step = min(width, n_grams - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & (2**31 - 1)
