"""Branch-and-bound maximum inner product search over a k-d tree of bounding boxes (Ram and Gray, KDD 2012).

A box's best corner gives an upper bound on the score of its points, so a query prunes boxes whose bound is below
its current score. Trees are complete: node ``n`` has children ``2n`` and ``2n + 1``, and leaves are indexed from 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fitloom.functions.arrays import parent_indices

_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Splits:
    """The split axis and split value of each internal node."""

    axes: np.ndarray
    values: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] >= self.values[nodes]
            )
        return nodes - len(self.axes)


def build_kd_splits(
    points: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, Splits]:
    """Build ``depth`` levels of median splits along each node's widest axis. Requires at least ``2**depth`` points.

    Returns the permutation that groups points by leaf, the leaf offsets into that permutation, and the splits.
    """
    order = np.arange(len(points))
    offsets = np.array([0, len(points)])
    axes = [np.zeros(1, np.int64)]
    values = [np.zeros(1)]
    for level in range(1, depth + 1):
        low, high = compute_bounding_boxes(points[order], offsets)
        axes.append((high - low).argmax(axis=1))
        nodes = parent_indices(np.diff(offsets))
        order = order[np.lexsort((points[order, axes[-1][nodes]], nodes))]
        offsets = np.arange(2**level + 1) * len(points) >> level
        values.append(points[order[offsets[1::2]], axes[-1]])
    return order, offsets, Splits(np.concatenate(axes), np.concatenate(values))


def compute_bounding_boxes(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum bounding box corners for each group of points delimited by ``offsets``."""
    return np.minimum.reduceat(points, offsets[:-1]), np.maximum.reduceat(
        points, offsets[:-1]
    )


class BoxTree:
    """Bounding boxes for all nodes, built bottom-up from the leaves. Empty leaves have NaN corners."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.n_leaves = len(low)
        levels = [np.hstack([high, low])]
        while len(low) > 1:
            low = np.fmin(low[0::2], low[1::2])
            high = np.fmax(high[0::2], high[1::2])
            levels.append(np.hstack([high, low]))
        self._corners = np.vstack([levels[-1], *reversed(levels)])

    def most_promising(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (query, leaf) pairs by beam search, keeping the ``beam_width`` highest upper bounds at each level."""
        signed_parts = _split_by_sign(queries)
        nodes = np.ones((len(queries), 1), np.int64)
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = np.hstack([2 * nodes, 2 * nodes + 1])
            if nodes.shape[1] > beam_width:
                bounds = np.einsum("qnd,qd->qn", self._corners[nodes], signed_parts)
                nodes = np.take_along_axis(
                    nodes,
                    np.argpartition(-bounds, beam_width - 1)[:, :beam_width],
                    axis=1,
                )
        return (
            np.repeat(np.arange(len(queries)), nodes.shape[1]),
            nodes.ravel() - self.n_leaves,
        )

    def reaching(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, leaf) pairs whose upper bound meets the query's threshold, in bounded-size batches."""
        signed_parts = _split_by_sign(queries)
        thresholds = (
            thresholds
            - 1e-9 * np.abs(signed_parts).sum(axis=1) * np.abs(self._corners[1]).max()
        )
        stack = [(np.arange(len(queries)), np.ones(len(queries), np.int64))]
        while stack:
            rows, nodes = stack.pop()
            is_candidate = (
                np.einsum("pd,pd->p", self._corners[nodes], signed_parts[rows])
                >= thresholds[rows]
            )
            rows = rows[is_candidate]
            nodes = nodes[is_candidate]
            if len(nodes) and nodes[0] >= self.n_leaves:
                yield rows, nodes - self.n_leaves
            elif len(nodes) > _PAIRS_PER_BATCH:
                stack += [(rows, 2 * nodes), (rows, 2 * nodes + 1)]
            elif len(nodes):
                stack.append(
                    (np.tile(rows, 2), np.concatenate([2 * nodes, 2 * nodes + 1]))
                )


def _split_by_sign(queries: np.ndarray) -> np.ndarray:
    """Concatenate each query's positive and negative parts, to be multiplied by a box's high and low corners."""
    return np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
