"""Task-local set similarity join using recursive Voronoi partitioning."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.functions.arrays import parent_indices

DISTANCE_TOLERANCE = 1e-9

_N_PIVOTS = 4
_LEAF_SIZE = 32


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join a tile's probe rows to its build rows (``is_resident``) by Jaccard similarity and aggregate the matches.

    For each row, returns ``set_id``, ``reaches`` (the minimum set ID in its connected component within the tile)
    and ``n_linked`` (for probe rows, the number of matching build-side documents, including duplicates).
    """
    set_ids = tile["set_id"].to_numpy()
    is_build_row = tile["is_resident"].to_numpy()
    probe_rows = np.flatnonzero(~is_build_row)
    build_rows = np.flatnonzero(is_build_row)
    space = _JaccardSpace(tile)

    matches = np.zeros((len(tile), len(tile)), bool)
    for candidates, cell in _iter_leaf_cells(
        space, probe_rows, build_rows, 1 - float(threshold)
    ):
        intersection, union = space.compare(candidates, cell)
        matches[np.ix_(candidates, cell)] = (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    n_linked = np.zeros(len(tile), np.int64)
    n_linked[probe_rows] = (
        matches[np.ix_(probe_rows, build_rows)]
        @ tile["n_copies"].to_numpy()[build_rows]
    )
    return pa.table(
        {
            "set_id": set_ids,
            "reaches": _min_connected_ids(matches | matches.T, set_ids),
            "n_linked": n_linked,
        }
    )


class _JaccardSpace:
    """A tile's sets, stored as bitsets for computing Jaccard distances."""

    def __init__(self, tile: pa.Table):
        self._ids = tile["set_id"].to_numpy()
        self._sizes = tile["size"].to_numpy()
        universe, bit_indices = np.unique(
            pc.list_flatten(tile["shared"]).to_numpy(), return_inverse=True
        )
        n_words = len(universe) // 64 + 1
        bits = np.zeros(len(tile) * n_words, np.uint64)
        rows = parent_indices(pc.list_value_length(tile["shared"]).to_numpy())
        np.add.at(
            bits,
            rows * n_words + bit_indices // 64,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        self._bits = bits.reshape(len(tile), n_words)

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection and union sizes. Self-intersections include shingles unique to the set."""
        bits = self._bits[left]
        sizes = self._sizes[left, None]
        intersection = np.column_stack(
            [np.bitwise_count(bits & self._bits[row]).sum(1, np.int64) for row in right]
        )
        intersection = np.where(
            self._ids[left, None] == self._ids[right], sizes, intersection
        )
        return intersection, sizes + self._sizes[right] - intersection

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 1 - np.divide(*self.compare(left, right))


def _iter_leaf_cells(
    space: _JaccardSpace,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively partition the build rows into Voronoi cells and yield each leaf with its candidate probe rows.

    By the triangle inequality, a matching probe row is within the cell's radius plus ``max_distance`` of the
    cell's pivot, and at most ``2 * max_distance`` farther from that pivot than from any other.
    """
    if len(build_rows) <= _LEAF_SIZE or len(probe_rows) <= _N_PIVOTS:
        yield probe_rows, build_rows
        return
    pivots = build_rows[:: len(build_rows) // _N_PIVOTS][:_N_PIVOTS]
    build_distances = space.distances(build_rows, pivots)
    probe_distances = space.distances(probe_rows, pivots)
    cell_ids = build_distances.argmin(axis=1)
    boundaries = probe_distances.min(axis=1) + 2 * max_distance
    for cell_id in np.unique(cell_ids):
        in_cell = cell_ids == cell_id
        limits = np.minimum(
            build_distances[in_cell, cell_id].max() + max_distance, boundaries
        )
        candidates = probe_rows[
            probe_distances[:, cell_id] <= limits + DISTANCE_TOLERANCE
        ]
        # If nearly all sets fall in one cell, they are roughly equidistant and more pivots cannot separate them.
        if in_cell.mean() > 0.9:
            yield candidates, build_rows[in_cell]
        else:
            yield from _iter_leaf_cells(
                space, candidates, build_rows[in_cell], max_distance
            )


def _min_connected_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    visited = np.zeros(len(ids), bool)
    for root in np.argsort(ids):
        frontier = [] if visited[root] else [root]
        while len(frontier):
            visited[frontier], min_ids[frontier] = True, ids[root]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return min_ids
