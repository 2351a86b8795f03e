"""Executor-side message handlers for ALS matrix factorization.

A *block* holds ratings sorted by the member ids of one side (users or profiles), and a *lane* is the set of blocks
processed by one task. Each message kind is prefixed with the side it refers to:

- ``runs`` and ``ratings``: a block's run-length encoded member ids, and the corresponding ratings.
- ``members`` and ``wanted``: the ids of a lane's own members, and the opposite-side ids its ratings reference.
- ``vectors``: solved factor vectors. ``sums``: partial normal equations of members that may have ratings elsewhere.
- ``asked``: the ids that a lane requests from a group and, in the response, their vectors.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fitloom.functions.arrays import (
    is_run_start,
    mix_hash64,
    hash_to_partition,
    sum_by_group,
)
from fitloom.operators.least_squares import (
    FactorSettings,
    solve_normal_equations,
    init_factors,
    sum_normal_equations,
)
from fitloom.operators.parcels import Inbox, Route, make_self_message, unpack
from fitloom.operators.ratings import OTHER_SIDE, PROFILE, SIDES, USER

MAX_UNPACKED_RATINGS = 400_000

_ROWS_PER_BATCH = 2**15

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class BlockLayout:
    """Range partitioning of member ids into blocks of similar rating count, based on a sorted id sample per side.

    The sample affects only how balanced the blocks are. User lanes are numbered first, then profile lanes.
    """

    samples: Mapping[str, np.ndarray]
    n_lanes: int
    blocks_per_lane: int

    def block_nos(self, side: str, ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each rating's block id. ``salts`` spreads the ratings of a member that spans several blocks."""
        sample = self.samples[side]
        n_blocks = self.n_lanes * self.blocks_per_lane
        low = np.searchsorted(sample, ids, "left")
        high = np.searchsorted(sample, ids, "right")
        return SIDES.index(side) * n_blocks + (
            low + salts % (high - low + 1)
        ) * n_blocks // (len(sample) + 1)


def deal_ratings(layout: BlockLayout, batches: Batches) -> Batches:
    """Partition rows of salt, user, profile, rating and any extra integer columns into per-block messages."""
    for salts, user_ids, profile_ids, *value_cols in _rebatch_as_matrices(batches):
        for side in layout.samples:
            member_ids, other_ids = (
                (user_ids, profile_ids) if side == USER else (profile_ids, user_ids)
            )
            order = np.argsort(member_ids)
            route = Route(layout.block_nos(side, member_ids[order], salts[order]))
            messages = route.send(
                0,
                "ratings",
                *(column[order] for column in (member_ids, other_ids, *value_cols)),
            )
            lane_ids = pa.array(messages["to"].to_numpy() // layout.blocks_per_lane)
            yield from messages.set_column(1, "sender", messages["to"]).set_column(
                0, "to", lane_ids
            ).to_batches()


def index_lane(
    n_lanes: int, batches: Batches, most_vectors: float = math.inf
) -> Batches:
    """List the ids whose vectors a lane needs, and replace each rating's opposite-side id with its index in that list.

    A lane that needs more than ``most_vectors`` is split, with the new lanes numbered after those of both sides.
    """
    payloads_by_block = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            payloads_by_block[row["sender"]].append(row["payload"])
    side = SIDES[row["to"] // n_lanes]
    lane_ids = itertools.count(row["to"], len(SIDES) * n_lanes)
    for lane_id, (block_ids, member_ids, other_ids) in zip(
        lane_ids, _split_lane(payloads_by_block, most_vectors)
    ):
        yield from make_self_message(
            lane_id, f"{side} members", _delta_encode(member_ids)
        ).to_batches()
        yield from make_self_message(
            lane_id, f"{OTHER_SIDE[side]} wanted", _delta_encode(other_ids)
        ).to_batches()

        for block_id in block_ids:
            columns = unpack(*payloads_by_block.pop(block_id))
            order = np.argsort(columns[1])
            columns[1, order] = np.searchsorted(other_ids, columns[1, order])
            order = np.argsort(columns[0])
            for column in columns:
                column[:] = column[order]
            yield from _block(
                side, lane_id, block_id, _run_length_encode(columns[0]), columns[1:]
            ).to_batches()


def solve_lane(side: str, settings: FactorSettings, batches: Batches) -> Batches:
    """Run one ALS half-step for a lane, yielding solved ``vectors``, and ``sums`` for members at chunk boundaries."""
    lane = _Lane([OTHER_SIDE[side]], settings, batches)
    boundary_sums = []
    fixed_factors = lane.vectors[OTHER_SIDE[side]]
    fixed_factors.start_unknown(settings)
    for chunks in lane.blocks():
        solved = []
        for member_ids, other_indices, ratings, *_ in chunks:
            n_ratings, ids = _run_length_encode(member_ids)
            terms = np.empty((settings.rank + 1, len(member_ids)))
            terms[:-1], terms[-1] = (
                fixed_factors.values.take(other_indices, axis=0).T,
                ratings,
            )
            equations = np.column_stack(
                sum_normal_equations(terms, n_ratings.cumsum() - n_ratings)
            )
            boundaries = np.unique([0, len(ids) - 1])
            boundary_sums.append(
                (ids[boundaries], n_ratings[boundaries], equations[boundaries])
            )
            vectors, _ = solve_normal_equations(
                equations[1:-1], n_ratings[1:-1], settings.rank, settings.penalty
            )
            solved.append((ids[1:-1], n_ratings[1:-1], vectors))
        yield from _make_members_message(f"{side} vectors", solved)
    if boundary_sums:
        yield from _make_members_message(
            f"{side} sums", [_merge_equations(boundary_sums)]
        )


def score_lane(
    settings: FactorSettings, names: Sequence[str], batches: Batches
) -> Batches:
    """Yield the rows of a user lane with their predictions, which are null if either vector is missing."""
    lane = _Lane(SIDES, settings, batches)
    users = lane.vectors[USER]
    profiles = lane.vectors[PROFILE]
    for chunks in lane.blocks():
        for user_ids, profile_indices, *value_cols in chunks:
            user_indices = np.searchsorted(users.ids, user_ids)
            # Sum strictly left to right so that identical pairs get identical predictions.
            scores = (
                users.values[user_indices] * profiles.values[profile_indices]
            ).cumsum(axis=1)[:, -1]
            predictions = pa.array(
                scores,
                mask=~(
                    users.is_known[user_indices] & profiles.is_known[profile_indices]
                ),
            )
            yield pa.record_batch(
                [user_ids, profiles.ids[profile_indices], *value_cols, predictions],
                names,
            )


def make_vectors_message(
    side: str, ids: np.ndarray, n_ratings: np.ndarray, vectors: np.ndarray
) -> Batches:
    return _make_members_message(f"{side} vectors", [(ids, n_ratings, vectors)])


def read_vectors(settings: FactorSettings, batches: Batches) -> Iterator[tuple]:
    """Yield the side, ids, rating counts and vectors of each ``vectors`` message, then of the merged ``sums``."""
    return _iter_factors(settings, _iter_messages(batches))


def send_to_owners(n_owners: int, batches: Batches) -> Batches:
    """Hash-partition vectors, partial sums and the lanes' id lists across owner groups by member id."""
    for sender, side, kind, payload in _iter_messages(batches):
        id_deltas, *values = unpack(payload)
        ids = id_deltas.cumsum()
        kind = kind if values else "asked"
        route = Route(hash_to_partition(mix_hash64(ids), n_owners))
        yield from route.send(sender, f"{side} {kind}", ids, *values).to_batches()


def answer_lanes(
    sides: Sequence[str], settings: FactorSettings, inbox: Inbox
) -> pa.Table:
    """Respond to each lane with the vectors it requested from this group."""
    responses = []
    for side in sides:
        requested_ids = np.unique(inbox.read(f"{side} asked", 1)[0])
        lookup = _VectorLookup(requested_ids, settings.rank)
        solved = inbox.read(f"{side} vectors", 2 + settings.rank)
        lookup.pick(solved[0], solved[2:].view(float).T)
        lookup.pick(*solve_partition(side, settings, inbox)[::2])
        indices = np.searchsorted(requested_ids, inbox.read(f"{side} asked", 1)[0])
        columns = [
            requested_ids[indices],
            lookup.is_known[indices],
            *lookup.values[indices].view(np.int64).T,
        ]
        responses.append(inbox.answer(f"{side} asked", *columns))
    return pa.concat_tables(responses)


def solve_partition(
    side: str, settings: FactorSettings, inbox: Inbox
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge and solve the partial normal equations sent to a group, returning ids, rating counts and vectors."""
    sums = inbox.read(f"{side} sums", 2 + math.comb(settings.rank + 2, 2))
    return _solve_sums(settings, [(sums[0], sums[1], sums[2:].view(float).T)])


class _VectorLookup:
    """Factor vectors for a sorted array of ids, populated incrementally from a stream of messages."""

    def __init__(self, ids: np.ndarray, rank: int):
        self.ids = ids
        self.values = np.zeros((len(ids), rank))
        self.is_known = np.zeros(len(ids), bool)

    def pick(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if len(self.ids):
            indices = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
            is_match = self.ids[indices] == ids
            self.values[indices[is_match]], self.is_known[indices[is_match]] = (
                vectors[is_match],
                True,
            )

    def start_unknown(self, settings: FactorSettings) -> None:
        for (indices,) in _pieces(np.flatnonzero(~self.is_known)):
            self.values[indices] = init_factors(
                self.ids[indices], settings.rank, settings.seed
            )


class _Lane:
    """A lane's compressed blocks and, for the given sides, only the vectors that those blocks need."""

    def __init__(
        self, sides: Sequence[str], settings: FactorSettings, batches: Batches
    ):
        self._rank = settings.rank
        self._packed = defaultdict(dict)
        self.vectors = {}
        pending = []
        for side, ids, _, vectors in _iter_factors(settings, self._keep_own(batches)):
            if side in self.vectors:
                self.vectors[side].pick(ids, vectors)
            else:
                pending.append((side, ids, vectors))
        for side in sides:
            self.vectors.setdefault(
                side, _VectorLookup(np.zeros(0, np.int64), self._rank)
            )
        for side, ids, vectors in pending:
            self.vectors[side].pick(ids, vectors)

    def blocks(self) -> Iterator[Iterator[list[np.ndarray]]]:
        """Yield each block as chunks of member ids, opposite-side indices, ratings and any extra columns."""
        for _, block in sorted(self._packed.items()):
            (n_ratings, member_ids), (other_indices, ratings, *extra_cols) = unpack(
                block["runs"]
            ), unpack(block["ratings"])
            yield _pieces(
                np.repeat(member_ids, n_ratings),
                other_indices,
                ratings.view(float),
                *extra_cols,
            )

    def _keep_own(self, batches: Batches) -> Iterator[tuple]:
        for sender, side, kind, payload in _iter_messages(batches):
            if kind in ("members", "wanted"):
                self.vectors[side] = _VectorLookup(
                    unpack(payload)[0].cumsum(), self._rank
                )
            elif kind in ("runs", "ratings"):
                self._packed[sender][kind] = payload
            else:
                yield sender, side, kind, payload


def _split_lane(
    payloads_by_block: Mapping[int, list[bytes]], most_vectors: float
) -> Iterator[tuple]:
    """Group consecutive blocks up to ``most_vectors`` distinct ids, yielding block ids and each side's sorted ids."""
    empty_ids = [np.zeros(0, np.int64)] * 2
    block_ids, referenced_ids = [], empty_ids
    for block_id in sorted(payloads_by_block):
        ids = unpack(*payloads_by_block[block_id])[:2]
        merged_ids = list(map(_sorted_union, referenced_ids, ids))
        if block_ids and sum(map(len, merged_ids)) > most_vectors:
            yield block_ids, *referenced_ids
            block_ids = []
            merged_ids = list(map(_sorted_union, empty_ids, ids))
        block_ids = [*block_ids, block_id]
        referenced_ids = merged_ids
    yield block_ids, *referenced_ids


def _rebatch_as_matrices(batches: Batches) -> Iterator[np.ndarray]:
    """Yield 64-bit columns as matrix rows, buffering enough records to fill messages for many blocks."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(
            np.stack([column.to_numpy().view(np.int64) for column in batch.columns])
        )
        n_rows += len(batch)
        if n_rows >= MAX_UNPACKED_RATINGS:
            columns, buffer, n_rows = np.hstack(buffer), [], 0
            yield columns
    if n_rows:
        yield np.hstack(buffer)


def _iter_messages(batches: Batches) -> Iterator[tuple[int, str, str, bytes]]:
    """Yield the sender, side, kind and payload of each message."""
    for batch in batches:
        for sender, kind, payload in zip(
            batch["sender"], batch["kind"], batch["payload"]
        ):
            yield sender.as_py(), *kind.as_py().split(), payload.as_py()


def _iter_factors(
    settings: FactorSettings, messages: Iterable[tuple]
) -> Iterator[tuple]:
    sums_by_side = defaultdict(list)
    for _, side, kind, payload in messages:
        columns = unpack(payload)
        if kind == "asked":
            columns = columns[:, columns[1] > 0]
        decoded = (
            columns[0] if kind == "asked" else columns[0].cumsum(),
            columns[1],
            columns[2:].view(float).T,
        )
        if kind == "sums":
            sums_by_side[side].append(decoded)
        else:
            yield side, *decoded
    for side, partial_sums in sums_by_side.items():
        yield side, *_solve_sums(settings, partial_sums)


def _solve_sums(
    settings: FactorSettings, partial_sums: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, n_ratings, equations = _merge_equations(partial_sums)
    return (
        ids,
        n_ratings,
        solve_normal_equations(equations, n_ratings, settings.rank, settings.penalty)[
            0
        ],
    )


def _merge_equations(
    partial_sums: Sequence[tuple],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum partial rating counts and normal equations into one row per id."""
    ids, counts, equations = map(np.concatenate, zip(*partial_sums))
    ids, member_indices = np.unique(ids, return_inverse=True)
    totals = np.column_stack(
        [np.bincount(member_indices, product) for product in equations.T]
    )
    return ids, sum_by_group(member_indices, counts, len(ids)), totals


def _block(
    side: str, lane_id: int, block_id: int, runs: Sequence, ratings: Sequence
) -> pa.Table:
    messages = pa.concat_tables(
        [
            make_self_message(block_id, f"{side} runs", *runs),
            make_self_message(block_id, f"{side} ratings", *ratings),
        ]
    )
    return messages.set_column(0, "to", pa.array([lane_id] * 2, pa.int64()))


def _make_members_message(kind: str, chunks: Sequence[tuple]) -> Batches:
    ids, n_ratings, values = map(np.concatenate, zip(*chunks))
    return make_self_message(
        0, kind, _delta_encode(ids), n_ratings, *values.view(np.int64).T
    ).to_batches()


def _run_length_encode(member_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and member id of each run."""
    run_starts = np.flatnonzero(is_run_start(member_ids))
    return np.diff(run_starts, append=len(member_ids)), member_ids[run_starts]


def _sorted_union(known: np.ndarray, ids: np.ndarray) -> np.ndarray:
    merged = np.concatenate([known, ids])
    merged.sort()
    return merged[is_run_start(merged)]


def _delta_encode(ids: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive ids, which compress better than the sorted ids."""
    return np.diff(ids, prepend=0)


def _pieces(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield [column[start : start + _ROWS_PER_BATCH] for column in columns]
