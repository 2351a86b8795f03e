"""Exact top-k maximum inner product search for all users at once, without scoring all pairs.

The few hot candidates that score unusually high for some user form the *front* cell. All others are indexed in one
k-d tree, whose top levels partition them into cells of bounded size and each cell into small bounding boxes. The
task that processes a cell builds its full tree, down to a few candidates per leaf.

1. Search the front cell for every user. The k-th best score becomes the user's pruning threshold (``bar``), and is
   usually also their final k-th best score.
2. Search only the other cells, and the leaves within any cell, that have a box whose upper bound meets the threshold.

Bounding boxes are computed in a whitened space where user vectors are decorrelated, which keeps the bounds tight.
The whitening transform, the front cutoff and the top-level splits are estimated from bounded samples and affect only
performance: the boxes enclose every candidate outside the front cell, so the result is exact.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    desc,
    expr,
    lit,
    xxhash64,
)

from fitloom.functions.arrays import as_lists, as_matrix, concat_ranges
from fitloom.functions.vectors import elements_sql
from fitloom.operators.box_tree import (
    BoxTree,
    Splits,
    compute_bounding_boxes,
    build_kd_splits,
)
from fitloom.operators.ordering import top_k
from fitloom.operators.skew import join_lookups
from fitloom.session import run_concurrently
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import create_small_table

_MATCH_SCHEMA = "user_id bigint, rank_no int, profile_id bigint, score double"
# The top-level tree has at most 2**16 boxes, so it can be broadcast. Oversized cells are searched in pieces.
_MAX_TOP_DEPTH, _BOX_SIZE = 16, 32
_SAMPLE_PER_CELL = 16
_SAMPLE_PER_BOX = 4
_SAMPLED_USERS = 4096
# The front cell holds 1/16 of the candidates, clamped to between one and three times the cell size.
_FRONT = -1
_FRONT_SHARE = 1 / 16
_MOST_FRONT_CELLS = 3
_JUDGES, _JUDGED_CANDIDATES = 512, 4096
_LEAF_SIZE = 2
# Within a cell, this many promising candidates per result are scored first to initialize the pruning threshold.
_INITIAL_CANDIDATES_PER_RESULT = 5
_USER_BATCH_SIZE = 512


def find_top_k_matches(
    users: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    rank: int,
    k: int,
    cell_size: int = 2**15,
) -> DataFrame:
    """Return each user's top ``k`` candidates as ``user_id``, ``rank_no``, ``profile_id`` and ``score``.

    ``users`` has ``user_id`` and ``user_factors``, ``candidates`` has ``profile_id`` and ``profile_factors``,
    and ``excluded`` lists the id pairs that must not be returned. Ties are broken by lower ``profile_id``.
    ``users`` and ``excluded`` are scanned more than once, so they should be materialized.
    The matches are shuffled only once, and the result is range-partitioned by ``user_id``.
    """
    spark = users.sparkSession
    jobs = [
        partial(materialize, candidates),
        partial(_sample_vectors, users, "user", rank, _SAMPLED_USERS),
    ]
    candidates, user_sample = run_concurrently(spark, jobs)
    if not len(user_sample) or not (n_candidates := candidates.count()):
        return create_small_table(spark, [], _MATCH_SCHEMA)

    index = _CandidateIndex(candidates, n_candidates, user_sample, cell_size)
    matches = materialize(index.search_front(users, excluded, k))
    if index.has_other_cells:
        thresholds = (
            matches.filter(col("rank_no") == k)
            .groupBy("user_id")
            .agg(F.max("score").alias("bar"))
        )
        users_with_threshold = users.join(thresholds, "user_id", "left").fillna(
            -math.inf, ["bar"]
        )
        matches = matches.unionByName(
            materialize(index.search_others(users_with_threshold, excluded, k))
        )
    return top_k(
        matches.repartitionByRange("user_id"),
        k,
        [desc("score"), "profile_id"],
        within=["user_id"],
    )


class WhiteningTransform:
    """A change of basis that whitens the normalized user vectors while preserving user-candidate dot products."""

    def __init__(self, user_vectors: np.ndarray):
        self.rank = user_vectors.shape[1]
        unit_vectors = user_vectors / np.maximum(
            np.linalg.norm(user_vectors, axis=1, keepdims=True), 1e-300
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            unit_vectors.T @ unit_vectors / len(user_vectors)
        )
        scales = np.sqrt(np.maximum(eigenvalues, 1e-6))
        self.for_users = eigenvectors / scales
        self.for_candidates = eigenvectors * scales


class HotCandidateSelector:
    """Selects roughly the top ``share`` of candidates by their highest normalized score across sampled users."""

    def __init__(self, user_vectors: np.ndarray, sample: np.ndarray, share: float):
        self._tastes = user_vectors[:_JUDGES]
        sample = sample[:_JUDGED_CANDIDATES]
        self._usual, upper_quantile = np.quantile(
            self._tastes @ sample.T, [0.5, 0.998], axis=1
        )
        self._scale = np.where(
            upper_quantile > self._usual, upper_quantile - self._usual, np.inf
        )
        self._limit = np.quantile(self._prominence(sample), 1 - share)

    def holds(self, vectors: np.ndarray) -> np.ndarray:
        return self._prominence(vectors) >= self._limit

    def _prominence(self, vectors: np.ndarray) -> np.ndarray:
        chunks = np.array_split(vectors, len(vectors) // _JUDGES + 1)
        return np.concatenate(
            [
                ((chunk @ self._tastes.T - self._usual) / self._scale).max(axis=1)
                for chunk in chunks
            ]
        )


class CellIndex:
    """An in-memory k-d tree over one task's candidates. ``n_scored`` counts the pairs scored so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: WhiteningTransform):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._axes = axes
        self.n_scored = 0
        points = self._vectors @ axes.for_candidates
        self._order, self._offsets, _ = build_kd_splits(
            points, max(1, len(ids) // _LEAF_SIZE).bit_length() - 1
        )
        self._tree = BoxTree(
            *compute_bounding_boxes(points[self._order], self._offsets)
        )

    def search(self, users: pa.RecordBatch, k: int) -> pa.Table:
        """Return each user's top ``k`` matches, given ``user_factors``, a threshold ``bar`` and ``excluded`` ids."""
        user_vectors = as_matrix(users["user_factors"], self._axes.rank)
        excluded = np.searchsorted(self._ids, users["excluded"].flatten().to_numpy())
        excluded += users["excluded"].value_parent_indices().to_numpy() * len(self._ids)
        score = partial(self._score_leaves, user_vectors, excluded, k)
        queries = user_vectors @ self._axes.for_users
        thresholds = users["bar"].to_numpy().copy()

        n_leaves = math.ceil(
            _INITIAL_CANDIDATES_PER_RESULT * k * self._tree.n_leaves / len(self._ids)
        )
        rows, _, scores, ranks = score(*self._tree.most_promising(queries, n_leaves))
        np.maximum.at(thresholds, rows[ranks == k], scores[ranks == k])
        results = [
            score(rows[:0], rows[:0]),
            *(score(*pairs) for pairs in self._tree.reaching(queries, thresholds)),
        ]
        rows, candidate_idx, scores, ranks = _top(
            *(np.concatenate(chunks) for chunks in list(zip(*results))[:3]), k
        )
        columns = [
            users["user_id"].to_numpy()[rows],
            ranks.astype(np.int32),
            self._ids[candidate_idx],
            scores,
        ]
        return pa.table(columns, ["user_id", "rank_no", "profile_id", "score"])

    def _score_leaves(
        self,
        user_vectors: np.ndarray,
        excluded: np.ndarray,
        k: int,
        rows: np.ndarray,
        leaves: np.ndarray,
    ):
        sizes = self._offsets[leaves + 1] - self._offsets[leaves]
        rows = np.repeat(rows, sizes)
        candidate_idx = self._order[concat_ranges(self._offsets[leaves], sizes)]
        is_eligible = ~np.isin(rows * len(self._ids) + candidate_idx, excluded)
        rows = rows[is_eligible]
        candidate_idx = candidate_idx[is_eligible]
        self.n_scored += len(rows)
        # Sum strictly left to right so that identical vectors get identical floating-point scores.
        return _top(
            rows,
            candidate_idx,
            (user_vectors[rows] * self._vectors[candidate_idx]).cumsum(axis=1)[:, -1],
            k,
        )


class _CandidateIndex:
    """Candidates keyed by ``cell`` and ``piece``, plus the top-level tree. Small inputs use only the front cell."""

    def __init__(
        self,
        candidates: DataFrame,
        n_candidates: int,
        user_vectors: np.ndarray,
        cell_size: int,
    ):
        self._cell_size = cell_size
        axes = self._axes = WhiteningTransform(user_vectors)
        cell_depth = _compute_tree_depth(n_candidates, cell_size)
        box_depth = (
            max(cell_depth, _compute_tree_depth(n_candidates, _BOX_SIZE))
            if cell_depth
            else 0
        )
        self._boxes_per_cell = 2 ** (box_depth - cell_depth)
        sample = _sample_vectors(
            candidates,
            "profile",
            axes.rank,
            max(_SAMPLE_PER_CELL << cell_depth, _SAMPLE_PER_BOX << box_depth),
        )
        front_fraction = np.clip(
            _FRONT_SHARE,
            cell_size / n_candidates,
            _MOST_FRONT_CELLS * cell_size / n_candidates,
        )
        front_selector = (
            HotCandidateSelector(user_vectors, sample, front_fraction)
            if cell_depth
            else None
        )
        splits = build_kd_splits(sample @ axes.for_candidates, box_depth)[2]
        assign_cells = partial(
            _assign_candidates_to_cells,
            axes,
            front_selector,
            splits,
            self._boxes_per_cell,
        )
        schema = "profile_id long, profile_factors array<double>, box long, cell long, point array<double>"
        assigned = materialize(
            candidates.select("profile_id", "profile_factors").mapInArrow(
                assign_cells, schema
            )
        )

        bound_exprs = (
            array(*(agg(expr(x)) for x in elements_sql("point", axes.rank)))
            for agg in (F.min, F.max)
        )
        (lower, upper), cell_counts = (
            np.full((2, 2**box_depth, axes.rank), np.nan),
            Counter(),
        )
        for cell, box, count, *bounds in (
            assigned.groupBy("cell", "box").agg(F.count("*"), *bound_exprs).collect()
        ):
            cell_counts[cell] += count
            if cell != _FRONT:
                lower[box], upper[box] = bounds
        self._top = BoxTree(lower, upper)
        self.has_other_cells = any(cell != _FRONT for cell in cell_counts)

        piece_counts = (
            (cell, math.ceil(count / (4 * cell_size)))
            for cell, count in cell_counts.items()
        )
        self._pieces = broadcast(
            create_small_table(
                assigned.sparkSession, piece_counts, "cell long, n_pieces long"
            )
        )
        self._candidates = assigned.join(self._pieces, "cell").selectExpr(
            "cell",
            "pmod(xxhash64(profile_id), n_pieces) AS piece",
            "profile_id",
            "profile_factors",
        )

    def search_front(self, users: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
        """Return each user's top matches in the front cell."""
        threshold = lit(-math.inf).alias("bar")
        cell = lit(_FRONT).cast("long").alias("cell")
        probes = users.select("user_id", "user_factors", threshold, cell)
        return self._search(
            probes, self._candidates.filter(col("cell") == _FRONT), excluded, k
        )

    def search_others(self, users: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
        """Return each user's top matches in the non-front cells where a score could meet their threshold ``bar``."""
        route = partial(_route_users, self._axes, self._top, self._boxes_per_cell)
        schema = "user_id long, user_factors array<double>, bar double, cell long"
        probes = materialize(
            users.select("user_id", "user_factors", "bar").mapInArrow(route, schema)
        )
        exclusions = join_lookups(
            excluded,
            "profile_id",
            {"user_id": probes.select("user_id").distinct()},
            "left_semi",
        )
        return self._search(
            probes,
            self._candidates.filter(col("cell") != _FRONT),
            materialize(exclusions.distinct()),
            k,
        )

    def _search(
        self, probes: DataFrame, candidates: DataFrame, excluded: DataFrame, k: int
    ) -> DataFrame:
        """Return the top matches per piece for each (user, cell) probe. Users of a hot cell are salted into groups."""
        # Each exclusion list covers a single piece, so its size is bounded however many exclusions the user has.
        excluded_by_cell = join_lookups(
            excluded, "user_id", {"profile_id": candidates.drop("profile_factors")}
        )
        exclusions = excluded_by_cell.groupBy("user_id", "cell", "piece").agg(
            collect_set("profile_id").alias("excluded")
        )
        group_counts = broadcast(
            probes.groupBy("cell").agg(
                ceil(F.count("*") / self._cell_size).alias("n_groups")
            )
        )
        # Union the exclusion lists as separate rows, because a join would shuffle the user vectors a second time.
        salted_users = (
            probes.join(self._pieces, "cell")
            .withColumn("piece", expr("explode(sequence(0L, n_pieces - 1))"))
            .unionByName(exclusions, allowMissingColumns=True)
            .join(group_counts, "cell")
            .withColumn("group", expr("pmod(xxhash64(user_id), n_groups)"))
            .drop("n_groups", "n_pieces")
        )
        # Both sides derive from the candidates, so re-alias the columns to avoid ambiguous references.
        replicated = candidates.join(group_counts, "cell").selectExpr(
            *(f"{name} AS {name}" for name in candidates.columns),
            "explode(sequence(0L, n_groups - 1)) AS group",
        )
        cogrouped = salted_users.groupBy("cell", "piece", "group").cogroup(
            replicated.groupBy("cell", "piece", "group")
        )
        search = partial(_search_cell, self._axes, k)
        return cogrouped.applyInArrow(
            lambda left, right: search(left, right), _MATCH_SCHEMA
        )


def _sample_vectors(
    vectors: DataFrame, side: str, rank: int, n_rows: int
) -> np.ndarray:
    sampled = vectors.orderBy(xxhash64(f"{side}_id")).limit(n_rows)
    return as_matrix(sampled.toArrow()[f"{side}_factors"], rank)


def _top(
    rows: np.ndarray, candidate_idx: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, candidate indices, scores and ranks of the top ``k`` entries per row."""
    order = np.lexsort((candidate_idx, -scores, rows))
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows[order], rows[order])
    top_idx = order[ranks <= k]
    return rows[top_idx], candidate_idx[top_idx], scores[top_idx], ranks[ranks <= k]


def _compute_tree_depth(n_candidates: int, leaf_size: int) -> int:
    return min(max(1, n_candidates // leaf_size).bit_length() - 1, _MAX_TOP_DEPTH)


def _assign_candidates_to_cells(
    axes: WhiteningTransform,
    front: HotCandidateSelector | None,
    splits: Splits,
    boxes_per_cell: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = as_matrix(batch["profile_factors"], axes.rank)
        points = vectors @ axes.for_candidates
        boxes = np.where(
            front.holds(vectors) if front else True, _FRONT, splits.leaves(points)
        )
        cells = np.where(boxes == _FRONT, _FRONT, boxes // boxes_per_cell)
        columns = [*batch.columns, boxes, cells, as_lists(points)]
        yield pa.record_batch(columns, [*batch.column_names, "box", "cell", "point"])


def _route_users(
    axes: WhiteningTransform,
    top: BoxTree,
    boxes_per_cell: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _USER_BATCH_SIZE):
            users = batch.slice(start, _USER_BATCH_SIZE)
            queries = as_matrix(users["user_factors"], axes.rank) @ axes.for_users
            should_probe = np.zeros((len(users), top.n_leaves // boxes_per_cell), bool)
            for rows, boxes in top.reaching(queries, users["bar"].to_numpy()):
                should_probe[rows, boxes // boxes_per_cell] = True
            rows, cells = np.nonzero(should_probe)
            yield users.take(rows).append_column("cell", pa.array(cells))


def _search_cell(
    axes: WhiteningTransform, k: int, visitors: pa.Table, candidates: pa.Table
) -> pa.Table:
    users, exclusions = (
        visitors.filter(pc.is_valid(visitors[name])) for name in ("bar", "excluded")
    )
    if len(users) == 0:
        return pa.table({})
    excluded = exclusions["excluded"].take(
        pc.index_in(users["user_id"], exclusions["user_id"])
    )
    users = (
        users.drop_columns("excluded")
        .append_column("excluded", excluded)
        .combine_chunks()
    )
    index = CellIndex(
        candidates["profile_id"].to_numpy(),
        as_matrix(candidates["profile_factors"], axes.rank),
        axes,
    )
    return pa.concat_tables(
        index.search(batch, k) for batch in users.to_batches(_USER_BATCH_SIZE)
    )
