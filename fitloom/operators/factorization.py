"""Matrix factorization of explicit ratings by alternating least squares (ALS).

Ratings are materialized once in equal-sized blocks, with one copy sorted by user and one by profile, so a member
(user or profile) with many ratings spans several blocks. Each task processes a lane, a partition of adjacent blocks,
and solves its members locally. Only members that may span lanes are emitted as partial sums of their normal equations.

With few lanes, each needs a large fraction of the other side's vectors, so the vectors are materialized once per
half-step and every lane scans and filters them. With many lanes, most of that scan would be wasted, so a shuffle
sends each lane only the vectors it needs. Both strategies are exact: the layout affects only the summation order.

Spark ML's ``ALS`` is not used because it supports only 32-bit ids and holds all of a member's ratings in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fitloom.functions.arrays import as_lists, as_matrix
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.names import quoted
from fitloom.functions.vectors import dot, elements_sql
from fitloom.operators import rating_lanes
from fitloom.operators.least_squares import FactorSettings, solve_normal_equations
from fitloom.operators.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    receive,
    small_batches,
    stream_groups,
)
from fitloom.operators.ratings import OTHER_SIDE, PAIR_COLUMNS, PROFILE, SIDES, USER
from fitloom.operators.skew import join_lookups, rows_per_shard
from fitloom.sources.scratch import materialize, scratch_scope
from fitloom.sources.workspace import Workspace

FACTOR_COLUMNS = ("side", "member_id", "n_ratings", "factors")

_FACTOR_SCHEMA = (
    "side string, member_id bigint, n_ratings bigint, factors array<double>"
)
_MIN_RATINGS_PER_LANE = 100_000
_SAMPLED_PER_BLOCK, _MOST_SAMPLED = 200, 1_000_000
_SHARDS_PER_LANE = 12
_VECTOR_SHARDS_PER_LANE = 3
_OWNERS_PER_LANE = 4
_MAX_SCANNING_LANES = 32


@dataclass(frozen=True)
class FactorModel:
    """A table of ``FACTOR_COLUMNS``. A predicted rating is the dot product of a user's and a profile's factors."""

    factors: DataFrame
    rank: int

    @classmethod
    def load(cls, workspace: Workspace, name: str = "factors") -> FactorModel:
        return cls(workspace.read(name), workspace.require(name).manifest["rank"])

    def save(
        self, workspace: Workspace, name: str = "factors", **metadata: int
    ) -> FactorModel:
        """Save the model and return the saved copy, so that all scores come from the published factors."""
        return FactorModel(
            workspace.write(name, self.factors, rank=self.rank, **metadata), self.rank
        )

    def vectors(self, side: str) -> DataFrame:
        """Return one side's factor vectors as ``<side>_id`` and ``<side>_factors``."""
        side_df = self.factors.filter(col("side") == side)
        return side_df.selectExpr(
            f"member_id AS {side}_id", f"factors AS {side}_factors"
        )

    def predict(
        self, ratings: DataFrame | RatingMatrix, keep_unscored: bool = False
    ) -> DataFrame:
        """Add an unclipped ``predicted`` column.

        Rows with an unknown user or profile are dropped, or get a null prediction if ``keep_unscored`` is set.

        A DataFrame is joined with both sides' vectors, which shuffles one vector per row unless the model is
        small. A ``RatingMatrix`` is scored without shuffling its ratings, which suits many ratings or many models.
        """
        if isinstance(ratings, RatingMatrix):
            scored_df = ratings.scored_by(self)
            return (
                scored_df
                if keep_unscored
                else scored_df.filter(col("predicted").isNotNull())
            )
        lookups = {f"{side}_id": self.vectors(side) for side in SIDES}
        joined_df = join_lookups(
            ratings, "rating_id", lookups, "left" if keep_unscored else "inner"
        )
        return joined_df.select(
            *ratings.columns,
            dot("user_factors", "profile_factors", self.rank).alias("predicted"),
        )

    @cached_property
    def parcels(self) -> DataFrame:
        """All factor vectors packed into a scratch table of messages, materialized on first access."""
        return materialize(_model_to_messages(self, *SIDES))

    def with_members(self, new_factors_df: DataFrame) -> FactorModel:
        """Return a model with the given factor rows appended. Their members must not already be in the model."""
        return FactorModel(
            self.factors.unionByName(new_factors_df.select(*FACTOR_COLUMNS)), self.rank
        )


class RatingMatrix:
    """Ratings stored in blocks for reuse across fits. The input is read several times, so pass a materialized table.

    A block holds up to about ``spark.fitloom.rowsPerShard`` ratings, and a lane twelve times that in packed form.
    A lane needing more than ``3 * rowsPerShard`` vectors is split, so task memory does not grow with member count.
    ``held_out`` ratings can only be scored, so only the copy sorted by user is stored. Prediction output contains
    the integer passthrough columns named in ``carry``, followed by the user, the profile and the rating.

    If the ratings are expensive to compute, pass a materialized table with roughly the same rows as ``sized_by``.
    Block boundaries are then sampled from it, and the ratings are read only once. It affects only block balance.
    """

    def __init__(
        self,
        ratings: DataFrame,
        held_out: bool = False,
        carry: Sequence[str] = (),
        sized_by: DataFrame | None = None,
    ):
        self._spark = ratings.sparkSession
        self._held_out = held_out
        self._ratings = ratings
        self._carry = carry
        self._types = dict(ratings.dtypes)
        sizing_args = (
            (ratings, self.n_ratings)
            if sized_by is None
            else (sized_by, sized_by.count())
        )
        layout = self._lay_out(*sizing_args, [USER] if held_out else SIDES)
        self._n_lanes = layout.n_lanes

        id_exprs = (f"bigint({key})" for key in PAIR_COLUMNS)
        carry_exprs = (
            f"bigint({expr})"
            for name in map(quoted, carry)
            for expr in (f"nvl({name}, 0)", f"isnull({name})")
        )
        encoded_df = ratings.selectExpr(
            "xxhash64(rating_id)", *id_exprs, "double(rating)", *carry_exprs
        )
        routed_df = encoded_df.mapInArrow(
            partial(rating_lanes.deal_ratings, layout), MESSAGE_SCHEMA
        )
        n_groups = len(layout.samples) * self._n_lanes * _OWNERS_PER_LANE
        max_vectors = _VECTOR_SHARDS_PER_LANE * rows_per_shard(self._spark)
        index_fn = partial(
            rating_lanes.index_lane, self._n_lanes, most_vectors=max_vectors
        )
        with small_batches(self._spark):
            self._stored = materialize(
                stream_groups(routed_df, n_groups, index_fn, MESSAGE_SCHEMA)
            )
        nonempty_lanes = sorted(
            self._stored.filter(col("kind").endswith("members"))
            .select("kind", "to")
            .collect()
        )
        self._filled = {
            side: [lane_id for kind, lane_id in nonempty_lanes if kind.startswith(side)]
            for side in SIDES
        }

    @cached_property
    def n_ratings(self) -> int:
        return self._ratings.count()

    def factorize(
        self,
        settings: FactorSettings = FactorSettings(),
        start: FactorModel | None = None,
    ) -> FactorModel:
        """Fit a factor vector for every user and profile. Save the model before scoring with it.

        Users present in ``start`` are warm-started from it. All others are initialized from a hash of their id.
        """
        if settings.iterations < 1 or (start and start.rank != settings.rank):
            raise ValueError(
                "A fit takes at least one iteration, and a start of its own rank"
            )
        if self._held_out:
            raise ValueError("Held-out ratings cannot be fitted")

        solved = {
            USER: (
                materialize(_model_to_messages(start, USER))
                if start
                else self._stored.limit(0)
            )
        }
        with scratch_scope(self._spark) as materialize_result, small_batches(
            self._spark
        ):
            for iteration in range(1, settings.iterations + 1):
                store = (
                    materialize_result
                    if iteration == settings.iterations
                    else materialize
                )
                for side, other in ((PROFILE, USER), (USER, PROFILE)):
                    solve_fn = partial(rating_lanes.solve_lane, side, settings)
                    solved[side] = store(
                        self._map_lanes(
                            side,
                            [other],
                            solved[other],
                            settings,
                            solve_fn,
                            MESSAGE_SCHEMA,
                        )
                    )
        return FactorModel(
            self._as_factors(solved[USER].union(solved[PROFILE]), settings),
            settings.rank,
        )

    def scored_by(self, model: FactorModel) -> DataFrame:
        """Return every rating with a ``predicted`` column, which is null for an unknown user or profile."""
        carry_cols = [
            f"{prefix}_{i}"
            for i in range(len(self._carry))
            for prefix in ("value", "is_null")
        ]
        col_names = [*PAIR_COLUMNS, "rating", *carry_cols, "predicted"]
        settings = FactorSettings(rank=model.rank)
        schema = ", ".join(
            f"{name} {'double' if name in ('rating', 'predicted') else 'long'}"
            for name in col_names
        )
        score_fn = partial(rating_lanes.score_lane, settings, col_names)
        columns = {
            name: F.expr(f"if(is_null_{i} = 0, value_{i}, NULL)")
            for i, name in enumerate(self._carry)
        }
        columns |= {name: col(name) for name in (*PAIR_COLUMNS, "rating")}
        cast_cols = (
            column.cast(self._types[name]).alias(name)
            for name, column in columns.items()
        )
        return self._map_lanes(
            USER, SIDES, model.parcels, settings, score_fn, schema
        ).select(*cast_cols, "predicted")

    def _lay_out(
        self, ratings: DataFrame, n_ratings: int, sides: Sequence[str]
    ) -> rating_lanes.BlockLayout:
        """Plan a block layout with the fewest lanes that use all cores and stay within the lane size limit."""
        n_ratings = max(1, n_ratings)
        shard_size = rows_per_shard(self._spark)
        n_cores = max(
            1,
            min(
                self._spark.sparkContext.defaultParallelism,
                n_ratings // _MIN_RATINGS_PER_LANE,
            ),
        )
        n_lanes = n_cores * math.ceil(
            n_ratings / (n_cores * shard_size * _SHARDS_PER_LANE)
        )
        blocks_per_lane = math.ceil(
            n_ratings / (n_lanes * min(shard_size, rating_lanes.MAX_UNPACKED_RATINGS))
        )
        sample_size = min(
            n_lanes * blocks_per_lane * _SAMPLED_PER_BLOCK, _MOST_SAMPLED, n_ratings
        )
        ids_df = ratings.selectExpr(*(f"bigint({side}_id) AS {side}" for side in sides))
        sample = ids_df.sample(sample_size / n_ratings, DEFAULT_SEED).toArrow()
        return rating_lanes.BlockLayout(
            {side: np.sort(sample[side].to_numpy()) for side in sides},
            n_lanes,
            blocks_per_lane,
        )

    def _map_lanes(
        self,
        side: str,
        vector_sides: Sequence[str],
        vectors_df: DataFrame,
        settings: FactorSettings,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each lane of ``side``, passing its blocks and the stored vectors of ``vector_sides``."""
        request_kinds = [
            f"{name} {'members' if name == side else 'wanted'}" for name in vector_sides
        ]
        blocks_df = self._stored.filter(
            col("kind").isin(*request_kinds, f"{side} runs", f"{side} ratings")
        )
        if self._n_lanes > _MAX_SCANNING_LANES:
            messages_df = blocks_df.filter(col("kind").isin(request_kinds)).union(
                vectors_df
            )
            responses_df = self._at_owners(
                messages_df,
                partial(rating_lanes.answer_lanes, vector_sides, settings),
                MESSAGE_SCHEMA,
            )
            return stream_groups(
                blocks_df.union(responses_df), self._n_lanes, func, schema
            )

        # Put the lane's own messages first so it can skip unneeded vectors while scanning.
        lane_dfs = (
            blocks_df.filter(f"`to` = {lane_id}").union(vectors_df).coalesce(1)
            for lane_id in self._filled[side]
        )
        # Spark runs a union of only single-partition inputs as one task. Add an empty range to get one task per lane.
        empty_df = self._spark.range(0).selectExpr(
            f"inline(CAST(NULL AS array<struct<{schema}>>))"
        )
        return reduce(
            DataFrame.union,
            (lane_df.mapInArrow(func, schema) for lane_df in lane_dfs),
            empty_df,
        )

    def _at_owners(
        self, messages_df: DataFrame, handler: Callable[[Inbox], pa.Table], schema: str
    ) -> DataFrame:
        n_partitions = self._n_lanes * _OWNERS_PER_LANE
        routed_df = messages_df.mapInArrow(
            partial(rating_lanes.send_to_owners, n_partitions), MESSAGE_SCHEMA
        )
        return receive(routed_df, n_partitions, handler, schema)

    def _as_factors(self, solved_df: DataFrame, settings: FactorSettings) -> DataFrame:
        is_vector = col("kind").endswith("vectors")
        factors_df = solved_df.filter(is_vector).mapInArrow(
            partial(_emit_all_factors, settings), _FACTOR_SCHEMA
        )
        return factors_df.union(
            self._at_owners(
                solved_df.filter(~is_vector),
                partial(_emit_partition_factors, settings),
                _FACTOR_SCHEMA,
            )
        )


def fold_in(
    ratings: DataFrame, model: FactorModel, penalty: float, side: str = USER
) -> DataFrame:
    """Solve for one side's factor vectors while holding the model's vectors for the other side fixed.

    Returns ``FACTOR_COLUMNS`` and each member's ``rmse``. Ratings with no vector on the other side are ignored.
    Only each member's aggregated normal equations are shuffled and sent to Python, never the individual ratings.
    """
    other = OTHER_SIDE[side]
    terms = [*elements_sql(f"{other}_factors", model.rank), "rating"]
    products_sql = ", ".join(
        f"sum(t{i} * t{j})" for i, j in zip(*np.triu_indices(len(terms)))
    )
    equations_df = (
        join_lookups(ratings, "rating_id", {f"{other}_id": model.vectors(other)})
        .selectExpr(
            f"bigint({side}_id) AS member_id",
            *(f"{term} AS t{i}" for i, term in enumerate(terms)),
        )
        .groupBy("member_id")
        .agg(
            count("*").alias("n_ratings"), F.expr(f"array({products_sql}) AS products")
        )
    )
    return equations_df.mapInArrow(
        partial(_solve_batches, side, model.rank, penalty),
        f"{_FACTOR_SCHEMA}, rmse double",
    )


def _model_to_messages(model: FactorModel, *sides: str) -> DataFrame:
    side_dfs = ((side, model.factors.filter(col("side") == side)) for side in sides)
    message_dfs = (
        df.mapInArrow(partial(_pack_vectors, side, model.rank), MESSAGE_SCHEMA)
        for side, df in side_dfs
    )
    return reduce(DataFrame.union, message_dfs)


def _pack_vectors(
    side: str, rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["member_id"].to_numpy()
        n_ratings = batch["n_ratings"].to_numpy()
        yield from rating_lanes.make_vectors_message(
            side, ids, n_ratings, as_matrix(batch["factors"], rank)
        )


def _emit_all_factors(
    settings: FactorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for vector_batch in rating_lanes.read_vectors(settings, batches):
        yield from _build_factor_table(*vector_batch).to_batches()


def _emit_partition_factors(settings: FactorSettings, inbox: Inbox) -> pa.Table:
    return pa.concat_tables(
        _build_factor_table(side, *rating_lanes.solve_partition(side, settings, inbox))
        for side in SIDES
    )


def _solve_batches(
    side: str, rank: int, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_ratings = batch["n_ratings"].to_numpy()
        equations = as_matrix(batch["products"], math.comb(rank + 2, 2))
        factors, rmse = solve_normal_equations(equations, n_ratings, rank, penalty)
        factor_table = _build_factor_table(
            side, batch["member_id"].to_numpy(), n_ratings, factors
        )
        yield from factor_table.append_column("rmse", pa.array(rmse)).to_batches()


def _build_factor_table(
    side: str, ids: np.ndarray, n_ratings: np.ndarray, factors: np.ndarray
) -> pa.Table:
    return pa.table(
        [pa.repeat(side, len(ids)), ids, n_ratings, as_lists(factors)], FACTOR_COLUMNS
    )
