"""Exact set similarity self-join under Jaccard distance, using pivot-based partitioning.

Unrelated texts are all at distance 1 from each other, so the triangle inequality prunes nothing and a few random
pivots would replicate every set to every window. Instead, every set gets a nearby pivot. This gives about one
pivot per cluster, and each set finds candidate pivots in an inverted index of their rarest shingles.

1. Select pivots until every set is within the maximum radius of one.
2. Assign each set as a resident to the region of the nearest pivot whose ball contains it.
3. Replicate it to the window of every region whose pivot is within that region's radius plus the distance threshold.
4. Join each region's window with its residents, using recursive Voronoi partitioning (see ``voronoi``).
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fitloom.llm.voronoi import DISTANCE_TOLERANCE, join_tile
from fitloom.operators.skew import join_summary
from fitloom.sources.scratch import materialize

# A fraction of the similarity threshold. At a threshold of 0.75, one region covers all texts that take 75% of
# their content from the same template.
_REGION_RADIUS = 0.55
_PIVOT_ATTEMPTS, _CROWD = 8, 32
_SETS_PER_TILE = 1000


def similarity_join(
    sets: DataFrame,
    similarity: Fraction,
    count_links: bool,
    shingles_per_tile: int,
    n_files: int,
) -> DataFrame:
    """Link all distinct sets whose Jaccard similarity is at least ``similarity``.

    ``sets`` must have the columns ``set_id``, ``size``, ``n_copies``, ``commonness`` and ``shared``. It is read
    several times and should be materialized.

    Returns rows of ``set_id``, ``reaches`` and ``n_linked``. The first two form an edge list with the same
    connected components as the full similarity graph. Summing ``n_linked`` per set gives the number of documents
    linked to it, including its own. If ``count_links`` is false, that sum is only an upper bound: sets linked to
    the same pivot are already connected through it and need not be compared with each other.

    Each task receives at most roughly twice ``shingles_per_tile`` shingles. Intermediate tables with few or no
    shingles are written to ``n_files`` files.
    """
    pivots = materialize(
        _choose_pivots(sets, _REGION_RADIUS * float(similarity), n_files)
    )
    core_radius = float(1 - similarity) / (2 if count_links else 1)
    windows = materialize(
        _assign_to_windows(sets, pivots, float(similarity), core_radius), n_files
    )
    return _join_cores(windows, n_files).unionByName(
        _join_tiles(sets, windows, similarity, shingles_per_tile, n_files)
    )


def _distance_to_pivot() -> Column:
    intersection_size = size(array_intersect("shared", "pivot_shared"))
    distance = 1 - intersection_size / (
        col("size") + col("pivot_size") - intersection_size
    )
    return when(col("set_id") == col("pivot"), 0.0).otherwise(distance)


def _choose_pivots(sets: DataFrame, max_radius: float, n_files: int) -> DataFrame:
    """Return ``pivot``, ``radius``, ``pivot_size`` and ``pivot_shared`` for balls that together cover every set.

    Sets are bucketed by MinHash, and the most central set in each bucket becomes a pivot. Sets too far from their
    pivot are retried with a new hash seed while any bucket has many of them, and those left become their own
    pivots. Pivot selection affects only performance, not the result.
    """
    uncovered, assignment_batches = sets, []
    for attempt in range(_PIVOT_ATTEMPTS):
        hashed = uncovered.withColumn(
            "least", expr(f"array_min(transform(shared, x -> xxhash64(x, {attempt})))")
        )
        candidate = expr(
            "struct(commonness AS rank, set_id AS pivot, size AS pivot_size, shared AS pivot_shared)"
        )
        bucket_pivots = (
            hashed.groupBy("least")
            .agg(F.max(candidate).alias("leader"))
            .select("least", "leader.*")
        )
        with_distance = join_summary(hashed, bucket_pivots, ["least"]).withColumn(
            "distance", _distance_to_pivot()
        )
        is_uncovered = col("distance") > max_radius
        uncovered_set = when(is_uncovered, struct(*sets.columns)).alias("stray")
        assignments = materialize(
            with_distance.select("least", "pivot", "distance", uncovered_set), n_files
        )
        assignment_batches.append(
            assignments.filter(~is_uncovered).select("pivot", "distance")
        )
        uncovered = assignments.filter(is_uncovered).select("stray.*")
        if (
            assignments.filter(is_uncovered)
            .groupBy("least")
            .count()
            .filter(col("count") > _CROWD)
            .isEmpty()
        ):
            break

    covered = reduce(
        DataFrame.union, [*assignment_batches, uncovered.select("set_id", lit(0.0))]
    )
    radii = covered.groupBy("pivot").agg(F.max("distance").alias("radius"))
    return radii.join(
        sets.selectExpr(
            "set_id AS pivot", "size AS pivot_size", "shared AS pivot_shared"
        ),
        "pivot",
    )


def _assign_to_windows(
    sets: DataFrame, pivots: DataFrame, similarity: float, core_radius: float
) -> DataFrame:
    """Return one row per set and window containing it. ``is_resident`` is true for exactly one row per set."""
    max_distance = 1 - similarity
    distance = col("distance")
    radius = col("radius")
    pairs = _find_candidate_pivots(sets, pivots, similarity).union(
        pivots.select(col("pivot").alias("set_id"), "pivot")
    )
    with_distance = (
        pairs.join(sets, "set_id")
        .join(pivots, "pivot")
        .withColumn("distance", _distance_to_pivot())
    )
    windows = with_distance.filter(
        distance <= radius + max_distance + DISTANCE_TOLERANCE
    )
    nearest = F.min(
        when(distance <= radius + DISTANCE_TOLERANCE, struct("distance", "pivot"))
    )
    return windows.select(
        "set_id",
        "pivot",
        "size",
        "n_copies",
        (distance <= core_radius - DISTANCE_TOLERANCE).alias("in_core"),
        (nearest.over(Window.partitionBy("set_id"))["pivot"] == col("pivot")).alias(
            "is_resident"
        ),
    )


def _find_candidate_pivots(
    sets: DataFrame, pivots: DataFrame, similarity: float
) -> DataFrame:
    """Use prefix filtering to pair each set with the pivots, other than itself, whose window may contain it.

    A set in a window has similarity at least ``similarity - radius`` to the pivot. Both lists must therefore have
    enough shingles remaining from their first common shingle onward, so it must lie in the rare prefix of each.
    """
    min_similarity = similarity - col("radius") - 2 * DISTANCE_TOLERANCE
    probes = _explode_prefix_shingles(
        sets,
        "shared",
        col("size") * (similarity * (1 - _REGION_RADIUS) - 2 * DISTANCE_TOLERANCE),
        "left",
    )
    index = _explode_prefix_shingles(
        pivots, "pivot_shared", col("pivot_size") * min_similarity, "pivot_left"
    )
    can_match = least("left", "pivot_left") >= min_similarity / (1 + min_similarity) * (
        col("size") + col("pivot_size")
    )
    # Force a sort-merge join: the optimizer cannot estimate the exploded row count and might broadcast it.
    matches = probes.join(index.hint("merge"), "shingle").filter(
        can_match & (col("set_id") != col("pivot"))
    )
    return matches.select("set_id", "pivot").distinct()


def _explode_prefix_shingles(
    df: DataFrame, shingles_col: str, min_overlap: Column, remaining_col: str
) -> DataFrame:
    """Return one row per ``shingle`` with at least ``min_overlap`` shingles remaining in its list, itself included."""
    prefix_length = greatest(
        size(shingles_col) - ceil(min_overlap).cast("int") + 1, lit(0)
    )
    prefixes = df.withColumns(
        {
            remaining_col: size(shingles_col),
            shingles_col: F.slice(shingles_col, 1, prefix_length),
        }
    )
    exploded = prefixes.select(
        *prefixes.drop(shingles_col).columns,
        posexplode(shingles_col).alias("place", "shingle"),
    )
    return exploded.withColumn(remaining_col, col(remaining_col) - col("place")).drop(
        "place"
    )


def _join_cores(windows: DataFrame, n_files: int) -> DataFrame:
    """Count the links within each region's core without pairwise comparisons.

    By the triangle inequality, all sets within half the distance threshold of a pivot link to each other.
    """
    cores = windows.filter("in_core")
    counts = (
        cores.filter("is_resident")
        .groupBy("pivot")
        .agg(F.sum("n_copies").alias("n_linked"))
    )
    with_counts = join_summary(cores, counts, ["pivot"], n_files=n_files)
    return with_counts.select("set_id", col("pivot").alias("reaches"), "n_linked")


def _join_tiles(
    sets: DataFrame,
    windows: DataFrame,
    similarity: Fraction,
    shingles_per_tile: int,
    n_files: int,
) -> DataFrame:
    """Join each region's core residents with its non-core window sets, and other residents with the whole window.

    A region too large for one task is split into a grid of tiles, each holding one partition of each join side.
    """
    join_inputs = (
        windows.filter("is_resident")
        .select("set_id", "size", "pivot", "in_core", "is_resident")
        .union(
            windows.filter("NOT in_core").select(
                "set_id", "size", "pivot", lit(True), lit(False)
            )
        )
        .union(windows.select("set_id", "size", "pivot", lit(False), lit(False)))
    )
    is_resident = col("is_resident")
    load = greatest(col("size") / shingles_per_tile, lit(1 / _SETS_PER_TILE))
    grids = join_inputs.groupBy("pivot", "in_core").agg(
        ceil(F.sum(when(is_resident, load))).alias("n_columns"),
        ceil(F.sum(when(~is_resident, load))).alias("n_rows"),
    )

    def explode_tile_indices(is_partitioned: Column, n_partitions: Column) -> Column:
        hash_partition = array(pmod(xxhash64("set_id"), n_partitions))
        return explode(
            when(is_partitioned, hash_partition).otherwise(
                sequence(lit(0), n_partitions - 1)
            )
        )

    tiles = (
        join_summary(join_inputs, grids.dropna(), ["pivot", "in_core"], n_files=n_files)
        .join(sets.select("set_id", "n_copies", "shared"), "set_id")
        .withColumn("tile_column", explode_tile_indices(is_resident, col("n_columns")))
        .withColumn("tile_row", explode_tile_indices(~is_resident, col("n_rows")))
        .groupBy("pivot", "in_core", "tile_column", "tile_row")
    )
    return tiles.applyInArrow(
        lambda tile: join_tile(tile, similarity),
        "set_id long, reaches long, n_linked long",
    )
