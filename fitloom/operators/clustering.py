"""Euclidean k-means over an array column ``coords``.

A model is a list of centers, indexed from 0. Each point is assigned to the nearest center, with ties broken by
the lowest index. Weighted point tables have ``coords`` and ``n_points``, the number of rows with those coordinates.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, least, lit, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.vectors import elements_sql, is_finite_vector, squared_distance
from fitloom.sources.scratch import materialize

Point = Sequence[float]
Centers = Sequence[Point]


@dataclass(frozen=True)
class ClusterFit:
    """Statistics for one cluster. ``distance_sum`` is the sum of distances to the center, ``cost`` the sum of squares.

    ``mean`` is the mean of the assigned points, or the center itself if the cluster is empty.
    """

    mean: Point
    n_points: int = 0
    distance_sum: float = 0.0
    cost: float = 0.0


def filter_complete_points(points: DataFrame, n_dims: int) -> DataFrame:
    """Return the rows whose ``coords`` has exactly ``n_dims`` elements, all finite."""
    return points.filter(is_finite_vector("coords", n_dims))


def build_weighted_points(points: DataFrame, n_dims: int) -> DataFrame:
    """Deduplicate complete points into weighted points and materialize them for repeated passes.

    Duplicate measurements are common, so this shrinks every later pass. It also prevents random initialization
    from picking the same point twice, which would leave the model with one fewer center.
    """
    coord_cols = [f"x{axis}" for axis in range(n_dims)]
    flat_df = (
        filter_complete_points(points, n_dims)
        .selectExpr(*elements_sql("coords", n_dims))
        .toDF(*coord_cols)
    )
    counts_df = flat_df.groupBy(*coord_cols).agg(count("*").alias("n_points"))
    return materialize(counts_df.select(array(*coord_cols).alias("coords"), "n_points"))


def fit_centers(
    weighted_df: DataFrame,
    k: int,
    iterations: int = 10,
    init_mode: str = "random",
    seed: int = DEFAULT_SEED,
) -> list[list[float]]:
    """Fit up to ``k`` centers with Spark ML and return them sorted. ``init_mode`` is ``random`` or ``k-means||``."""
    first_row = weighted_df.first()
    if first_row is None:
        return []
    if k == 1:
        return [list(measure_clusters(weighted_df, [first_row.coords])[0].mean)]
    estimator = KMeans(
        k=k, maxIter=iterations, initMode=init_mode, seed=seed, weightCol="n_points"
    )
    model = estimator.fit(
        weighted_df.select(array_to_vector("coords").alias("features"), "n_points")
    )
    return sorted(center.tolist() for center in model.clusterCenters())


def assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance``. Both are null for incomplete points."""
    if not centers:
        return points.selectExpr(
            "*", "double(NULL) AS squared_distance", "int(NULL) AS cluster_id"
        )
    distances = {
        f"to_center_{index}": squared_distance("coords", center)
        for index, center in enumerate(centers)
    }
    min_distance = least(*distances) if len(centers) > 1 else col("to_center_0")
    when_clauses = " ".join(
        f"WHEN {name} THEN {index}" for index, name in enumerate(distances)
    )
    return (
        points.withColumns(distances)
        .withColumn(
            "squared_distance",
            when(is_finite_vector("coords", len(centers[0])), min_distance),
        )
        .withColumn("cluster_id", expr(f"CASE squared_distance {when_clauses} END"))
        .drop(*distances)
    )


def center_of_cluster(centers: Centers) -> Column:
    """Look up the center coordinates for each row's ``cluster_id``."""
    return lit([list(center) for center in centers]).cast("array<array<double>>")[
        col("cluster_id")
    ]


def nearest_center(point: Point, centers: Centers) -> int:
    """Return the index of the center nearest to a single point."""
    return min(range(len(centers)), key=lambda index: math.dist(point, centers[index]))


def measure_clusters(points: DataFrame, centers: Centers) -> list[ClusterFit]:
    """Compute each cluster's fit statistics and updated centroid in one pass.

    Accepts weighted or unweighted points. Incomplete points are ignored.
    """
    if not centers:
        return []
    weight = "n_points" if "n_points" in points.columns else "1"
    means_sql = ", ".join(
        f"sum({weight} * {x}) / sum({weight})"
        for x in elements_sql("coords", len(centers[0]))
    )
    stats_df = (
        assign_clusters(points, centers)
        .groupBy("cluster_id")
        .agg(
            expr(f"array({means_sql})"),
            expr(f"sum({weight})"),
            expr(f"sum({weight} * sqrt(squared_distance))"),
            expr(f"sum({weight} * squared_distance)"),
        )
    )
    fits_by_cluster = {
        cluster_id: ClusterFit(*stats) for cluster_id, *stats in stats_df.collect()
    }
    return [
        fits_by_cluster.get(index, ClusterFit(list(map(float, center))))
        for index, center in enumerate(centers)
    ]


def sum_cluster_fits(fits: Iterable[ClusterFit]) -> tuple[int, float, float]:
    """Sum ``n_points``, ``distance_sum`` and ``cost`` over all clusters."""
    fits = list(fits)
    return (
        sum(fit.n_points for fit in fits),
        math.fsum(fit.distance_sum for fit in fits),
        math.fsum(fit.cost for fit in fits),
    )
