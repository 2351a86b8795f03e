"""K-means for points of varying width (dimensionality): one model per width, all trained in the same passes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, size, xxhash64

from fitloom.functions.arrays import as_matrix
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.clustering import ClusterFit
from fitloom.operators.ordering import top_k
from fitloom.sources.scratch import materialize

# Maps each width to an array indexed by run and cluster. The last axis holds coordinates or the totals below.
ArraysByWidth = dict[int, np.ndarray]

_N_POINTS = 0
_DISTANCE_SUM = 1
_COST = 2
_COORDINATE_SUMS = slice(3, None)


def cluster_by_width(
    points_df: DataFrame,
    k: int,
    max_iterations: int,
    n_runs: int,
    seed: int = DEFAULT_SEED,
) -> dict[int, list[tuple[list[float], ClusterFit]]]:
    """Fit k-means for each length of ``coords`` and return the centers in ascending order with their fit statistics.

    Coordinates must be finite. Each width gets ``k`` centers, or one per distinct point if there are fewer. The
    lowest-cost of ``n_runs`` random restarts is kept. All widths and runs share the same passes over the data.
    """
    weighted_df = materialize(
        points_df.groupBy("coords").count().withColumn("n_dims", size("coords"))
    )
    centers = _sample_initial_centers(weighted_df, k, n_runs, seed)
    for _ in range(max_iterations):
        new_centers = {
            width: _update_centers(centers[width], stats)
            for width, stats in _aggregate_clusters(weighted_df, centers).items()
        }
        if all(
            np.allclose(new_centers[width], centers[width], rtol=1e-12, atol=0)
            for width in centers
        ):
            break
        centers = new_centers

    models = {}
    for width, totals in _aggregate_clusters(weighted_df, centers).items():
        best_run = totals[..., _COST].sum(axis=1).argmin()
        clusters = zip(
            centers[width][best_run].tolist(),
            _cluster_means(centers[width], totals)[best_run].tolist(),
            totals[best_run].tolist(),
        )
        models[width] = [
            (
                center,
                ClusterFit(
                    mean, round(stats[_N_POINTS]), stats[_DISTANCE_SUM], stats[_COST]
                ),
            )
            for center, mean, stats in clusters
        ]
    return models


def _sample_initial_centers(
    weighted_df: DataFrame, k: int, n_runs: int, seed: int
) -> ArraysByWidth:
    candidates_df = weighted_df.withColumn(
        "run", explode(sequence(lit(0), lit(n_runs - 1)))
    )
    initial_centers: dict[int, list[list]] = {}
    for row in top_k(
        candidates_df,
        k,
        [xxhash64(lit(seed), "run", "coords")],
        within=["n_dims", "run"],
    ).collect():
        initial_centers.setdefault(row.n_dims, [[] for _ in range(n_runs)])[
            row.run
        ].append(row.coords)
    return {
        width: np.array([sorted(run_centers) for run_centers in runs])
        for width, runs in initial_centers.items()
    }


def _cluster_means(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    n_points = totals[..., _N_POINTS, None]
    return np.where(
        n_points > 0, totals[..., _COORDINATE_SUMS] / np.maximum(n_points, 1), centers
    )


def _update_centers(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.array(
        [
            sorted(run_centers)
            for run_centers in _cluster_means(centers, totals).tolist()
        ]
    )


def _aggregate_clusters(
    weighted_df: DataFrame, centers: ArraysByWidth
) -> ArraysByWidth:
    """Assign points to their nearest center and compute per-cluster totals in one pass."""
    partials_df = weighted_df.mapInArrow(
        partial(_aggregate_cluster_batches, centers),
        "n_dims long, place long, total double",
    )
    sums = (
        partials_df.groupBy("n_dims", "place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    widths = sums["n_dims"].to_numpy()
    totals = sums["total"].to_numpy()
    return {
        width: totals[widths == width].reshape(*width_centers.shape[:2], -1)
        for width, width_centers in centers.items()
    }


def _aggregate_cluster_batches(
    centers: ArraysByWidth, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["n_dims"].to_numpy()
        for width in np.unique(widths).tolist():
            width_batch = batch.filter(widths == width)
            points, weights, totals = (
                as_matrix(width_batch["coords"], width),
                width_batch["count"].to_numpy(),
                [],
            )
            for run_centers in centers[width]:
                squared_distances = np.stack(
                    [np.square(points - center).sum(axis=1) for center in run_centers]
                )
                labels, cost = squared_distances.argmin(axis=0), squared_distances.min(
                    axis=0
                )
                terms = (
                    np.column_stack([np.ones(len(points)), np.sqrt(cost), cost, points])
                    * weights[:, None]
                )
                totals += [
                    terms[labels == cluster_idx].sum(axis=0)
                    for cluster_idx in range(len(run_centers))
                ]
            flat = np.concatenate(totals)
            yield pa.record_batch(
                {
                    "n_dims": np.full(len(flat), width),
                    "place": np.arange(len(flat)),
                    "total": flat,
                }
            )
