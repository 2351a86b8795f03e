"""Jobs that fit k-means models to the flowers. A model is saved as the JSON list ``centers`` in the workspace."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sqrt

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.names import quoted
from fitloom.functions.vectors import is_finite_vector
from fitloom.operators.clustering import (
    Centers,
    ClusterFit,
    Point,
    assign_clusters,
    center_of_cluster,
    fit_centers,
    measure_clusters,
    nearest_center,
    sum_cluster_fits,
    build_weighted_points,
)
from fitloom.operators.profiling import table_fingerprint
from fitloom.operators.ragged_clustering import cluster_by_width
from fitloom.plans.flowers.deployed import read_complete_flowers
from fitloom.plans.inputs import FLOWER_FEATURES
from fitloom.plans.intake.load import load_lines
from fitloom.session import run_concurrently
from fitloom.sources.tables import read_table, create_small_table
from fitloom.sources.workspace import Workspace

N_CLUSTERS, ITERATIONS = 3, 10
FEATURES_SCHEMA = ", ".join(f"{feature} double" for feature in FLOWER_FEATURES)

# A typical small flower, and hand-picked initial centers that are inaccurate enough to need refinement.
PROBE_POINT = (5.1, 3.5, 1.4, 0.2)
ROUGH_CENTERS = (
    (5.53, 3.01, 3.07, 1.02),
    (7.51, 3.02, 6.54, 2.03),
    (9.02, 4.05, 7.51, 3.04),
)


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
    axes: Sequence[str] = FLOWER_FEATURES,
    probe: Point = PROBE_POINT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the raw point files and report each center, its costs and whether it is the nearest to ``probe``.

    Writes the points to ``flower_lines`` and saves ``centers``. Malformed lines and points with the wrong dimension
    are quarantined. ``axes`` names the coordinates, and ``probe`` must have the same length.
    """
    if len(probe) != len(axes):
        raise ValueError(f"The probe {list(probe)} does not fit the axes {list(axes)}")
    workspace = Workspace(spark, out_dir)
    points = load_lines(
        workspace, data_dir, "flower_lines", is_finite_vector("coords", len(axes))
    )
    centers, fits = _fit_and_evaluate(
        build_weighted_points(points, len(axes)), k, iterations, seed
    )
    workspace.write_json("centers", centers)
    n_total, _, _ = sum_cluster_fits(fits)
    rows = [
        (
            cluster_id,
            *center,
            fit.n_points,
            fit.distance_sum,
            fit.cost,
            cluster_id == nearest_center(probe, centers),
            n_total,
        )
        for cluster_id, (center, fit) in enumerate(zip(centers, fits))
    ]
    coordinate_schema = ", ".join(f"{quoted(axis)} double" for axis in axes)
    schema = (
        f"cluster_id int, {coordinate_schema}, n_points bigint, distance_sum double, cost double, "
        "holds_probe boolean, n_total bigint"
    )
    return workspace.write(
        "report", create_small_table(spark, rows, schema).coalesce(1)
    )


def cluster_any_width_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
    n_runs: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the raw points separately for each dimensionality found, and report the centers and costs.

    Writes the points to ``flower_lines`` and the results to ``report``. Malformed lines are quarantined.
    """
    workspace = Workspace(spark, out_dir)
    models = cluster_by_width(
        load_lines(workspace, data_dir, "flower_lines"), k, iterations, n_runs, seed
    )
    rows = [
        (
            n_dims,
            cluster_id,
            center,
            fit.n_points,
            fit.distance_sum,
            fit.cost,
            sum(stats.n_points for _, stats in clusters),
        )
        for n_dims, clusters in sorted(models.items())
        for cluster_id, (center, fit) in enumerate(clusters)
    ]
    schema = (
        "n_dims int, cluster_id int, center array<double>, n_points bigint, distance_sum double, cost double, "
        "n_total bigint"
    )
    return workspace.write(
        "report", create_small_table(spark, rows, schema).coalesce(1)
    )


def flower_cluster_assignments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save ``centers``, then use the saved copy to write cluster ``assignments`` for all complete flowers."""
    workspace = Workspace(spark, out_dir)
    workspace.write_json(
        "centers",
        fit_centers(_read_weighted_flowers(spark, data_dir), k, iterations, seed=seed),
    )
    centers = workspace.read_json("centers")
    assignments = assign_clusters(
        read_complete_flowers(spark, data_dir), centers
    ).select(
        "point_id",
        "cluster_id",
        center_of_cluster(centers).alias("center"),
        sqrt("squared_distance").alias("distance"),
    )
    return workspace.write("assignments", assignments)


def flower_cluster_restarts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_runs: int = 8,
    k: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means with random restarts and save the lowest-cost ``centers``, to guard against poor local optima."""
    weighted = _read_weighted_flowers(spark, data_dir)
    runs = run_concurrently(
        spark,
        [
            partial(_fit_and_evaluate, weighted, k, iterations, seed + n)
            for n in range(n_runs)
        ],
    )
    rows = []
    for run_no, (centers, fits) in enumerate(runs, 1):
        n_points, _, cost = sum_cluster_fits(fits)
        rows.append((run_no, n_points, centers, cost))
    best_run_no, _, best_centers, _ = min(rows, key=lambda row: row[-1])
    Workspace(spark, out_dir).write_json("centers", best_centers)
    return create_small_table(
        spark,
        [(*row, row[0] == best_run_no) for row in rows],
        "run_no int, n_points bigint, centers array<array<double>>, cost double, is_best boolean",
    )


def flower_cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 8,
    iterations: int = ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the costs of one to ``max_k`` clusters, for choosing ``k`` with the elbow method."""
    weighted = _read_weighted_flowers(spark, data_dir)
    runs = run_concurrently(
        spark,
        [
            partial(_fit_and_evaluate, weighted, k, iterations, seed)
            for k in range(1, max_k + 1)
        ],
    )
    totals = [sum_cluster_fits(fits) for _, fits in runs]
    _, _, baseline_cost = totals[0]
    rows = [
        (
            k,
            n_points,
            centers,
            distance_sum,
            cost,
            cost / baseline_cost if baseline_cost else None,
        )
        for k, ((centers, _), (n_points, distance_sum, cost)) in enumerate(
            zip(runs, totals), 1
        )
    ]
    return create_small_table(
        spark,
        rows,
        "k int, n_points bigint, centers array<array<double>>, distance_sum double, cost double, cost_share double",
    )


def flower_centers_refine(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start: Centers = ROUGH_CENTERS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Refine the ``start`` centers with k-means, reporting each iteration and checkpointing it under ``iterations``.

    A rerun with the same ``out_dir`` reuses completed iterations whose points and centers are unchanged. Once the
    centers converge, the remaining iterations use the cached result and do not rescan the points.
    """
    workspace = Workspace(spark, out_dir)
    weighted = _read_weighted_flowers(spark, data_dir)
    fingerprint = weighted.agg(table_fingerprint()).first()[0]

    @cache
    def run_iteration(centers: Centers) -> list[dict]:
        return [asdict(fit) for fit in measure_clusters(weighted, centers)]

    rows, centers = [], tuple(map(tuple, start))
    for iteration in range(1, iterations + 1):
        fit_dicts = workspace.resume(
            f"iterations/{iteration}",
            [fingerprint, centers],
            partial(run_iteration, centers),
        )
        fits = [ClusterFit(**fit) for fit in fit_dicts]
        rows += [
            (iteration, cluster_id, fit.n_points, fit.cost, *fit.mean)
            for cluster_id, fit in enumerate(fits)
        ]
        centers = tuple(tuple(fit.mean) for fit in fits)
    return create_small_table(
        spark,
        rows,
        f"round_no int, cluster_id int, n_points bigint, cost double, {FEATURES_SCHEMA}",
    )


def _read_weighted_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weighted_points(
        read_table(spark, data_dir, "flowers"), len(FLOWER_FEATURES)
    )


def _fit_and_evaluate(
    weighted: DataFrame, k: int, iterations: int, seed: int
) -> tuple[Centers, list[ClusterFit]]:
    """Fit centers and recompute their costs, because Spark ML reports costs from before the final center update."""
    centers = fit_centers(weighted, k, iterations, seed=seed)
    return centers, measure_clusters(weighted, centers)
