"""Streaming k-means clustering of flower measurements."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.clustering import (
    Centers,
    assign_clusters,
    filter_complete_points,
    measure_clusters,
)
from fitloom.plans.flowers.fitting import FEATURES_SCHEMA
from fitloom.plans.inputs import FLOWER_FEATURES
from fitloom.session import run_concurrently
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.tables import create_small_table
from fitloom.sources.workspace import Workspace
from fitloom.streaming.feeds import MIN_BATCHES, for_each_batch, read_table_stream

INITIAL_CENTERS = ((5.0, 3.0, 2.0, 0.5), (6.0, 3.0, 4.0, 1.0), (7.0, 3.0, 6.0, 2.0))


def stream_flower_center_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
    start: Centers = INITIAL_CENTERS,
) -> DataFrame:
    """Permanently assign incoming points to clusters and update each center to the running mean of its points.

    Each batch appends to ``assignments`` and then commits a version of ``clusters``. That version records
    the batch ID, so replaying a batch after a restart is idempotent.
    """
    workspace = Workspace(spark, out_dir)
    assignments = BatchTable(workspace, "assignments")
    if not workspace.has("clusters"):
        workspace.write_json(
            "clusters", {"batch_id": -1, "centers": start, "sizes": [0] * len(start)}
        )

    def update_clusters(points: DataFrame, batch_id: int) -> None:
        state = workspace.read_json("clusters")
        if state["batch_id"] >= batch_id:
            return
        centers, sizes = state["centers"], state["sizes"]
        assigned = assign_clusters(points, centers).select("point_id", "cluster_id")
        cluster_stats, _ = run_concurrently(
            spark,
            [
                lambda: measure_clusters(points, centers),
                lambda: assignments.add(batch_id, assigned),
            ],
        )
        for cluster_id, stats in enumerate(cluster_stats):
            if stats.n_points:
                weights = [sizes[cluster_id], stats.n_points]
                centers[cluster_id] = np.average(
                    [centers[cluster_id], stats.mean], axis=0, weights=weights
                ).tolist()
                sizes[cluster_id] += stats.n_points
        workspace.write_json(
            "clusters", {"batch_id": batch_id, "centers": centers, "sizes": sizes}
        )

    flowers = read_table_stream(workspace, data_dir, "flowers", min_batches).select(
        "point_id", "coords"
    )
    for_each_batch(
        workspace,
        filter_complete_points(flowers, len(FLOWER_FEATURES)),
        update_clusters,
    )

    final_state = workspace.read_json("clusters")
    rows = [
        (cluster_id, *center, size, sum(final_state["sizes"]))
        for cluster_id, (center, size) in enumerate(
            zip(final_state["centers"], final_state["sizes"])
        )
    ]
    return create_small_table(
        spark,
        rows,
        f"cluster_id int, {FEATURES_SCHEMA}, n_points bigint, n_total bigint",
    )
