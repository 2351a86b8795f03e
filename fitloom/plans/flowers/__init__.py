"""Jobs that cluster flower measurements."""

from fitloom.plans.flowers.deployed import (
    flower_cluster_costs,
    flower_cluster_outliers,
    flower_cluster_species,
    flower_nearest_center,
)
from fitloom.plans.flowers.fitting import (
    cluster_any_width_report,
    cluster_report,
    flower_centers_refine,
    flower_cluster_assignments,
    flower_cluster_count_sweep,
    flower_cluster_restarts,
)

__all__ = [
    "cluster_any_width_report",
    "cluster_report",
    "flower_centers_refine",
    "flower_cluster_assignments",
    "flower_cluster_costs",
    "flower_cluster_count_sweep",
    "flower_cluster_outliers",
    "flower_cluster_restarts",
    "flower_cluster_species",
    "flower_nearest_center",
]
