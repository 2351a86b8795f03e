"""Scoring and monitoring jobs for deployed cluster centers. None of these jobs updates the centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    min_by,
    rint,
    sqrt,
    struct,
)

from fitloom.operators.clustering import (
    Centers,
    assign_clusters,
    filter_complete_points,
    measure_clusters,
    sum_cluster_fits,
)
from fitloom.operators.ordering import top_k
from fitloom.plans.inputs import FLOWER_FEATURES
from fitloom.sources.tables import read_table, create_small_table

DEPLOYED_CENTERS = (
    (4.93, 3.27, 1.58, 0.41),
    (6.04, 2.66, 4.17, 1.23),
    (7.12, 3.15, 5.86, 2.19),
)


def read_complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flowers that have exactly four finite coordinates."""
    return filter_complete_points(
        read_table(spark, data_dir, "flowers"), len(FLOWER_FEATURES)
    )


def flower_nearest_center(
    spark: SparkSession, data_dir: str, *, centers: Centers = DEPLOYED_CENTERS
) -> DataFrame:
    """Assign every flower to its nearest center. Incomplete rows are kept with a null ``cluster_id``."""
    assigned = assign_clusters(read_table(spark, data_dir, "flowers"), centers)
    return assigned.select(
        "point_id", "cluster_id", sqrt("squared_distance").alias("distance")
    )


def flower_cluster_costs(
    spark: SparkSession, data_dir: str, *, centers: Centers = DEPLOYED_CENTERS
) -> DataFrame:
    """Compute the sum of distances and the cost (sum of squared distances), per cluster and in total."""
    fits = measure_clusters(read_table(spark, data_dir, "flowers"), centers)
    _, *totals = sum_cluster_fits(fits)
    return create_small_table(
        spark,
        [
            (cluster_id, fit.n_points, fit.distance_sum, fit.cost, *totals)
            for cluster_id, fit in enumerate(fits)
        ],
        "cluster_id int, n_points bigint, distance_sum double, cost double, "
        "total_distance_sum double, total_cost double",
    )


def flower_cluster_species(
    spark: SparkSession, data_dir: str, *, centers: Centers = DEPLOYED_CENTERS
) -> DataFrame:
    """Compute the distribution of recorded species in each cluster and flag the most frequent one.

    ``species`` is free text and may have high cardinality, so cluster totals use a join instead of a window.
    """
    labeled = read_complete_flowers(spark, data_dir).filter(col("species").isNotNull())
    counts = (
        assign_clusters(labeled, centers)
        .groupBy("cluster_id", "species")
        .agg(count("*").alias("n_points"))
    )
    cluster_summary = counts.groupBy(col("cluster_id").alias("center_no")).agg(
        F.sum("n_points").alias("n_in_cluster"),
        min_by("species", struct(-col("n_points"), "species")).alias("commonest"),
    )
    return counts.join(
        broadcast(cluster_summary), expr("cluster_id <=> center_no")
    ).selectExpr(
        "cluster_id",
        "species",
        "n_points",
        "n_points / n_in_cluster AS cluster_share",
        "species = commonest AS is_majority",
    )


def flower_cluster_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    centers: Centers = DEPLOYED_CENTERS,
    k: int = 10
) -> DataFrame:
    """Return the ``k`` points in each cluster farthest from its center; these are often measurement errors.

    Squared distances are rounded to six decimal places, and ties are broken by ascending ``point_id``.
    """
    assigned = assign_clusters(read_complete_flowers(spark, data_dir), centers)
    distance_sort_key = rint(col("squared_distance") * 1e6)
    outliers = top_k(
        assigned, k, [distance_sort_key.desc(), "point_id"], within=["cluster_id"]
    )
    return outliers.select(
        "cluster_id", "rank_no", "point_id", sqrt("squared_distance").alias("distance")
    )
