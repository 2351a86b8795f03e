"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from fitloom.operators.skew import join_summary
from fitloom.sources.scratch import materialize


def connected_components(edges: DataFrame, n_files: int | None = None) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots get no row of their own. The iteration count is logarithmic in the component size, even for chains, and
    a node's neighbours are only aggregated, never collected. Each iteration is materialized to ``n_files`` files.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    ).filter("node > root")
    while True:
        edges = materialize(edges.distinct(), n_files)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, n_files), n_files)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_leaf") & (count("*") > 1)).alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, n_files: int | None) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = join_summary(
        edges, _min_neighbours(edges, "root"), ["root"], "left", n_files
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, n_files: int | None) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_summary(
        edges, _min_neighbours(edges, "node"), ["node"], n_files=n_files
    )
    return joined.select(source_node.alias("node"), col("least").alias("root"))
