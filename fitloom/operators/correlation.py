"""Single-pass pairwise Pearson correlation. Each column pair uses only the rows where both values are finite."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

from fitloom.functions.names import quoted
from fitloom.operators.profiling import column_name_at, with_column_names
from fitloom.sources.tables import create_small_table

_PARTIAL_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, scatter_a double, scatter_b double, "
    "scatter_ab double, low_a double, high_a double, low_b double, high_b double"
)


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise moments, with one row per pair of column indices ``a <= b``.

    ``n`` counts the rows where both values are finite. Over those rows, ``mean_a`` and ``mean_b`` are the means,
    ``scatter_a``, ``scatter_b`` and ``scatter_ab`` are the centered sums of squares and cross products, and
    ``varies`` is true if neither column is constant.
    """
    values_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns))
    )
    partial_df = values_df.mapInArrow(
        _make_partition_moments_fn(len(columns)), _PARTIAL_MOMENTS_SCHEMA
    )

    window = Window.partitionBy("a", "b")
    n = col("n")
    overall_means = {
        side: F.sum(n * col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    return (
        partial_df.withColumns(
            {f"overall_{side}": mean for side, mean in overall_means.items()}
        )
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS n"),
            expr("max(overall_a) AS mean_a"),
            expr("max(overall_b) AS mean_b"),
            expr("sum(scatter_a + n * pow(mean_a - overall_a, 2)) AS scatter_a"),
            expr("sum(scatter_b + n * pow(mean_b - overall_b, 2)) AS scatter_b"),
            expr(
                "sum(scatter_ab + n * (mean_a - overall_a) * (mean_b - overall_b)) AS scatter_ab"
            ),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
        )
    )


def means_and_covariances(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the means and population covariance matrix, or None for empty input.

    Assumes no missing values. Covariances involving a constant column are exactly zero.
    """
    pairs = pair_moments(df, columns).collect()
    if not pairs:
        return None
    means = np.zeros(len(columns))
    covariances = np.zeros((len(columns), len(columns)))
    for pair in pairs:
        if pair.a == pair.b:
            means[pair.a] = pair.mean_a
        if pair.varies:
            covariances[pair.a, pair.b] = covariances[pair.b, pair.a] = (
                pair.scatter_ab / pair.n
            )
    return means, covariances


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` for every ordered pair (``column_a``, ``column_b``).

    ``r`` is null if either column is constant.
    """
    pairs = [
        (x, y, min(i, j), max(i, j))
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    pairs_df = create_small_table(
        df.sparkSession, pairs, "column_a string, column_b string, a bigint, b bigint"
    )
    correlations_df = _correlations(df, columns)
    return pairs_df.join(broadcast(correlations_df), ["a", "b"], "left").selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n_pairs", "r"
    )


def find_redundant(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.95
) -> DataFrame:
    """For each column, find the most correlated earlier column and set ``dropped`` if ``abs(r) >= threshold``.

    Correlations equal to twelve decimal places are treated as ties and resolved to the earliest column.
    """
    abs_r = F.abs("r")
    closest_df = (
        _correlations(df, columns)
        .filter("a < b AND r IS NOT NULL")
        .groupBy(col("b").alias("position"))
        .agg(
            max_by(
                column_name_at(columns, "a"), struct(F.round(abs_r, 12), -col("a"))
            ).alias("closest_column"),
            F.max(abs_r).alias("max_abs_r"),
        )
    )
    return with_column_names(closest_df, columns).withColumn(
        "dropped", (col("max_abs_r") >= threshold).eqNullSafe(True)
    )


def drop_redundant(df: DataFrame, redundancy_df: DataFrame) -> DataFrame:
    """Drop the columns that :func:`find_redundant` marked as ``dropped``."""
    return df.drop(
        *(row.column_name for row in redundancy_df.filter("dropped").collect())
    )


def _correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    r = """CASE WHEN NOT varies THEN NULL WHEN a = b THEN 1D
                WHEN scatter_a > 0 AND scatter_b > 0
                THEN greatest(-1D, least(1D, scatter_ab / sqrt(scatter_a) / sqrt(scatter_b))) END AS r"""
    return pair_moments(df, columns).selectExpr("a", "b", "n", r)


def _make_partition_moments_fn(
    n_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that aggregates a partition into partial moments for each column pair.

    Four matrix products per Arrow batch replace several hundred aggregate expressions per row. In every
    matrix, entry ``[a, b]`` describes column ``a`` over the rows where column ``b`` is also finite.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, n_cols, n_cols))
        mins, maxs = np.full((2, n_cols, n_cols), np.nan)
        shift = np.zeros(n_cols)
        for batch in batches:
            values = np.stack(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            is_finite = np.isfinite(values)
            values[~is_finite] = np.nan

            # Shift each column by an initial median to avoid catastrophic cancellation in the sums of squares.
            for a in np.flatnonzero((counts.diagonal() == 0) & is_finite.any(axis=1)):
                shift[a] = np.nanmedian(values[a])
            shifted = np.where(is_finite, values - shift[:, None], 0.0)
            mask = is_finite.astype(float)
            counts += mask @ mask.T
            sums += shifted @ mask.T
            squares += np.square(shifted) @ mask.T
            products += shifted @ shifted.T

            # Min and max are only used to detect constant columns, so stop updating them once they differ.
            for b in np.flatnonzero(~(mins < maxs).all(axis=0) & is_finite.any(axis=1)):
                maybe_constant = ~(mins[:, b] < maxs[:, b])
                paired_values = values[maybe_constant].compress(is_finite[b], axis=1)
                mins[maybe_constant, b] = np.fmin(
                    mins[maybe_constant, b], np.fmin.reduce(paired_values, axis=1)
                )
                maxs[maybe_constant, b] = np.fmax(
                    maxs[maybe_constant, b], np.fmax.reduce(paired_values, axis=1)
                )

        a, b = np.nonzero(np.triu(counts))
        n = counts[a, b]
        sum_a = sums[a, b]
        sum_b = sums[b, a]
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": n.astype(np.int64),
                "mean_a": shift[a] + sum_a / n,
                "mean_b": shift[b] + sum_b / n,
                "scatter_a": squares[a, b] - sum_a * sum_a / n,
                "scatter_b": squares[b, a] - sum_b * sum_b / n,
                "scatter_ab": products[a, b] - sum_a * sum_b / n,
                "low_a": mins[a, b],
                "high_a": maxs[a, b],
                "low_b": mins[b, a],
                "high_b": maxs[b, a],
            }
        )

    return aggregate_partition
