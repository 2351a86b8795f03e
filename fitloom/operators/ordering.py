"""Order-dependent operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct

from fitloom.functions.names import col_by_name, quoted
from fitloom.sources.scratch import materialize


def preview(df: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest keys. Each task emits at most ``n_rows`` rows."""
    return df.orderBy(col_by_name(key)).limit(n_rows)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_no``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups do not overload the final
    task. This optimization only applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values, and append any ``extra_aggs``.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(struct(*map(quoted, [*order_by, *value_cols]))).alias("newest")
    aggregated_df = df.groupBy(*map(quoted, keys)).agg(latest, *extra_aggs)
    original_cols = [
        quoted(name) if name in keys else f"newest.{quoted(name)}"
        for name in df.columns
    ]
    return aggregated_df.select(
        *original_cols, *map(quoted, aggregated_df.columns[len(keys) + 1 :])
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group total ``total_<amount>``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned and only the
    partition sums are brought together. Each partition is then offset by the sum of the preceding partitions.
    The ``within`` columns must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "slice_no", spark_partition_id()
        )
    )
    partition_keys = [*within, "slice_no"]

    group_window = Window.partitionBy(*within)
    partition_sums_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets_df = partition_sums_df.select(
        *partition_keys,
        *(
            (F.sum(name).over(group_window.orderBy("slice_no")) - col(name)).alias(
                f"running_{name}"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in amounts),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in amounts
    }
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_cols)
        .drop("slice_no")
    )
