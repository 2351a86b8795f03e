"""Data profiling: schemas, column distributions and class counts.

Each column's statistics use only its own finite values; null, NaN and infinite values count as missing.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    stddev_samp,
    try_divide,
)
from pyspark.sql.types import DataType, NumericType

from fitloom.functions.names import quoted
from fitloom.functions.numeric import finite_or_null_sql
from fitloom.operators.ordering import running_totals
from fitloom.sources.scratch import materialize
from fitloom.sources.tables import create_small_table

STATISTICS = ("mean_value", "stddev_value", "min_value", "max_value")

# A KLL sketch of this size has a rank error of about 0.1% and takes under 100 kB.
_SKETCH_SIZE = 4096
_SKETCH_MERGE_GROUPS = 512


def columns_of_type(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...] = NumericType,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns matching any of ``types``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``column_no``, ``column_name``, ``data_type`` and ``nullable``. Reads no data."""
    rows = [
        (ordinal, field.name, field.dataType.simpleString(), field.nullable)
        for ordinal, field in enumerate(df.schema, 1)
    ]
    schema = "column_no int, column_name string, data_type string, nullable boolean"
    return create_small_table(df.sparkSession, rows, schema)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, nullability, null count and, for strings, min and max value."""
    stat_exprs = []
    for name, data_type in df.dtypes:
        min_expr, max_expr = (
            f"{agg}({quoted(name)})" if data_type == "string" else "string(NULL)"
            for agg in ("min", "max")
        )
        stat_exprs.append(
            f"struct(count(*) - count({quoted(name)}) AS n_null, {min_expr} AS min_text, {max_expr} AS max_text)"
        )
    stats_df = df.selectExpr(
        "count(*) AS n_rows", f"array({', '.join(stat_exprs)}) AS measures"
    )
    return stats_df.selectExpr(
        "n_rows", "posexplode(measures) AS (position, measured)"
    ).select(
        (col("position") + 1).alias("column_no"),
        column_name_at(df.columns).alias("column_name"),
        column_name_at([data_type for _, data_type in df.dtypes]).alias("data_type"),
        lit([field.nullable for field in df.schema])[col("position")].alias("nullable"),
        "n_rows",
        "measured.*",
    )


def table_fingerprint() -> Column:
    """Return an aggregate for an order-independent checksum of all rows, so resumed jobs can detect changed input."""
    return expr(
        "concat_ws('-', count(*), hex(bit_xor(xxhash64(*))), hex(sum(xxhash64(*) >> 52)))"
    )


def stack_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows of ``position`` (the index in ``columns``) and ``value`` (null unless finite)."""
    values_sql = ", ".join(finite_or_null_sql(quoted(name)) for name in columns)
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (position, value)"
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Look up the name in ``columns`` at the index held by ``position_col``."""
    return lit(list(columns))[col(position_col)]


def with_column_names(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``column_name``. Expects at most one row per column; missing rows become nulls."""
    names_df = create_small_table(
        results_df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return names_df.join(broadcast(results_df), "position", "left").drop("position")


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value count, missing count, mean, sample standard deviation, minimum and maximum."""
    stats_df = stack_values(df, columns).groupBy("position").agg(*_value_statistics())
    return with_column_names(stats_df, columns).fillna(0, ["n_values", "n_missing"])


def pool_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint groups of rows into the result :func:`summarize` would give for their union.

    The total sum of squares is the within-group plus the between-group sum of squares, which avoids precision loss.
    """
    column_window = Window.partitionBy("column_name")
    pooled_mean = try_divide(
        expr("sum(n_values * mean_value)").over(column_window),
        F.sum("n_values").over(column_window),
    )
    sum_squares_sql = "(n_values - 1) * pow(coalesce(stddev_value, 0), 2) + n_values * pow(mean_value - pooled_mean, 2)"
    return (
        summaries.withColumn("pooled_mean", pooled_mean)
        .groupBy("column_name")
        .agg(
            expr("sum(n_values) AS n_values"),
            expr("sum(n_missing) AS n_missing"),
            expr("max(pooled_mean) AS mean_value"),
            expr(
                f"sqrt(try_divide(sum({sum_squares_sql}), sum(n_values) - 1)) AS stddev_value"
            ),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )
    )


def summarize_groups(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Summarize each column per group and over the whole table, flagging the latter rows with ``overall``.

    The input is scanned once: the overall rows are pooled from the per-group summaries.
    """
    stats_df = (
        stack_values(df, columns, keep=[group_col])
        .groupBy(quoted(group_col), "position")
        .agg(*_value_statistics())
    )
    per_group_df = materialize(
        stats_df.withColumn("column_name", column_name_at(columns)).drop("position")
    )
    empty_summary_df = summarize(df.limit(0), columns)
    overall_df = pool_summaries(
        per_group_df.drop(group_col).unionByName(empty_summary_df)
    ).withColumn("overall", lit(True))
    return per_group_df.withColumn("overall", lit(False)).unionByName(
        overall_df, allowMissingColumns=True
    )


def quantile_edges(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Return the ``n_bins - 1`` edges that split each column into approximately equal-frequency bins.

    Partial sketches are merged in two stages, so that no task has to read one sketch per input split. The
    sketches are randomized: on large tables two runs may produce slightly different edges.
    """
    probabilities = lit([edge_idx / n_bins for edge_idx in range(1, n_bins)])
    sketches_df = (
        stack_values(df, columns)
        .filter(col("value").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("position", "merge_group")
        .agg(kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"))
        .groupBy("position")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    return sketches_df.select(
        column_name_at(columns).alias("column_name"),
        posexplode(kll_sketch_get_quantile_double("sketch", probabilities)).alias(
            "edge_no", "edge"
        ),
        kll_sketch_get_n_double("sketch").alias("n_values"),
    ).withColumn("edge_no", col("edge_no") + 1)


def compare_distributions(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's count and mean on both sides, and the exact Kolmogorov-Smirnov distance ``max_gap``."""
    values_df = stack_values(left_df, columns).withColumn("is_left", lit(True))
    values_df = values_df.unionByName(
        stack_values(right_df, columns).withColumn("is_left", lit(False))
    )
    counts_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy("position", "value")
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
    )
    sides = ("left", "right")
    left_cdf, right_cdf = (
        try_divide(f"running_n_{side}", f"total_n_{side}") for side in sides
    )
    comparison_df = (
        running_totals(
            counts_df,
            order_by=["value"],
            amounts=["n_left", "n_right"],
            within=["position"],
        )
        .groupBy("position")
        .agg(
            *(F.sum(f"n_{side}").alias(f"n_{side}") for side in sides),
            *(
                expr(f"try_divide(sum(value * n_{side}), sum(n_{side})) AS mean_{side}")
                for side in sides
            ),
            F.max(F.abs(left_cdf - right_cdf)).alias("max_gap"),
        )
    )
    return with_column_names(comparison_df, columns).fillna(0, ["n_left", "n_right"])


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n_rows`` for each combination of ``columns``, such as per class or per split."""
    return df.groupBy(*map(quoted, columns)).agg(count("*").alias("n_rows"))


def _value_statistics() -> list[Column]:
    """Return the summary aggregates to apply to the output of :func:`stack_values`."""
    agg_funcs = (avg, stddev_samp, F.min, F.max)
    return [
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_missing"),
        *(
            agg_func("value").alias(name)
            for agg_func, name in zip(agg_funcs, STATISTICS)
        ),
    ]
