"""Helpers shared by jobs across domains."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fitloom.operators.correlation import correlation_matrix
from fitloom.operators.profiling import (
    columns_of_type,
    count_by,
    describe_schema,
    summarize,
)
from fitloom.sources.workspace import Workspace

log = logging.getLogger(__name__)


def union_named(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union the tables by column name, prepending ``name_column`` with each row's source table name."""
    tagged_dfs = (
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def build_profiling_steps(
    workspace: Workspace, df: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Return independent steps that write a DataFrame's ``schema``, ``column_summary`` and ``correlations``."""
    numeric_cols = columns_of_type(df)
    return [
        lambda: workspace.write(
            "correlations", correlation_matrix(df, numeric_cols).coalesce(1)
        ),
        lambda: workspace.write(
            "column_summary", summarize(df, numeric_cols).coalesce(1)
        ),
        lambda: workspace.write("schema", describe_schema(df).coalesce(1)),
    ]


def report_metrics(workspace: Workspace, name: str, metrics: Mapping) -> None:
    """Log the metrics and write them to the workspace as JSON."""
    log.info("%s: %s", name, metrics)
    workspace.write_json(name, metrics)


def save_split(
    workspace: Workspace, name: str, df: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Write a table partitioned by ``split_name`` and report ``split_sizes``."""
    saved_df = workspace.write(name, df, partition_by=["split_name"])
    report_metrics(
        workspace,
        "split_sizes",
        dict.fromkeys(splits, 0) | dict(count_by(saved_df, "split_name").collect()),
    )
    return saved_df
