"""Streaming summary statistics for wine laboratory samples."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.profiling import pool_summaries, summarize
from fitloom.plans.inputs import WINE_FEATURE_SET
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.workspace import Workspace
from fitloom.streaming.feeds import MIN_BATCHES, for_each_batch, read_table_stream


def stream_wine_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Maintain statistics for every feature and the label, committing the full ``summary`` after each batch.

    The committed rows are the only state: each batch is summarized and merged into them. A streaming
    aggregation would instead commit one state store per shuffle partition just to hold these twelve rows.
    """
    workspace = Workspace(spark, out_dir)
    summary = BatchTable(workspace, "summary", pool_summaries)

    def update_summary(wines: DataFrame, batch_id: int) -> None:
        summary.add(
            batch_id,
            summarize(wines, [*WINE_FEATURE_SET.features, WINE_FEATURE_SET.label]),
            compact=True,
        )

    for_each_batch(
        workspace,
        read_table_stream(workspace, data_dir, "wines", min_batches),
        update_summary,
    )
    return summary.read()
