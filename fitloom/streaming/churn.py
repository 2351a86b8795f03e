"""Streaming churn scoring of subscriber records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.operators.quarantine import QUARANTINED, filter_accepted, validate_rows
from fitloom.operators.trees import has_tree, load_tree, save_tree
from fitloom.plans.churn.scoring import score_subscribers
from fitloom.plans.churn.training import (
    NON_CHURNER_FRACTION,
    fit_churn_tree,
    in_balanced_sample,
    read_examples,
)
from fitloom.sources.workspace import Workspace
from fitloom.streaming.feeds import MIN_BATCHES, run_available_now, read_table_stream


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
    alert_above: float = 0.5,
    stayer_fraction: float = NON_CHURNER_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag likely churners in the subscriber stream using a decision tree trained on a class-balanced sample.

    The first run trains and saves ``tree``; later runs reuse it. Spark's file sink appends each record to ``alerts``
    exactly once. Unscorable records go to its quarantine partition, with the full input in the ``record`` column.
    """
    workspace = Workspace(spark, out_dir)
    if not has_tree(workspace, "tree"):
        balanced = read_examples(spark, data_dir).filter(
            in_balanced_sample("row_id", stayer_fraction, seed)
        )
        save_tree(workspace, "tree", fit_churn_tree(balanced, seed=seed))

    records = read_table_stream(
        workspace, data_dir, "subscribers_final", min_batches
    ).withColumn("record", struct("*"))
    scored = validate_rows(
        score_subscribers(records, load_tree(workspace, "tree")), col("scorable")
    )
    alerts = scored.select(
        "row_id",
        "churn_probability",
        (col("churn_probability") > alert_above).alias("alert"),
        when(col(QUARANTINED), col("record")).alias("record"),
        "reason",
        QUARANTINED,
    )
    sink_path = str(workspace.root / "alerts")
    run_available_now(
        workspace,
        alerts.writeStream.format("parquet")
        .partitionBy(QUARANTINED)
        .option("path", sink_path),
    )
    return filter_accepted(spark.read.schema(alerts.schema).parquet(sink_path)).drop(
        "record"
    )
