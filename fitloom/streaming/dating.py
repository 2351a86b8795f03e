"""Incremental dating site statistics over streams of ratings and member records."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.ordering import latest_by_key
from fitloom.operators.quarantine import QUARANTINED, filter_accepted, validate_lines
from fitloom.operators.upsert import open_latest_table, open_totals_table
from fitloom.plans.dating.data import is_complete_rating
from fitloom.plans.inputs import LINE_FORMATS
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.workspace import Workspace
from fitloom.streaming.feeds import (
    MIN_BATCHES,
    BatchHandler,
    process_line_stream,
    for_each_batch,
    read_table_stream,
)
from fitloom.streaming.seen_ids import SeenIds


def stream_profile_rating_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Incrementally ingest rating files and maintain each profile's rating count and mean.

    Parsed ratings and quarantined lines are appended to ``rating_lines``; aggregates go to ``profile_totals``.
    """
    workspace = Workspace(spark, out_dir)
    totals = open_totals_table(
        workspace,
        "profile_totals",
        "profile_id",
        n_ratings="sum",
        rating_sum="sum",
        last_line_id="max",
    )

    def update_totals(ratings: DataFrame, batch_id: int) -> None:
        deltas = ratings.selectExpr(
            "profile_id",
            "1L AS n_ratings",
            "rating AS rating_sum",
            "line_id AS last_line_id",
        )
        totals.add(batch_id, deltas)

    _ingest_lines(workspace, data_dir, "rating_lines", min_batches, update_totals)
    return totals.read().selectExpr(
        "profile_id",
        "n_ratings",
        "rating_sum / n_ratings AS mean_rating",
        "last_line_id",
    )


def stream_gender_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Maintain ``gender_lookup`` and the per-gender counts in ``pool_sizes`` from member lines and corrections.

    For each member in a batch, the old gender's count is decremented and the new one's incremented, so other
    members are never recounted. Parsed and quarantined lines are appended to ``gender_lines``.
    """
    workspace = Workspace(spark, out_dir)
    lookup = open_latest_table(workspace, "gender_lookup", ["profile_id"], ["line_id"])
    gender_counts = open_totals_table(
        workspace, "pool_sizes", "gender", n_members="sum"
    )

    def apply_gender_changes(lines: DataFrame, batch_id: int) -> None:
        changes = lines.select("profile_id", "gender", "line_id")
        affected_ids = changes.select("profile_id").distinct()
        before = changes.limit(0)
        if lookup.next_batch_id():
            before = lookup.read(
                lambda df: df.join(affected_ids, "profile_id", "left_semi")
            )
        after = latest_by_key(before.unionByName(changes), ["profile_id"], ["line_id"])
        deltas = after.selectExpr("gender", "1L AS n_members").union(
            before.selectExpr("gender", "-1L")
        )
        # Write the counts first: the deltas depend on the lookup's state before this batch.
        gender_counts.add(batch_id, deltas, compact=True)
        lookup.add(batch_id, changes)

    _ingest_lines(
        workspace, data_dir, "gender_lines", min_batches, apply_gender_changes
    )
    return gender_counts.read().filter("n_members > 0")


def stream_daily_rating_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Maintain rating statistics by event date in the ``days`` table, handling late and duplicate rows.

    There is no watermark: a rating updates its event date however late it arrives, and is counted only once.
    """
    workspace = Workspace(spark, out_dir)
    seen = SeenIds(workspace, "seen_rating_ids", "rating_id")
    rating_aggs = {"rating_sum": "sum", "min_rating": "min", "max_rating": "max"}
    totals = open_totals_table(
        workspace, "days", "rating_date", n_ratings="sum", **rating_aggs
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        exprs = [
            "rating_date",
            "1L AS n_ratings",
            *(f"rating AS {name}" for name in rating_aggs),
        ]
        seen.pass_on_new(
            batch_id,
            batch_df,
            lambda df: totals.add(batch_id, df.selectExpr(*exprs), compact=True),
        )

    ratings = read_table_stream(workspace, data_dir, "ratings", min_batches).filter(
        is_complete_rating()
    )
    for_each_batch(
        workspace,
        ratings.selectExpr("rating_id", "date(rated_at) AS rating_date", "rating"),
        update_totals,
    )
    return totals.read().selectExpr(
        "rating_date",
        "n_ratings",
        "rating_sum / n_ratings AS mean_rating",
        "min_rating",
        "max_rating",
    )


def _ingest_lines(
    workspace: Workspace,
    data_dir: str,
    name: str,
    min_batches: int,
    handler: BatchHandler,
) -> None:
    """Parse each batch once, append accepted and quarantined rows, and pass the stored accepted rows to ``handler``."""
    parsed_table = BatchTable(workspace, name, partition_by=[QUARANTINED])

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed_table.add(batch_id, validate_lines(lines, LINE_FORMATS[name]))
        handler(filter_accepted(parsed_table.read_newest_part()), batch_id)

    process_line_stream(workspace, data_dir, name, min_batches, process_batch)
