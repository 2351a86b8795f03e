"""Jobs that incrementally upsert change logs into the member and rating tables.

Reuse the same ``out_dir`` to resume an interrupted run, or to merge only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fitloom.operators.ratings import PAIR_COLUMNS
from fitloom.operators.upsert import open_latest_table, merge_log
from fitloom.plans.dating.data import is_complete_rating
from fitloom.sources.batch_table import BatchTable
from fitloom.sources.workspace import Workspace


def open_member_table(workspace: Workspace) -> BatchTable:
    """Open the ``members`` table, which holds each member's latest profile record."""
    return open_latest_table(workspace, "members", ["profile_id"], ["record_id"])


def profiles_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_batches: int = 3
) -> DataFrame:
    """Upsert the profile log into ``members``. Records with a null ``profile_id`` go to ``quarantine``."""
    workspace = Workspace(spark, out_dir)
    return merge_log(
        workspace,
        data_dir,
        "profiles",
        open_member_table(workspace),
        columns=["profile_id", "gender", "record_id"],
        sequence="record_id",
        usable=isnotnull("profile_id"),
        n_batches=n_batches,
    )


def ratings_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_batches: int = 3
) -> DataFrame:
    """Upsert the latest rating per user-profile pair into ``current_ratings``. Incomplete rows go to ``quarantine``.

    Rows are ordered by event time, not arrival order, so a late-arriving row never overwrites a newer rating.
    """
    workspace = Workspace(spark, out_dir)
    return merge_log(
        workspace,
        data_dir,
        "ratings",
        open_latest_table(
            workspace, "current_ratings", PAIR_COLUMNS, ["rated_at", "rating_id"]
        ),
        columns=[*PAIR_COLUMNS, "rating_id", "rating", "rated_at"],
        sequence="rating_id",
        usable=is_complete_rating(),
        n_batches=n_batches,
    )
