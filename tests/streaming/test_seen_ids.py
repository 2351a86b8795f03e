"""Tests for deduplication of redelivered rows and its shuffle cost."""

import pytest

from fitloom.streaming.seen_ids import SeenIds
from tests.costs import measure_io


@pytest.mark.parametrize("first_id", [-100, 5000])
def test_ids_beyond_stored_range_skip_join_shuffle(
    spark, workspace, configure, first_id
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    seen_ids = SeenIds(workspace, "seen", "id")
    stored_ids = range(-200, 1000, 2)
    new_rows = []
    seen_ids.pass_on_new(
        0,
        spark.range(stored_ids.start, stored_ids.stop, stored_ids.step),
        lambda df: None,
    )
    batch_df = spark.range(50_000 - first_id).selectExpr(f"id + {first_id} AS id")

    io_metrics = measure_io(
        spark,
        lambda: seen_ids.pass_on_new(
            1, batch_df, lambda df: new_rows.extend(df.collect())
        ),
    )

    assert sorted(row.id for row in new_rows) == [
        i for i in range(first_id, 50_000) if i not in stored_ids
    ]
    assert io_metrics.rows_shuffled < 1.3 * batch_df.count()
