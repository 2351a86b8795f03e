"""Tests for order-dependent operators and joins on skewed data, where one key accounts for a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from fitloom.operators.ordering import latest_by_key, running_totals, top_k
from fitloom.operators.skew import (
    BROADCAST_BYTES,
    fits_broadcast,
    join_lookups,
    join_pools,
)
from fitloom.sources.tables import create_small_table
from tests.support import rows

N_ROWS = 9000


@pytest.fixture
def facts(spark):
    return spark.range(N_ROWS).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 500) AS a", "if(id % 3 = 1, -1, id % 300) AS b"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_top_k_breaks_ties_by_secondary_sort_key(spark):
    df = create_small_table(
        spark,
        [("x", 5, 9), ("x", 2, 9), ("x", 8, 1), ("y", 1, 0)],
        "g string, id int, score int",
    )

    top_df = top_k(df, 2, [desc("score"), "id"], within=["g"])

    assert rows(top_df.select("g", "rank_no", "id")) == [
        ("x", 1, 2),
        ("x", 2, 5),
        ("y", 1, 1),
    ]
    assert rows(top_k(df, 1, ["score"]).select("id")) == [(1,)]


def test_latest_by_key_keeps_latest_row_even_with_null_value(spark):
    df = create_small_table(
        spark,
        [("M", 7, 1), ("F", 7, 2), (None, 8, 4), ("U", 8, 3)],
        "gender string, id int, seq int",
    )

    assert rows(latest_by_key(df, ["id"], ["seq"], count("*"))) == [
        (None, 8, 4, 2),
        ("F", 7, 2, 2),
    ]


def test_running_totals_match_window_function(facts, as_if_huge):
    window = Window.partitionBy("a")

    totals = running_totals(facts, order_by=["id"], amounts=["b"], within=["a"])

    expected = facts.select(
        "id", F.sum("b").over(window.orderBy("id")), F.sum("b").over(window)
    )
    assert rows(totals.select("id", "running_b", "total_b")) == rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_regular_joins(spark, facts, as_if_huge, how):
    lookups = {
        key: spark.range(200).selectExpr(f"id AS {key}", f"id * 2 AS twice_{key}")
        for key in "ab"
    }

    joined = join_lookups(facts, "id", lookups, how)

    expected = facts.join(lookups["a"], "a", how).join(lookups["b"], "b", how)
    assert sorted(joined.columns) == sorted(expected.columns)
    assert rows(joined.select(*expected.columns)) == rows(expected)


def test_hot_key_is_distributed_across_partitions(spark, facts, as_if_huge):
    lookup = spark.range(500).selectExpr("id AS a")

    assert max_partition_fraction(facts.join(lookup, "a")) > 1 / 3
    assert max_partition_fraction(join_lookups(facts, "id", {"a": lookup})) < 1 / 5


def test_large_pool_is_distributed_across_partitions(spark, as_if_huge, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    requests = spark.range(3).selectExpr("id AS request_id", "'F' AS pool")

    pairs = join_pools(
        requests, spark.range(N_ROWS).selectExpr("id", "'F' AS pool"), "pool", "id"
    )

    assert pairs.distinct().count() == pairs.count() == 3 * N_ROWS
    assert max_partition_fraction(pairs) < 1 / 5


def test_variable_length_values_count_toward_broadcast_threshold(spark, configure):
    configure({BROADCAST_BYTES: 1000})

    assert fits_broadcast(spark.range(10).selectExpr("id", "'x'", "array(1D)"))
    assert not fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(2).selectExpr("repeat('é', 300)"))
    assert not fits_broadcast(spark.range(2).selectExpr("array_repeat(1D, 100)"))
