"""Tests for column summaries, distributions and correlations."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import DoubleType

from fitloom.operators.correlation import (
    correlation_matrix,
    drop_redundant,
    find_redundant,
)
from fitloom.operators.profiling import (
    columns_of_type,
    compare_distributions,
    table_fingerprint,
    quantile_edges,
    summarize,
)
from fitloom.sources.tables import create_small_table
from tests.support import assert_same_rows


def test_selects_columns_by_type(spark):
    df = create_small_table(
        spark, [], "id bigint, a int, b string, c double, d boolean"
    )

    assert columns_of_type(df, exclude=["id"]) == ["a", "c"]
    assert columns_of_type(df, DoubleType) == ["c"]


def test_summarize_excludes_non_finite_values_per_column(spark):
    rows = [(1, nan, None), (3, 5.0, inf), (None, None, -inf)]
    df = create_small_table(spark, rows, "`a b` int, `c.d` double, `e``f` double")

    assert_same_rows(
        summarize(df, df.columns).collect(),
        [
            ("a b", 2, 1, 2.0, 2**0.5, 1.0, 3.0),
            ("c.d", 1, 2, 5.0, None, 5.0, 5.0),
            ("e`f", 0, 3, *[None] * 4),
        ],
    )


def test_quantiles_stay_accurate_when_many_compressed_sketches_are_merged(spark):
    n_rows = 1_000_000

    edges = quantile_edges(spark.range(n_rows, numPartitions=40), ["id"], 32).collect()

    assert len(edges) == 31
    assert all(
        abs(row.edge / n_rows - row.edge_no / 32) < 0.002 and row.n_values == n_rows
        for row in edges
    )


def test_ks_statistic_is_exact_and_null_without_values(spark):
    left = create_small_table(spark, [(1, 1), (2, 1), (3, 1), (4, 1)], "x int, y int")
    right = create_small_table(spark, [(3, None), (9, None)], "x int, y int")

    assert_same_rows(
        compare_distributions(left, right, ["x", "y"]).collect(),
        [("x", 4, 2, 2.5, 6.0, 0.5), ("y", 4, 0, 1.0, None, None)],
    )


def test_fingerprint_depends_on_values_but_not_on_row_order(spark):
    dfs = spark.range(50), spark.range(49, -1, -1).repartition(3), spark.range(1, 51)

    original, shuffled, shifted = (df.agg(table_fingerprint()).first()[0] for df in dfs)

    assert original == shuffled != shifted


def test_correlations_match_pandas_across_batches_and_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    ).sort_values("a")
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf.iloc[:250, 1], pdf.iloc[::50, 2] = nan, inf
    df = create_small_table(
        spark, pdf.to_numpy().tolist(), "a double, b double, c double, d double"
    )

    matrix = correlation_matrix(df, df.columns).collect()

    finite_pdf = pdf.where(np.isfinite(pdf))
    expected = [
        (a, b, len(finite_pdf[[a, b]].dropna()), r)
        for (a, b), r in finite_pdf.corr().stack().items()
    ]
    assert_same_rows(matrix, expected)


def test_correlation_is_stable_with_large_offset_and_null_for_pairwise_constants(spark):
    df = spark.range(1000).selectExpr(
        "1e12 + id % 7 AS far",
        "-(id % 7) AS near",
        "if(id % 5 = 0, 0.1D, id) AS mostly_varied",
        "if(id % 5 = 0, id, NULL) AS sparse",
        "if(id = 3, 1, NULL) AS single",
    )

    r = {
        (row.column_a, row.column_b): row.r
        for row in correlation_matrix(df, df.columns).collect()
    }

    assert r["far", "near"] == pytest.approx(-1, abs=1e-8)
    assert (
        r["mostly_varied", "sparse"]
        is r["sparse", "mostly_varied"]
        is r["single", "single"]
        is None
    )
    assert r["mostly_varied", "mostly_varied"] == 1


def test_drops_later_column_of_correlated_pair(spark):
    df = spark.range(100).selectExpr(
        "id AS `a.b`", "id % 2 AS other", "-2 * id AS `c.d`", "3 * id AS third"
    )

    redundancy_report = find_redundant(df, df.columns)

    assert {
        row.closest_column for row in redundancy_report.where("dropped").collect()
    } == {"a.b"}
    assert drop_redundant(df, redundancy_report).columns == ["a.b", "other"]
