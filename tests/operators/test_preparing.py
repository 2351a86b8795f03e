"""Tests for sampling, splitting, encoding and label indexing."""

import pytest

from fitloom.operators.features import (
    FeatureSet,
    class_sizes,
    encode_flags,
    index_labels,
    validate_labels,
)
from fitloom.operators.profiling import count_by
from fitloom.operators.sampling import (
    bucket_no,
    in_stratified_sample,
    is_held_out,
    sample_fraction,
    split_name,
)
from fitloom.sources.tables import create_small_table
from tests.support import assert_binomial, rows

N_ROWS = 20_000


def test_sampling_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def collect_sample(df, seed):
        split = split_name("id", {"a": 1, "b": 1}, seed)
        return rows(
            sample_fraction(df, "id", 0.5, seed).select(
                "id", split, bucket_no("id", 10, seed)
            )
        )

    reordered = spark.range(499, -1, -1).repartition(7)
    assert (
        collect_sample(spark.range(500), 1)
        == collect_sample(reordered, 1)
        != collect_sample(reordered, 2)
    )


def test_split_sizes_are_proportional_to_weights(spark):
    splits = spark.range(N_ROWS).select(
        split_name("id", {"a": 6, "never": 0, "b": 3, "c": 1}).alias("part")
    )

    sizes = dict(rows(count_by(splits, "part")))

    assert sizes.keys() == {"a", "b", "c"}
    for split, fraction in {"a": 0.6, "b": 0.3, "c": 0.1}.items():
        assert_binomial(sizes[split], N_ROWS, fraction)


def test_holdout_is_independent_of_sample_with_same_seed(spark):
    df = spark.range(3 * N_ROWS).selectExpr("id", "id % 3 AS label")

    holdout_df = df.filter(
        in_stratified_sample("id", "label", {0: 0.1, 1: 1}) & is_held_out("id", 0.2)
    )

    class_counts = class_sizes(holdout_df, "label")
    assert class_counts.keys() == {0, 1}
    assert_binomial(class_counts[0], N_ROWS, 0.02)
    assert_binomial(class_counts[1], N_ROWS, 0.2)


def test_rejects_invalid_fractions(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_fraction(spark.range(1), "id", 10)
    with pytest.raises(ValueError, match="non-negative"):
        split_name("id", {"a": 1.2, "b": -0.2})


def test_encodes_string_boolean_and_integer_flags_as_numeric(spark):
    df = create_small_table(
        spark, [("Yes", True, 1), ("No", False, 0)], "`a plan` string, b boolean, c int"
    )

    assert rows(encode_flags(df, df.columns)) == [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0)]


@pytest.mark.parametrize(
    ("value", "sql_type"), [("yes", "string"), (None, "string"), (2, "int")]
)
def test_invalid_flag_raises_in_strict_mode_and_becomes_null_otherwise(
    spark, value, sql_type
):
    df = create_small_table(spark, [(value,)], f"plan {sql_type}")

    assert rows(encode_flags(df, ["plan"], strict=False)) == [(None,)]
    with pytest.raises(Exception, match="plan is not a flag"):
        encode_flags(df, ["plan"]).collect()


def test_last_remaining_column_is_used_as_label():
    assert FeatureSet.label_last(
        ["id", "a", "b", "y", "note"], drop=["id", "note"]
    ) == FeatureSet("y", ("a", "b"))


def test_equally_frequent_labels_are_ordered_lexicographically(spark):
    df = create_small_table(
        spark, [(grade,) for grade in (6, 6, 6, 5, 5, 9, 10, 3, None)], "grade int"
    )

    indexed = [
        grade for _, grade in rows(index_labels(df, "grade").select("label", "grade"))
    ]

    assert indexed == list(class_sizes(df, "grade")) == [6, 5, 10, 3, 9]


def test_label_validation_rejects_high_cardinality_and_undeclared_classes(spark):
    with pytest.raises(ValueError, match="not a class label"):
        class_sizes(spark.range(1001), "id", max_classes=1000)
    with pytest.raises(
        ValueError,
        match=r"Labels \[3, 7\] are outside the declared classes \[0, 1, 2\]",
    ):
        validate_labels([7, 0, 3], range(3))
