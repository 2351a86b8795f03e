"""Tests that models do not cap their input, repartition it by size, or return an unconverged fit."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.operators import regression
from fitloom.plans import wine
from fitloom.plans.inputs import WINE_FEATURE_SET
from fitloom.plans.wine.prepare import read_examples
from tests.support import (
    filter_complete_rows,
    get_physical_plan,
    read_frame,
    write_tables,
)


def test_indexing_and_training_support_over_1000_labels(spark, sample_dir, tmp_path):
    wines = filter_complete_rows(read_frame(sample_dir, "wines"), WINE_FEATURE_SET)[
        :2200
    ].assign(quality=[*range(1100)] * 2)
    schema = pq.read_schema(f"{sample_dir}/wines.parquet")
    input_dir = write_tables(
        tmp_path, wines=pa.Table.from_pandas(wines, schema, preserve_index=False)
    )

    assert (
        wine.wine_indexed_features(spark, input_dir).select("label").distinct().count()
        == 1100
    )
    assert wine.wine_tree_predictions(spark, input_dir).count() == 2200


def test_training_table_is_built_without_shuffle(spark, samples):
    assert "Exchange" not in get_physical_plan(
        WINE_FEATURE_SET.training_table(read_examples(spark, str(samples / "sf0.1")))
    )


def test_elastic_net_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(regression, "_MAX_SWEEPS", 0)

    with pytest.raises(ArithmeticError, match="not converged"):
        wine.wine_elastic_net_weights(spark, awkward_dir)
