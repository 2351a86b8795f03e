"""Validate and encode DataFrame columns as labelled feature vectors."""

from __future__ import annotations

from collections.abc import Collection, Hashable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType

from fitloom.functions.names import col_by_name, quoted
from fitloom.functions.numeric import finite_sql
from fitloom.operators.profiling import count_by

# The only valid string values for a flag column, encoded as 1 and 0 respectively.
FLAG_SET, FLAG_UNSET = "Yes", "No"


@dataclass(frozen=True)
class FeatureSet:
    """A model's label and feature columns. ``flags`` lists the features that hold Yes/No values."""

    label: str
    features: tuple[str, ...]
    flags: tuple[str, ...] = ()

    @classmethod
    def label_last(
        cls,
        columns: Iterable[str],
        drop: Collection[str] = (),
        flags: Sequence[str] = (),
    ) -> FeatureSet:
        """Exclude the ``drop`` columns, then use the last column as the label and the rest as features."""
        *features, label = (name for name in columns if name not in drop)
        return cls(label, tuple(features), tuple(flags))

    def is_scorable(self) -> Column:
        """Return a predicate on unencoded rows: all flags are Yes or No, and all other features are finite."""
        return expr(" AND ".join(map(self._valid_sql, self.features)))

    def is_complete(self) -> Column:
        """Return a predicate on unencoded rows: the row is scorable and has a non-null label."""
        return self.is_scorable() & col_by_name(self.label).isNotNull()

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode flags as 1.0 or 0.0 (null if unrecognized) and add the label as an integer ``label`` column."""
        return encode_flags(df, self.flags, strict=False).withColumn(
            "label", col_by_name(self.label).cast("int")
        )

    def examples(self, df: DataFrame) -> DataFrame:
        """Filter to complete rows and encode them."""
        return self.encode(df.filter(self.is_complete()))

    def vector(self) -> Column:
        """Return the features of an encoded row, in order, as an array of doubles."""
        return expr(
            "array({})".format(
                ", ".join(f"double({quoted(name)})" for name in self.features)
            )
        )

    def training_table(
        self, encoded_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Convert encoded rows to Spark ML input: the ``keep`` columns, ``label`` and a ``features`` vector.

        The vector's metadata records the feature names and marks flags as categorical.
        """
        attributes: dict[str, list[dict]] = {}
        for index, name in enumerate(self.features):
            if name in self.flags:
                attributes.setdefault("nominal", []).append(
                    {"idx": index, "name": name, "num_vals": 2}
                )
            else:
                attributes.setdefault("numeric", []).append(
                    {"idx": index, "name": name}
                )
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(self.features)}}
        return encoded_df.select(
            *keep,
            "label",
            array_to_vector(self.vector()).alias("features", metadata=metadata),
        )

    def invalid_values(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per missing or invalid value, with ``column_name``, ``reason`` and ``bad_text``."""
        checks = [self._finding(name) for name in (*self.features, self.label)]
        return (
            df.filter(~self.is_complete().eqNullSafe(True))
            .select(*keep, inline(array(*checks)))
            .filter(col("reason").isNotNull())
        )

    def _valid_sql(self, name: str) -> str:
        if name == self.label:
            return f"{quoted(name)} IS NOT NULL"
        if name in self.flags:
            return f"{quoted(name)} IN ('{FLAG_SET}', '{FLAG_UNSET}')"
        return finite_sql(quoted(name))

    def _finding(self, name: str) -> Column:
        value, is_flag = quoted(name), name in self.flags
        error_code = "unknown_flag" if is_flag else "not_finite"
        reason_sql = f"CASE WHEN {value} IS NULL THEN 'missing' WHEN NOT {self._valid_sql(name)} THEN '{error_code}' END"
        return struct(
            lit(name).alias("column_name"),
            expr(f"{reason_sql} AS reason"),
            expr(f"string({value if is_flag else 'NULL'}) AS bad_text"),
        )


def encode_flags(
    df: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Encode Yes, true or 1 as 1.0, and No, false or 0 as 0.0.

    Any other value, including null, fails the job if ``strict`` is set and becomes null otherwise.
    """
    encoded_cols = {}
    for name in columns:
        if isinstance(df.schema[name].dataType, StringType):
            value = col_by_name(name)
            true_value = FLAG_SET
            false_value = FLAG_UNSET
        else:
            value = col_by_name(name).cast("double")
            true_value = 1.0
            false_value = 0.0
        encoded = when(value == true_value, 1.0).when(value == false_value, 0.0)
        if strict:
            encoded = encoded.otherwise(
                raise_error(format_string("%s is not a flag: %s", lit(name), value))
            )
        encoded_cols[name] = encoded
    return df.withColumns(encoded_cols)


def class_sizes(
    df: DataFrame, label_col: str, max_classes: int | None = None
) -> dict[Hashable, int]:
    """Count rows per non-null label, ordered by descending count and then by the label's string value.

    Raises ``ValueError`` above ``max_classes`` distinct labels, which guards against passing an id column by mistake.
    """
    counts_df = count_by(df.filter(col_by_name(label_col).isNotNull()), label_col)
    counts = (
        counts_df.collect() if max_classes is None else counts_df.take(max_classes + 1)
    )
    if max_classes is not None and len(counts) > max_classes:
        raise ValueError(
            f"{label_col} has more than {max_classes} distinct values, so it is not a class label"
        )
    return dict(
        sorted(map(tuple, counts), key=lambda entry: (-entry[1], str(entry[0])))
    )


def validate_labels(labels: Iterable[int], declared_classes: Sequence[int]) -> None:
    """Raise ``ValueError`` if any label is not one of the declared classes."""
    unknown_labels = sorted(set(labels) - set(declared_classes))
    if unknown_labels:
        raise ValueError(
            f"Labels {unknown_labels} are outside the declared classes {list(declared_classes)}"
        )


def index_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row per class with ``n_rows`` and a zero-based ``label`` index.

    Classes are indexed by descending frequency, with ties broken by string value.
    """
    frequency_window = Window.orderBy(
        desc("n_rows"), col_by_name(label_col).cast("string")
    )
    counts_df = count_by(df.filter(col_by_name(label_col).isNotNull()), label_col)
    return counts_df.withColumn("label", row_number().over(frequency_window) - 1)


def fit_preparation(df: DataFrame, feature_set: FeatureSet) -> PipelineModel:
    """Fit a reusable pipeline that adds ``label``, indexed by descending frequency, and the ``features`` vector."""
    labels = [str(value) for value in class_sizes(df, feature_set.label)]
    stages = [
        StringIndexerModel.from_labels(
            labels, inputCol=feature_set.label, outputCol="label"
        ),
        VectorAssembler(inputCols=list(feature_set.features), outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(df)
