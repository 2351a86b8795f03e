"""Model evaluation metrics. Each scans the scored rows once and derives its results from the aggregates.

Classification metrics take a DataFrame with ``label`` and ``prediction``. Division by zero yields 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
)

from fitloom.functions.numeric import ratio_or_zero, sum_or_zero
from fitloom.operators.ordering import running_totals
from fitloom.operators.profiling import count_by


def confusion_matrix(scored_df: DataFrame, classes: Sequence[int] = ()) -> DataFrame:
    """Return ``n_rows`` for every (``label``, ``prediction``) pair over all true, predicted and declared classes."""
    counts_df = count_by(scored_df, "label", "prediction")
    all_classes = concat(
        collect_set("label"),
        collect_set("prediction"),
        lit(list(classes)).cast("array<int>"),
    )
    cell_counts = map_from_entries(
        collect_list(struct(struct("label", "prediction"), "n_rows"))
    )
    return (
        counts_df.agg(
            array_distinct(all_classes).alias("classes"), cell_counts.alias("cells")
        )
        .withColumn("label", explode("classes"))
        .withColumn("prediction", explode("classes"))
        .selectExpr(
            "label",
            "prediction",
            "coalesce(cells[struct(label, prediction)], 0) AS n_rows",
        )
    )


def class_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute counts, precision and recall for each true or predicted ``label``, plus the overall ``micro_f1``.

    With one label per row, micro-averaged precision, recall and F1 all equal accuracy.
    """
    unpivot_sql = """inline(array(
        struct(label, n_rows AS n_true, 0L AS n_predicted, if(label = prediction, n_rows, 0) AS n_correct),
        struct(prediction AS label, 0L AS n_true, n_rows AS n_predicted, 0L AS n_correct)))"""
    global_window = Window.partitionBy()
    return (
        count_by(scored_df, "label", "prediction")
        .selectExpr(unpivot_sql)
        .groupBy("label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_true", "n_predicted", "n_correct")
            )
        )
        .select(
            "*",
            ratio_or_zero("n_correct", "n_predicted").alias("class_precision"),
            ratio_or_zero("n_correct", "n_true").alias("class_recall"),
            ratio_or_zero(
                F.sum("n_correct").over(global_window),
                F.sum("n_true").over(global_window),
            ).alias("micro_f1"),
        )
    )


def accuracy(prediction: Column, is_test: Column) -> Column:
    """Return an aggregate expression for the fraction of ``is_test`` rows where ``prediction`` equals ``label``."""
    return ratio_or_zero(
        count_if(is_test & (prediction == col("label"))), count_if(is_test)
    )


def outcome_counts() -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for 0/1 labels. Null predictions are not counted."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in outcomes.items()
    ]


def binary_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, ``precision`` and ``recall`` for label 1, and ``accuracy`` per group."""
    return (
        scored_df.groupBy(*by)
        .agg(*outcome_counts())
        .select(
            "*",
            ratio_or_zero("tp", expr("tp + fp")).alias("precision"),
            ratio_or_zero("tp", expr("tp + fn")).alias("recall"),
            _accuracy_from_counts(),
        )
    )


def binary_classification_report(
    scored_df: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Return one row per label (0 and 1) with its confusion matrix counts and metrics.

    Only rows with a prediction are evaluated. Each entry in ``count_conditions`` adds a column counting
    the label's rows that match the condition, including rows without a prediction.
    """
    label = col("label")
    count_exprs = [
        array(*(count_if(condition & (label == value)) for value in (0, 1))).alias(name)
        for name, condition in count_conditions.items()
    ]
    unpivot_sql = """stack(2, 0, tn, fp, tn, tn + fn, 1, fn, tp, tp, tp + fp)
                     AS (label, predicted_0, predicted_1, n_correct, n_predicted)"""
    n_test = expr("predicted_0 + predicted_1")
    return (
        scored_df.agg(*outcome_counts(), *count_exprs)
        .selectExpr("*", unpivot_sql)
        .select(
            label,
            *(col(name)[label].alias(name) for name in count_conditions),
            n_test.alias("n_test"),
            "predicted_0",
            "predicted_1",
            ratio_or_zero("n_correct", "n_predicted").alias("class_precision"),
            ratio_or_zero("n_correct", n_test).alias("class_recall"),
            _accuracy_from_counts(),
        )
    )


def threshold_metrics(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Compute precision, recall and lift for label 1, using each distinct score as a ``threshold``.

    Rows scoring at or above the threshold are predicted positive. ``lift`` is precision divided by the base rate.
    """
    counts_df = scored_df.groupBy(col(score_col).alias("threshold")).agg(
        count("*").alias("n"), F.sum("label").alias("positive")
    )
    totals_df = running_totals(
        counts_df.withColumn("falling", -col("threshold")),
        ["falling"],
        ["n", "positive"],
    )
    precision = ratio_or_zero("running_positive", "running_n")
    return totals_df.select(
        "threshold",
        col("running_n").alias("n_flagged"),
        col("running_positive").alias("n_caught"),
        precision.alias("precision"),
        ratio_or_zero("running_positive", "total_positive").alias("recall"),
        ratio_or_zero(precision, ratio_or_zero("total_positive", "total_n")).alias(
            "lift"
        ),
    )


def errors_by_value(
    scored_df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute ``n_rows``, ``mean_predicted`` and ``rmse`` per actual value, to show shrinkage of extreme values."""
    return scored_df.groupBy(actual_col).agg(
        count("*").alias("n_rows"),
        avg(predicted_col).alias("mean_predicted"),
        sqrt(avg((col(predicted_col) - col(actual_col)) ** 2)).alias("rmse"),
    )


def rating_errors(predicted: Column, actual_col: str = "rating") -> list[Column]:
    """Return aggregate expressions for ``n_total``, ``n_scored``, ``rmse`` and ``rmse_all_rows``.

    Each RMSE is null if its denominator is zero. ``rmse_all_rows`` includes unscored rows in the denominator,
    so it increasingly understates the error as prediction coverage drops.
    """
    error = predicted - col(actual_col)
    squared_errors = sum_or_zero(error * error)
    return [
        count("*").alias("n_total"),
        count(predicted).alias("n_scored"),
        sqrt(try_divide(squared_errors, count(predicted))).alias("rmse"),
        sqrt(try_divide(squared_errors, count("*"))).alias("rmse_all_rows"),
    ]


def _accuracy_from_counts() -> Column:
    return ratio_or_zero(expr("tp + tn"), expr("tp + fp + fn + tn")).alias("accuracy")
