"""Jobs that model wine grades from laboratory measurements."""

from fitloom.plans.wine.explore import (
    wine_feature_bins,
    wine_preview,
    wine_sampled_correlation,
    wine_summary_by_grade,
)
from fitloom.plans.wine.grade_trees import (
    wine_three_class_tree,
    wine_tree_nodes,
    wine_tree_predictions,
)
from fitloom.plans.wine.linear import (
    wine_class_metrics,
    wine_confusion_matrix,
    wine_elastic_net_weights,
    wine_penalty_path,
    wine_regression_errors,
    wine_regression_scores,
    wine_svm_scores,
)
from fitloom.plans.wine.prepare import (
    wine_indexed_features,
    wine_label_index,
    wine_train_test_split,
)
from fitloom.plans.wine.reports import wine_quality_report

__all__ = [
    "wine_class_metrics",
    "wine_confusion_matrix",
    "wine_elastic_net_weights",
    "wine_feature_bins",
    "wine_indexed_features",
    "wine_label_index",
    "wine_penalty_path",
    "wine_preview",
    "wine_quality_report",
    "wine_regression_errors",
    "wine_regression_scores",
    "wine_sampled_correlation",
    "wine_summary_by_grade",
    "wine_svm_scores",
    "wine_three_class_tree",
    "wine_train_test_split",
    "wine_tree_nodes",
    "wine_tree_predictions",
]
