"""Churn prediction jobs for telecom subscribers."""

from fitloom.plans.churn.explore import (
    churn_best_splits,
    churn_class_balance,
    churn_column_summary,
    churn_correlation_matrix,
    churn_final_set_shift,
    subscribers_sample,
)
from fitloom.plans.churn.prepare import (
    churn_drop_correlated,
    churn_labelled_features,
    churn_stratified_sample,
    churn_value_validation,
    keyless_sample_split,
)
from fitloom.plans.churn.reports import (
    churn_final_test_report,
    churn_rebalanced_report,
    churn_report,
)
from fitloom.plans.churn.scoring import (
    churn_alert_thresholds,
    churn_batch_scores,
    churn_forest_scores,
    churn_metrics_by_state,
    churn_rule_scores,
)
from fitloom.plans.churn.training import (
    churn_depth_cross_validation,
    churn_tree_nodes,
    churn_tree_split_features,
)

__all__ = [
    "churn_alert_thresholds",
    "churn_batch_scores",
    "churn_best_splits",
    "churn_class_balance",
    "churn_column_summary",
    "churn_correlation_matrix",
    "churn_depth_cross_validation",
    "churn_drop_correlated",
    "churn_final_set_shift",
    "churn_final_test_report",
    "churn_forest_scores",
    "churn_labelled_features",
    "churn_metrics_by_state",
    "churn_rebalanced_report",
    "churn_report",
    "churn_rule_scores",
    "churn_stratified_sample",
    "churn_tree_nodes",
    "churn_tree_split_features",
    "churn_value_validation",
    "keyless_sample_split",
    "subscribers_sample",
]
