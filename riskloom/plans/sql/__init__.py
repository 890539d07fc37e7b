"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the input tables registered as views under
their table names. Tests run them in DuckDB and compare with the Spark jobs.
"""

from riskloom.plans.sql.cleaning import (
    BALANCED_WEIGHTS_SQL,
    CATEGORY_LEVELS_SQL,
    CLASS_BALANCE_SQL,
    DATASET_SHAPE_SQL,
    DISTINCT_CLEAN_ROWS_SQL,
    DISTINCT_ROWS_WITHOUT_ID_SQL,
    DUPLICATE_ROW_GROUPS_SQL,
    FLAG_BOOLEANS_SQL,
    HEADER_NAMES_SQL,
    LOAN_COLUMN_PROFILE_SQL,
    ONE_HOT_INDICATORS_SQL,
    STRIPPED_LOWER_TEXT_SQL,
    UNMAPPED_FLAGS_SQL,
    UNSCALED_FEATURES_SQL,
    WRITTEN_SPLIT_COUNTS_SQL,
)
from riskloom.plans.sql.evaluation import (
    ACCURACY_AT_YOUDEN_SQL,
    APPLY_YOUDEN_SQL,
    CLASSIFICATION_REPORT_SQL,
    CONFUSION_AT_YOUDEN_SQL,
    COST_OPTIMAL_SQL,
    EVALUATE_AT_HALF_SQL,
    EVALUATE_AT_YOUDEN_SQL,
    F1_AT_YOUDEN_SQL,
    FLAT_REPORT_SQL,
    MONTHLY_PERFORMANCE_SQL,
    PRECISION_AT_YOUDEN_SQL,
    RECALL_AT_YOUDEN_SQL,
    ROC_AUC_SQL,
    ROC_CURVE_SQL,
    YOUDEN_POINT_SQL,
)
from riskloom.plans.sql.tracking import (
    AUDIT_LOGGED_AUC_SQL,
    COMPARE_MODELS_SQL,
    EARLY_STOPPING_SQL,
    LATEST_RUN_EVALUATION_SQL,
    LOGLOSS_CURVE_SQL,
    PARAM_CHANGES_SQL,
    RUN_METRICS_SQL,
    RUN_OVERVIEW_SQL,
    RUN_PARAMS_SQL,
    STREAMED_RUN_METRICS_SQL,
    SUMMARY_SQL,
)


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "normalize_column_names": HEADER_NAMES_SQL,
        "normalize_strings": STRIPPED_LOWER_TEXT_SQL,
        "map_flags": FLAG_BOOLEANS_SQL,
        "drop_duplicate_rows": DISTINCT_CLEAN_ROWS_SQL,
        "drop_if_present": DISTINCT_ROWS_WITHOUT_ID_SQL,
        "one_hot_encode": ONE_HOT_INDICATORS_SQL,
        "split_features_label": UNSCALED_FEATURES_SQL,
        "category_levels": CATEGORY_LEVELS_SQL,
        "duplicate_row_groups": DUPLICATE_ROW_GROUPS_SQL,
        "unmapped_flag_values": UNMAPPED_FLAGS_SQL,
        "class_balance": CLASS_BALANCE_SQL,
        "loan_column_profile": LOAN_COLUMN_PROFILE_SQL,
        "write_splits": WRITTEN_SPLIT_COUNTS_SQL,
        "balanced_class_weights": BALANCED_WEIGHTS_SQL,
        "dataset_shape": DATASET_SHAPE_SQL,
        "roc_curve": ROC_CURVE_SQL,
        "youden_threshold": YOUDEN_POINT_SQL,
        "apply_threshold": APPLY_YOUDEN_SQL,
        "roc_auc": ROC_AUC_SQL,
        "accuracy": ACCURACY_AT_YOUDEN_SQL,
        "precision": PRECISION_AT_YOUDEN_SQL,
        "recall": RECALL_AT_YOUDEN_SQL,
        "f1_score": F1_AT_YOUDEN_SQL,
        "confusion_matrix": CONFUSION_AT_YOUDEN_SQL,
        "evaluate_optimal": EVALUATE_AT_YOUDEN_SQL,
        "evaluate_default": EVALUATE_AT_HALF_SQL,
        "classification_report": CLASSIFICATION_REPORT_SQL,
        "flatten_report": FLAT_REPORT_SQL,
        "stream_run_auc": ROC_AUC_SQL,
        "monthly_model_performance": MONTHLY_PERFORMANCE_SQL,
        "cost_optimal_threshold": COST_OPTIMAL_SQL,
        "run_params": RUN_PARAMS_SQL,
        "run_metrics": RUN_METRICS_SQL,
        "stream_run_metrics": STREAMED_RUN_METRICS_SQL,
        "run_overview": RUN_OVERVIEW_SQL,
        "write_metrics_summary": SUMMARY_SQL,
        "compare_models": COMPARE_MODELS_SQL,
        "param_changes": PARAM_CHANGES_SQL,
        "audit_logged_auc": AUDIT_LOGGED_AUC_SQL,
        "evaluate_latest_runs": LATEST_RUN_EVALUATION_SQL,
        "logloss_curve": LOGLOSS_CURVE_SQL,
        "early_stopping": EARLY_STOPPING_SQL,
    }
