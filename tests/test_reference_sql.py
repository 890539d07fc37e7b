"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from riskloom.plans import jobs
from riskloom.plans.sql import reference_sql
from tests.reference import assert_same, duckdb_result

JOB_FUNCTIONS = {
    "normalize_column_names": jobs.normalize_column_names,
    "normalize_strings": jobs.normalize_strings,
    "map_flags": jobs.map_flags,
    "drop_duplicate_rows": jobs.drop_duplicate_rows,
    "drop_if_present": jobs.drop_if_present,
    "one_hot_encode": jobs.one_hot_encode,
    "split_features_label": jobs.split_features_label,
    "category_levels": jobs.category_levels,
    "duplicate_row_groups": jobs.duplicate_row_groups,
    "unmapped_flag_values": jobs.unmapped_flag_values,
    "class_balance": jobs.class_balance,
    "loan_column_profile": jobs.loan_column_profile,
    "write_splits": jobs.write_splits,
    "balanced_class_weights": jobs.balanced_class_weights,
    "dataset_shape": jobs.dataset_shape,
    "roc_curve": jobs.roc_curve,
    "youden_threshold": jobs.youden_threshold,
    "apply_threshold": jobs.apply_threshold,
    "roc_auc": jobs.roc_auc,
    "accuracy": jobs.accuracy,
    "precision": jobs.precision,
    "recall": jobs.recall,
    "f1_score": jobs.f1_score,
    "confusion_matrix": jobs.confusion_matrix,
    "evaluate_optimal": jobs.evaluate_optimal,
    "evaluate_default": jobs.evaluate_default,
    "classification_report": jobs.classification_report,
    "flatten_report": jobs.flatten_classification_report,
    "stream_run_auc": jobs.stream_run_auc,
    "monthly_model_performance": jobs.monthly_model_performance,
    "cost_optimal_threshold": jobs.cost_optimal_threshold,
    "run_params": jobs.run_params,
    "run_metrics": jobs.run_metrics,
    "stream_run_metrics": jobs.stream_run_metrics,
    "run_overview": jobs.run_overview,
    "write_metrics_summary": jobs.write_metrics_summary,
    "compare_models": jobs.compare_models,
    "param_changes": jobs.param_changes,
    "audit_logged_auc": jobs.audit_logged_auc,
    "evaluate_latest_runs": jobs.evaluate_latest_runs,
    "logloss_curve": jobs.logloss_curve,
    "early_stopping": jobs.early_stopping,
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = JOB_FUNCTIONS[name](spark, data_dir).toPandas()
    want = duckdb_result(data_dir, reference_sql()[name])
    assert_same(got, want)
