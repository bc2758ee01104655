"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from partyframe.queries import (
    evaluation,
    evaluation_sql,
    intersection,
    intersection_sql,
    modelling,
    modelling_sql,
    monitoring,
    monitoring_sql,
    party_files,
    party_files_sql,
    preparation,
    preparation_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    workflows,
    workflows_sql,
)
from tests.support import assert_matches_sql

QUERIES_AND_SQL = {
    party_files.party_csv_scan: party_files_sql.TYPED_UPLOADS_SQL,
    party_files.party_csv_infer_types: party_files_sql.UPLOAD_COLUMN_TYPES_SQL,
    party_files.vertical_assemble: party_files_sql.JOINT_TABLE_SQL,
    party_files.party_split_write: party_files_sql.SPLIT_VALUES_SQL,
    intersection.psi_job: intersection_sql.LENDER_MATCHES_SQL,
    intersection.psi_multi_key: intersection_sql.ENTITY_MONTH_MATCHES_SQL,
    intersection.psi_renamed_key: intersection_sql.CARRIER_MATCHES_SQL,
    intersection.psi_three_party: intersection_sql.THREE_PARTY_MATCHES_SQL,
    intersection.psi_broadcast_result: intersection_sql.MATCHES_OF_BOTH_SQL,
    intersection.psi_sorted_positions: intersection_sql.SORTED_POSITIONS_SQL,
    intersection.psi_precheck: intersection_sql.KEY_QUALITY_SQL,
    intersection.psi_report: intersection_sql.INTERSECTION_REPORT_SQL,
    preparation.standard_scaler_job: preparation_sql.STANDARDIZED_PROFILE_SQL,
    preparation.standard_scaler_no_mean: preparation_sql.UNIT_DEVIATION_USAGE_SQL,
    preparation.standard_scaler_no_std: preparation_sql.CENTRED_COLUMNS_SQL,
    preparation.standard_scaler_all_columns: preparation_sql.STANDARDIZED_LENDER_SQL,
    preparation.minmax_scaler_job: preparation_sql.RESCALED_PROFILE_SQL,
    preparation.minmax_scaler_range: preparation_sql.RESCALED_USAGE_SQL,
    preparation.label_encoder_job: preparation_sql.CATEGORY_CODES_SQL,
    preparation.label_encoder_classes: preparation_sql.CLASS_MAPS_SQL,
    preparation.onehot_encoder_job: preparation_sql.ALL_INDICATORS_SQL,
    preparation.onehot_sparse_job: preparation_sql.SPARSE_INDICATORS_SQL,
    preparation.onehot_drop_first: preparation_sql.INDICATORS_WITHOUT_FIRST_SQL,
    preparation.onehot_if_binary: preparation_sql.SINGLE_BINARY_INDICATORS_SQL,
    preparation.equal_width_binning_job: preparation_sql.EQUAL_WIDTH_BINS_SQL,
    preparation.quantile_binning_job: preparation_sql.QUANTILE_BINS_SQL,
    preparation.fillna_job: preparation_sql.MEAN_FILLED_SQL,
    preparation.fillna_median: preparation_sql.MEDIAN_FILLED_SQL,
    preparation.fillna_mode: preparation_sql.MODE_FILLED_SQL,
    preparation.fillna_constant: preparation_sql.CONSTANT_FILLED_SQL,
    statistics.table_statistics_job: statistics_sql.NUMERIC_STATISTICS_SQL,
    statistics.table_statistics_text: statistics_sql.TEXT_STATISTICS_SQL,
    statistics.missing_profile: statistics_sql.MISSING_VALUES_SQL,
    statistics.pearson_correlation_job: statistics_sql.CORRELATION_MATRIX_SQL,
    evaluation.binary_eval_job: evaluation_sql.CLASSIFIER_METRICS_SQL,
    evaluation.regression_eval_job: evaluation_sql.REGRESSION_METRICS_SQL,
    evaluation.eval_score_buckets: evaluation_sql.SCORE_BUCKETS_SQL,
    evaluation.eval_roc_points: evaluation_sql.ROC_POINTS_SQL,
    evaluation.eval_across_parties: evaluation_sql.METRICS_ACROSS_PARTIES_SQL,
    modelling.lr_train_job: modelling_sql.LOGISTIC_WEIGHTS_SQL,
    modelling.linreg_train: modelling_sql.LINEAR_WEIGHTS_SQL,
    modelling.lr_train_l1: modelling_sql.L1_WEIGHTS_SQL,
    modelling.lr_predict_job: modelling_sql.LOGISTIC_PREDICTIONS_SQL,
    modelling.lr_sigmoid_variants: modelling_sql.SIGMOID_VARIANTS_SQL,
    modelling.lr_model_roundtrip: modelling_sql.LOADED_WEIGHT_MODELS_SQL,
    modelling.gbt_predict_job: modelling_sql.TREE_PREDICTIONS_SQL,
    modelling.gbt_model_roundtrip: modelling_sql.LOADED_TREE_NODES_SQL,
    modelling.regression_predict: modelling_sql.PREDICTED_SPEND_SQL,
    workflows.workflow_end_to_end: workflows_sql.MODELLING_SUMMARY_SQL,
    workflows.workflow_apply_saved_fit: workflows_sql.PREPARED_TEST_ROWS_SQL,
    workflows.workflow_prepare_features: workflows_sql.PREPARED_FEATURES_SQL,
    workflows.workflow_regression: workflows_sql.REGRESSION_SUMMARY_SQL,
    workflows.workflow_lr_test_data: workflows_sql.LAST_QUARTER_PREDICTIONS_SQL,
    workflows.workflow_compare_models: workflows_sql.MODEL_COMPARISON_SQL,
    workflows.workflow_intersection_profile: workflows_sql.POPULATION_PROFILES_SQL,
    monitoring.status_delivery_gaps: monitoring_sql.SINGLE_CHANNEL_EVENTS_SQL,
    monitoring.status_lost_stages: monitoring_sql.MISSING_STAGES_SQL,
    monitoring.retry_failures: monitoring_sql.RETRIES_AND_FAILURES_SQL,
    monitoring.job_status_reconcile: monitoring_sql.STATUS_MISMATCHES_SQL,
    monitoring.phase_breakdown: monitoring_sql.PHASE_DURATIONS_SQL,
    monitoring.job_request_audit: monitoring_sql.REQUEST_VERDICTS_SQL,
    monitoring.psi_request_audit: monitoring_sql.INTERSECTION_REQUEST_VERDICTS_SQL,
    monitoring.chain_metrics: monitoring_sql.CHAIN_SUMMARY_SQL,
    monitoring.chain_size_distribution: monitoring_sql.CHAIN_SIZES_SQL,
    monitoring.chain_failure_reasons: monitoring_sql.FAILURE_REASONS_SQL,
    monitoring.chain_validate: monitoring_sql.CHAIN_VERDICTS_SQL,
    monitoring.chain_dependencies: monitoring_sql.DEPENDENCY_STATES_SQL,
    monitoring.chain_task_levels: monitoring_sql.TASK_LEVELS_SQL,
    monitoring.chain_blocked_tasks: monitoring_sql.PENDING_READINESS_SQL,
    streams.status_parse_stream: streams_sql.PARSED_MESSAGES_SQL,
    streams.status_dedupe_stream: streams_sql.DISTINCT_EVENTS_SQL,
    streams.status_latest_stream: streams_sql.LATEST_STATUS_SQL,
    streams.status_log_stream: streams_sql.STATUS_LOG_SQL,
    streams.listener_metrics_stream: streams_sql.HOURLY_DELIVERY_SQL,
    streams.execution_overdue_stream: streams_sql.OVERDUE_EXECUTIONS_SQL,
    streams.status_listener_job: streams_sql.UPDATED_JOBS_SQL,
    streams.chain_listener_job: streams_sql.CHAIN_PROGRESS_SQL,
    streams.psi_stream: streams_sql.STREAMED_MATCHES_SQL,
    streams.lr_predict_stream: streams_sql.STREAMED_PREDICTIONS_SQL,
}


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, str(tables)), QUERIES_AND_SQL[query], tables)


@pytest.mark.parametrize("change", ["amount * 1.00001", "nullif(amount, 19.9)"])
def test_comparison_detects_small_differences(spark, tables, change):
    modified_sql = f"select * replace ({change} as amount) from ({preparation_sql.CONSTANT_FILLED_SQL})"
    with pytest.raises(AssertionError):
        assert_matches_sql(
            preparation.fillna_constant(spark, str(tables)), modified_sql, tables
        )
