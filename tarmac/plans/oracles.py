"""DuckDB statements that state the exact result of jobs, by job name.

Each runs over the Parquet tables registered as views under their table
names. They are kept beside the code of their jobs and collected here.
"""

from tarmac.operators import calendar, causes, encoding, evaluation, features, feed, splitting, thresholds, validation

ORACLES = {
    "accuracy_by_run": evaluation.ACCURACY_BY_RUN_SQL,
    "accuracy_by_month": evaluation.ACCURACY_BY_MONTH_SQL,
    "confusion_matrix_by_run": evaluation.CONFUSION_MATRIX_BY_RUN_SQL,
    "class_metrics_by_run": evaluation.CLASS_METRICS_BY_RUN_SQL,
    "macro_average_by_run": evaluation.MACRO_AVERAGE_BY_RUN_SQL,
    "weighted_average_by_run": evaluation.WEIGHTED_AVERAGE_BY_RUN_SQL,
    "classification_report_by_run": evaluation.CLASSIFICATION_REPORT_BY_RUN_SQL,
    "rmse_by_run": evaluation.RMSE_BY_RUN_SQL,
    "prediction_sample": evaluation.PREDICTION_SAMPLE_SQL,
    "calibration_by_run": evaluation.CALIBRATION_BY_RUN_SQL,
    "model_scoreboard": evaluation.MODEL_SCOREBOARD_SQL,
    "decision_threshold_by_run": thresholds.DECISION_THRESHOLD_BY_RUN_SQL,
    "unusual_delay_months": calendar.UNUSUAL_DELAY_MONTHS_SQL,
    "delay_causes_by_airport_year": causes.DELAY_CAUSES_BY_AIRPORT_YEAR_SQL,
    "carrier_share_by_airport": causes.CARRIER_SHARE_BY_AIRPORT_SQL,
    "validate_statistics_export": validation.VALIDATE_STATISTICS_EXPORT_SQL,
    "delay_features": features.DELAY_FEATURES_SQL,
    "clean_feature_rows": features.CLEAN_FEATURE_ROWS_SQL,
    "delayed_airport_months": features.DELAYED_AIRPORT_MONTHS_SQL,
    "cleaning_counts": features.CLEANING_COUNTS_SQL,
    "hash_train_test_split": splitting.HASH_TRAIN_TEST_SPLIT_SQL,
    "split_counts": splitting.SPLIT_COUNTS_SQL,
    "label_balance": splitting.LABEL_BALANCE_SQL,
    "min_rows_gate": splitting.MIN_ROWS_GATE_SQL,
    "category_index": encoding.CATEGORY_INDEX_SQL,
    "unseen_category_test_rows": encoding.UNSEEN_CATEGORY_TEST_ROWS_SQL,
    "scaler_fit_statistics": encoding.SCALER_FIT_STATISTICS_SQL,
    "compact_document_store": feed.COMPACT_DOCUMENT_STORE_SQL,
    "redelivered_messages": feed.REDELIVERED_MESSAGES_SQL,
    "store_quality_audit": feed.STORE_QUALITY_AUDIT_SQL,
}
