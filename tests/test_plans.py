"""Feature and metric jobs stay in the JVM and read only the columns they use."""

import pytest

from tarmac.plans import jobs

JVM_ONLY = [
    "delay_features",
    "clean_feature_rows",
    "delayed_airport_months",
    "cleaning_counts",
    "hash_train_test_split",
    "split_counts",
    "label_balance",
    "accuracy_by_run",
    "classification_report_by_run",
    "model_scoreboard",
    "prediction_sample",
    "rmse_by_run",
    "latest_feed_snapshot",
    "reconcile_feed_with_stats",
    "redelivered_messages",
    "store_quality_audit",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_or_rdd_nodes(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "ExistingRDD", "MapInPandas"):
        assert node not in plan, node


def test_scores_scan_reads_only_used_columns(spark, data_root):
    plan = _plan(jobs.accuracy_by_run(spark, f"{data_root}/sf0.01"))
    assert "carrier_flight_id" not in plan and "scored_at" not in plan
    assert "PushedFilters: [In(model" in plan


def test_latest_snapshot_has_map_side_partial_aggregate(spark, data_root):
    plan = _plan(jobs.latest_feed_snapshot(spark, f"{data_root}/sf0.01"))
    assert "partial_max" in plan


@pytest.mark.parametrize("name", ["delayed_airport_months", "cleaning_counts", "split_counts"])
def test_feature_jobs_read_only_their_columns(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("airport_name", "time_year", "statistics_of_delays_weather", "statistics_flights_on_time"):
        assert unused not in read_schema, (unused, read_schema)
