"""Encoders, scaler, models and report arithmetic."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tarmac.operators import encoding, evaluation, models
from tarmac.plans import jobs
from tarmac.plans.analysis import DelayAnalysis
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def analysis(spark, data_root):
    a = DelayAnalysis(read_table(spark, f"{data_root}/sf0.01", "airport_monthly_stats"))
    yield a
    a.close()


def test_string_index_order_and_unseen_rows_are_dropped(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "origin_airport string").withColumn(
        "carrier_flight_id", F.lit("x")
    )
    index = encoding.category_index(train).filter(F.col("column_name") == "origin_airport")
    assert {r["value"]: r["category_index"] for r in index.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}
    indexer = models.feature_pipeline().getStages()[0].fit(train)
    rows = spark.createDataFrame([("a", "x"), ("z", "x"), (None, "x")], "origin_airport string, carrier_flight_id string")
    assert [r["origin_airport"] for r in indexer.transform(rows).collect()] == ["a"]


def test_category_index_agrees_with_fitted_indexer(analysis):
    labels = analysis.encoders.stages[0].labelsArray
    table = encoding.category_index(analysis.train).collect()
    for column, values in zip(["origin_airport", "carrier_flight_id"], labels):
        got = sorted(((r["category_index"], r["value"]) for r in table if r["column_name"] == column))
        assert [v for _, v in got] == list(values)


def test_scaler_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(float(x), 5.0) for x in (1, 2, 3, 6)], "a double, b double")
    stats = encoding.scaler_statistics(df, ["a", "b"]).orderBy("slot").collect()
    assert math.isclose(stats[0]["std_dev"], 2.160247, rel_tol=1e-6)
    assert stats[1]["std_dev"] == 0.0
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    v = VectorAssembler(inputCols=["a", "b"], outputCol="raw_features").transform(df)
    scaled = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False).fit(v).transform(v)
    got = [r["f"] for r in scaled.select(models.as_arrays("features")[0].alias("f")).collect()]
    assert [round(x[0], 6) for x in got] == [0.46291, 0.92582, 1.38873, 2.77746]
    assert all(x[1] == 0.0 for x in got)


def test_unseen_rows_are_exactly_the_dropped_test_rows(analysis):
    unseen = encoding.unseen_category_rows(analysis.split).count()
    assert analysis.test.count() - analysis.encoded_test.count() == unseen


def test_scaled_vectors_divide_raw_by_training_deviation(analysis):
    sd = [r["std_dev"] for r in analysis.scaler_statistics().orderBy("slot").collect()]
    for r in analysis.scaled_vectors().limit(50).collect():
        for raw, scaled, s in zip(r["raw_features"], r["features"], sd):
            assert math.isclose(scaled, raw / s if s else 0.0, rel_tol=1e-9, abs_tol=1e-12)


def test_classifiers_beat_the_majority_class(analysis):
    for name in ("logistic_regression", "random_forest"):
        scored = analysis.scored(name)
        n = scored.count()
        pos = scored.filter(F.col("is_delayed") == 1).count()
        acc = MulticlassClassificationEvaluator(labelCol="is_delayed", metricName="accuracy").evaluate(scored)
        assert acc >= max(pos, n - pos) / n
        cells = evaluation.confusion_cells(scored, [])
        ours = cells.select(evaluation.accuracy_column()).first()[0]
        assert math.isclose(ours, acc, rel_tol=1e-12)


def test_tree_predictions_are_bounded_and_repeatable(analysis):
    scored = analysis.scored_test("decision_tree_regression")
    preds = {r[0] for r in scored.select("prediction").distinct().collect()}
    lo, hi = analysis.train.agg(F.min("delay_minutes_target"), F.max("delay_minutes_target")).first()
    assert len(preds) <= 256 and all(lo <= p <= hi for p in preds)
    rmse_ml = RegressionEvaluator(labelCol="delay_minutes_target", metricName="rmse").evaluate(scored)
    ours = evaluation.rmse(scored.withColumn("g", F.lit(1)), ["g"], "delay_minutes_target").first()["rmse"]
    assert math.isclose(rmse_ml, ours, rel_tol=1e-9)


def test_forest_is_repeatable(spark, data_root, analysis):
    again = DelayAnalysis(read_table(spark, f"{data_root}/sf0.01", "airport_monthly_stats"))
    a = analysis.scored_test("random_forest").select("probability").collect()
    b = again.scored_test("random_forest").select("probability").collect()
    again.close()
    assert a == b


def test_report_values(spark):
    cells = spark.createDataFrame([(100, 85, 65, 10, 5, 20)], "scored_rows long, correct_rows long, tn long, fp long, fn long, tp long")
    rows = {r["row_name"]: r for r in evaluation.classification_report(cells, []).collect()}
    expect = {
        "0": (0.928571, 0.866667, 0.896552, 75),
        "1": (0.666667, 0.8, 0.727273, 25),
        "accuracy": (0.0, 0.0, 0.85, 100),
        "macro avg": (0.797619, 0.833333, 0.811912, 100),
        "weighted avg": (0.863095, 0.85, 0.854232, 100),
    }
    for name, (p, r, f, s) in expect.items():
        row = rows[name]
        assert (round(row["precision"], 6), round(row["recall"], 6), round(row["f1"], 6), row["support"]) == (p, r, f, s)
    only_tn = spark.createDataFrame([(10, 10, 10, 0, 0, 0)], cells.schema)
    rows = {r["row_name"]: r for r in evaluation.classification_report(only_tn, []).collect()}
    assert (rows["1"]["precision"], rows["1"]["recall"], rows["1"]["f1"]) == (0.0, 0.0, 0.0)
    assert rows["macro avg"]["f1"] == 0.5 and rows["weighted avg"]["f1"] == 1.0


def test_rmse_value(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)], "y double, prediction double")
    assert round(evaluation.rmse(df, [], "y").first()["rmse"], 6) == 1.732051


def test_gate_counts_raw_rows(spark, data_root):
    from tarmac.operators.features import delay_features
    from tarmac.operators.splitting import TooLittleData, enforce_gate, min_rows_gate

    stats = read_table(spark, f"{data_root}/sf0.01", "airport_monthly_stats")
    for n, ok in ((999, False), (1000, True)):
        gate = min_rows_gate(delay_features(stats.limit(n)))
        assert gate.first()["passed"] is ok
    with pytest.raises(TooLittleData):
        enforce_gate(min_rows_gate(delay_features(stats.limit(999))))


def test_analysis_reports_follow_their_laws(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    matrices = jobs.analysis_confusion_matrices(spark, data_dir).collect()
    for m in ("logistic_regression", "random_forest"):
        rows = {r["actual"]: r for r in matrices if r["model"] == m}
        assert set(rows) == {0, 1}
        for r in rows.values():
            assert r["predicted_0"] + r["predicted_1"] == r["actual_rows"]
        assert rows[0]["predicted_0"] + rows[1]["predicted_1"] >= max(r["actual_rows"] for r in rows.values())
    summary = {r["model"]: r for r in jobs.delay_model_analysis(spark, data_dir).collect()}
    assert set(summary) == {"logistic_regression", "random_forest", "decision_tree_regression"}
    for r in summary.values():
        assert r["scored_rows"] <= r["test_rows"]


def test_analysis_refuses_the_smallest_tables(spark, data_root):
    from tarmac.operators.splitting import TooLittleData

    data_dir = f"{data_root}/sf0.001"
    gate = jobs.min_rows_gate(spark, data_dir).first()
    assert gate["raw_rows"] < 1000 and gate["passed"] is False
    with pytest.raises(TooLittleData):
        jobs.delay_model_analysis(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    ["train_logistic_regression", "train_random_forest", "train_regression_tree", "score_all_clean_rows",
     "train_without_leaking_feature"],
)
def test_single_models_run_on_small_tables(spark, data_root, job):
    from tarmac.plans import jobs

    assert not getattr(jobs, job)(spark, f"{data_root}/sf0.001").isEmpty()


def test_every_model_has_its_rows_without_any_scored_row(spark, data_root):
    from tarmac.plans.analysis import DelayAnalysis
    from tarmac.sources.tables import read_table

    with DelayAnalysis(read_table(spark, f"{data_root}/sf0.01", "airport_monthly_stats")) as a:
        a.encoded_test = a.encoded_test.filter("false")
        assert a.confusion_matrices().count() == 4
        assert a.classification_reports().count() == 10
        assert {r["model"]: r["scored_rows"] for r in a.summary().collect()} == {
            "logistic_regression": 0, "random_forest": 0, "decision_tree_regression": 0,
        }
        reports = a.write_reports()
    assert spark.read.parquet(f"{reports}/confusion_matrices").count() == 4
    assert spark.read.parquet(f"{reports}/rmse").count() == 1


def test_end_to_end_flow_equals_the_direct_analysis(spark, data_root):
    from tarmac.plans import jobs

    data_dir = f"{data_root}/sf0.01"
    flow = {r["model"]: r for r in jobs.end_to_end_delay_flow(spark, data_dir).collect()}
    direct = {r["model"]: r for r in jobs.delay_model_analysis(spark, data_dir).collect()}
    assert set(flow) == set(direct)
    for name, row in flow.items():
        assert (row["test_rows"], row["scored_rows"]) == (direct[name]["test_rows"], direct[name]["scored_rows"])
