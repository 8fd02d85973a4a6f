"""Analyses that start from a CSV export or the document store, and their reports."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import feed
from tarmac.plans import flows, jobs
from tarmac.plans.analysis import DelayAnalysis
from tarmac.sources.csv import NoReadableLocation, write_stats_csv
from tarmac.sources.tables import read_table
from tarmac.operators.splitting import TooLittleData


@pytest.fixture(scope="module")
def stats(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "airport_monthly_stats")


def test_export_analysis(spark, stats, tmp_path):
    write_stats_csv(stats, f"{tmp_path}/export.csv")
    rows = flows.analyse_export(spark, [f"{tmp_path}/missing.csv", f"{tmp_path}/export.csv"]).collect()
    got = {(r["model"], r["row_name"]): r for r in rows}
    assert len(rows) == len(got) == 11
    with DelayAnalysis(stats) as analysis:
        test_rows, scored = analysis.test.count(), analysis.encoded_test.groupBy("is_delayed").count().collect()
    scored = {str(r["is_delayed"]): r["count"] for r in scored}
    for (model, name), row in got.items():
        assert row["support"] == scored.get(name, test_rows)
        assert (row["rmse"] is None) == (name != "rmse")
        if name != "rmse":
            assert all(0 <= row[m] <= 1 for m in ("precision", "recall", "f1"))
            assert got[model, "weighted avg"]["recall"] == pytest.approx(got[model, "accuracy"]["f1"])
    with pytest.raises(NoReadableLocation):
        flows.analyse_export(spark, [f"{tmp_path}/missing.csv"])
    write_stats_csv(stats.limit(999), f"{tmp_path}/small.csv")
    with pytest.raises(TooLittleData):
        flows.analyse_export(spark, [f"{tmp_path}/small.csv", f"{tmp_path}/export.csv"])


def test_store_analysis(spark, data_root):
    rows = {r["model"]: r for r in jobs.analyse_document_store(spark, f"{data_root}/sf0.01").collect()}
    stored = feed.compact_store(read_table(spark, f"{data_root}/sf0.01", "stored_records"))
    needed = ["Airport_Code", "Statistics_Carriers_Names", "Statistics_Minutes_Delayed_Total", "Time_Label"]
    clean = stored.dropna(subset=needed).filter(F.coalesce("Statistics_Flights_Total", F.lit(1)) != 0)
    assert len(rows) == 3
    for row in rows.values():
        assert row["clean_rows"] == clean.count()
        assert 0 < row["scored_rows"] <= row["test_rows"] < row["clean_rows"]
    assert rows["logistic_regression"]["accuracy"] > 0.5 and rows["decision_tree_regression"]["rmse"] > 0


def test_compacting_twice_changes_nothing(spark, data_root):
    stored = read_table(spark, f"{data_root}/odd", "stored_records")
    once = feed.compact_store(stored)
    assert feed.compact_store(once).exceptAll(once).isEmpty() and once.exceptAll(feed.compact_store(once)).isEmpty()
    dropped = feed.dropped_documents(stored).first()
    assert dropped["empty"] > 0 < dropped["outdated"]
    assert stored.count() - once.count() == dropped["empty"] + dropped["outdated"]


def test_prediction_samples(spark, data_root, stats):
    rows = [tuple(r) for r in jobs.analysis_prediction_samples(spark, f"{data_root}/sf0.01").collect()]
    shown = {model: [(r[1], *r[4:]) for r in rows if r[0] == model] for model in ("logistic_regression", "random_forest")}
    assert shown["logistic_regression"] == shown["random_forest"] and len(rows) == 20
    with DelayAnalysis(stats) as analysis:
        test = analysis.encoded_test.select("origin_airport", "time_label", "carrier_flight_id", "is_delayed").collect()
    last = lambda r: (r[0], r[1] is None, r[1] or "", r[2], r[3])
    assert [(r[3], *r[:3]) for r in sorted(map(tuple, test), key=last)[:10]] == sorted(shown["random_forest"], key=lambda r: last((*r[1:], r[0])))
    assert all(r[3] == (r[1] == r[2]) for r in rows)
