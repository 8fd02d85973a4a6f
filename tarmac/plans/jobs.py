"""Ready-to-run jobs over a folder of statistics, feed, store and score tables.

Each function takes a session and the folder holding the Parquet tables
(``airport_monthly_stats``, ``feed_messages``, ``stored_records``,
``delay_scores``) and returns the job's result as a DataFrame. Jobs that
write (topics, stores, checkpoints, table versions) do so in a fresh folder
below the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import (
    calendar, causes, consolidation, drift, encoding, evaluation, feed, features, forecast, revisions, splitting, thresholds,
    validation,
)
from tarmac.plans.analysis import DelayAnalysis, analysis_without_leak
from tarmac.plans import flows
from tarmac.session import run_dir
from tarmac.sources.store import Store, VersionedTable
from tarmac.sources.tables import FEED_TABLE, SCORES_TABLE, STATS_TABLE, STORE_TABLE, read_table, table_path
from tarmac.sources.topic import Topic
from tarmac.streaming import ingest, live_tables, scoring


#: Files of a file-backed topic that one micro-batch takes.
TOPIC_FILES = 64

#: Forecasts are made for this month and later ones (January 2020); older outcomes train the model.
FORECAST_SINCE = 2020 * 12


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATS_TABLE)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES_TABLE)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_TABLE)


def feed_topic(spark: SparkSession, data_dir: str, partitions: int | None = None) -> Topic:
    """The feed table as a file-backed topic that streams can subscribe to.

    Streams read folders. A table stored as a folder is one; a table stored as
    a single file is read through the folder it lies in, narrowed to its name.
    ``partitions`` deals every micro-batch out to that many tasks.
    """
    name = f"{FEED_TABLE}.parquet"
    as_file = spark.read.format("binaryFile").option("pathGlobFilter", name).load(data_dir).select("path")
    if as_file.isEmpty():
        return Topic(path=table_path(data_dir, FEED_TABLE), spread_to=partitions)
    return Topic(path=data_dir, file_glob=name, spread_to=partitions)


# ---- logged model scores ------------------------------------------------

def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy_by_run(_scores(spark, data_dir))


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy_by_month(_scores(spark, data_dir))


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(evaluation.run_cells(_scores(spark, data_dir)), evaluation.RUN_KEYS)


def class_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_metrics(evaluation.run_cells(_scores(spark, data_dir)), evaluation.RUN_KEYS)


def macro_average_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.macro_average(evaluation.run_cells(_scores(spark, data_dir)), evaluation.RUN_KEYS)


def weighted_average_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.weighted_average(evaluation.run_cells(_scores(spark, data_dir)), evaluation.RUN_KEYS)


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(evaluation.run_cells(_scores(spark, data_dir)), evaluation.RUN_KEYS)


def rmse_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rmse_by_run(_scores(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_sample(_scores(spark, data_dir))


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_by_run(_scores(spark, data_dir))


def decision_threshold_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.decision_threshold_by_run(_scores(spark, data_dir))


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_scoreboard(_scores(spark, data_dir))


# ---- features, cleaning, splits --------------------------------------------

def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.delay_features(_stats(spark, data_dir)).select(*features.FEATURE_COLUMNS)


def clean_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete feature rows; how many were kept and dropped is written beside them, in ``counts``."""
    counts = features.cleaning_counts(features.delay_features(_stats(spark, data_dir)))
    counts.write.parquet(f"{run_dir(spark, 'clean-rows')}/counts")
    return features.clean_feature_rows(features.delay_features(_stats(spark, data_dir)))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.model_input_drift(features.clean_feature_rows(features.delay_features(_stats(spark, data_dir))))


def delayed_airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = features.clean_feature_rows(features.delay_features(_stats(spark, data_dir)))
    return features.delayed_airport_months(clean)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cleaning_counts(features.delay_features(_stats(spark, data_dir)))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = features.clean_feature_rows(features.delay_features(_stats(spark, data_dir)))
    return splitting.hash_split(clean)


def min_rows_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.min_rows_gate(features.delay_features(_stats(spark, data_dir)))


def hash_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select(
        "origin_airport", "time_label", "carrier_flight_id", "is_delayed", "split"
    )


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = features.clean_feature_rows(features.delay_features(_stats(spark, data_dir)))
    return splitting.random_split(clean).select("origin_airport", "time_label", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.split_counts(_split(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.label_balance(_split(spark, data_dir))


# ---- the export along calendar, causes and rules ---------------------------------

def unusual_delay_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.unusual_delay_months(_stats(spark, data_dir))


def missing_airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.missing_airport_months(_stats(spark, data_dir), _decoded_feed(spark, data_dir))


def delay_causes_by_airport_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.delay_causes_by_airport_year(_stats(spark, data_dir))


def carrier_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.carrier_share_by_airport(_stats(spark, data_dir))


def validate_statistics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sound rows to ``clean``, bad ones with all their columns to ``quarantine`` and their
    number per rule to ``counts``, in one folder; returns the bad rows' keys and broken rules."""
    work = run_dir(spark, "validation")
    checked = validation.with_broken_rules(_stats(spark, data_dir)).persist()  # written twice, checked once
    try:
        checked.filter(F.size("broken_rules") == 0).drop("broken_rules").write.parquet(f"{work}/clean")
        checked.filter(F.size("broken_rules") > 0).write.parquet(f"{work}/quarantine")
    finally:
        checked.unpersist()
    bad = spark.read.parquet(f"{work}/quarantine")
    validation.rows_per_rule(bad).write.parquet(f"{work}/counts")
    return bad.select("airport_code", "time_label", "broken_rules")


def forecast_next_month_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from the saved model; its accuracy on known outcomes is written beside it, in ``skill``."""
    work = run_dir(spark, "forecast")
    rows = forecast.forecast_rows(_stats(spark, data_dir))
    model = forecast.train(rows, FORECAST_SINCE, f"{work}/model")
    found = forecast.forecasts(rows, model, FORECAST_SINCE)
    forecast.skill(found).write.parquet(f"{work}/skill")
    return found.drop("was_delayed")


# ---- encoders and models -------------------------------------------------------

def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _split(spark, data_dir).filter(F.col("split") == splitting.TRAIN)
    return encoding.category_index(train)


def unseen_category_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.unseen_category_rows(_split(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = features.clean_feature_rows(features.delay_features(_stats(spark, data_dir)))
    return encoding.approx_category_cardinality(clean)


def _analysis(spark: SparkSession, data_dir: str, **kwargs) -> DelayAnalysis:
    """Models on the exported statistics; only the delay analysis itself asks for a minimum of rows."""
    return DelayAnalysis(_stats(spark, data_dir), **{"check_gate": False} | kwargs)


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir).scaled_vectors()


def scaler_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir).scaler_statistics()


# Results below are built while the analysis is open: the models they need
# are fitted then, and the cached training rows are released on exit. Reports on
# the test rows are written beside the models, in ``<model_dir>/reports``.

def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir) as a:
        a.write_reports(["logistic_regression"])
        return a.scored_test("logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir) as a:
        a.write_reports(["random_forest"])
        return a.scored_test("random_forest")


def train_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir) as a:
        a.write_reports(["decision_tree_regression"])
        return a.scored_test("decision_tree_regression")


def score_all_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir) as a:
        return a.scored_all()


def train_without_leaking_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_without_leak(_stats(spark, data_dir), check_gate=False)


def delay_model_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir, check_gate=True) as a:
        a.write_reports()
        return a.summary()


def analysis_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir, check_gate=True) as a:
        return a.confusion_matrices()


def analysis_classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir, check_gate=True) as a:
        return a.classification_reports()


def analysis_prediction_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir, check_gate=True) as a:
        return a.prediction_samples()


def analyse_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.analyse_store(read_table(spark, data_dir, STORE_TABLE))


# ---- feed and store -----------------------------------------------------------

def _decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.decode_analysis_fields(_feed(spark, data_dir))


def latest_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_snapshot(_decoded_feed(spark, data_dir))


def features_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.features_from_snapshot(latest_feed_snapshot(spark, data_dir))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_delivery_lag(_decoded_feed(spark, data_dir))


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_history(_decoded_feed(spark, data_dir))


def consolidate_airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated records as a table of their own and read it back."""
    table = f"{run_dir(spark, 'consolidated')}/airport_months"
    stored = read_table(spark, data_dir, STORE_TABLE)
    consolidation.consolidated_months(_stats(spark, data_dir), _decoded_feed(spark, data_dir), stored).write.parquet(table)
    return spark.read.parquet(table)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.redelivered_messages(_feed(spark, data_dir))


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.store_quality_audit(read_table(spark, data_dir, STORE_TABLE))


def compact_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted store as a new version, and beside it how many documents were dropped and why."""
    work, stored = run_dir(spark, "compact-store"), read_table(spark, data_dir, STORE_TABLE)
    table = VersionedTable(f"{work}/store")
    version = table.write(feed.compact_store(stored))
    feed.dropped_documents(stored).write.parquet(f"{work}/dropped")
    return table.read(spark, version)


def store_vs_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.store_vs_feed_gaps(read_table(spark, data_dir, STORE_TABLE), latest_feed_snapshot(spark, data_dir))


def reconcile_feed_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.reconcile_feed_with_stats(_stats(spark, data_dir), _decoded_feed(spark, data_dir))


def upsert_store_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = latest_feed_snapshot(spark, data_dir).persist()  # used twice, decoded once
    try:
        table = VersionedTable(run_dir(spark, "document-store"))
        version = table.write(feed.upsert_store(read_table(spark, data_dir, STORE_TABLE), snapshot))
    finally:
        snapshot.unpersist()
    return table.read(spark, version)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad messages to a quarantine table and their counts per reason
    beside it (``<table>_counts``); returns the quarantine table."""
    path = run_dir(spark, "quarantine")
    feed.bad_messages(_feed(spark, data_dir)).write.parquet(path)
    quarantined = spark.read.parquet(path)
    feed.bad_message_counts(quarantined).write.parquet(f"{path}_counts")
    return quarantined


# ---- streaming -----------------------------------------------------------------

def ingest_topic_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "ingest")
    store = Store(path=f"{work}/store")
    ingest.ingest_stream_fields(spark, feed_topic(spark, data_dir), store, f"{work}/checkpoint", TOPIC_FILES)
    return spark.read.parquet(store.path)


def ingest_all_analysis_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "ingest-analysis")
    store = Store(path=f"{work}/store")
    ingest.ingest_analysis_fields(spark, feed_topic(spark, data_dir), store, f"{work}/checkpoint", TOPIC_FILES)
    return spark.read.parquet(store.path)


def stream_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "stream-features")
    table = Store(path=f"{work}/features")
    ingest.stream_delay_features(spark, feed_topic(spark, data_dir), table, f"{work}/checkpoint", TOPIC_FILES)
    return spark.read.parquet(table.path)


def stream_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "stream-quarantine")
    good = ingest.BatchFolders(f"{work}/store")
    bad = ingest.BatchFolders(f"{work}/quarantine")
    ingest.stream_with_quarantine(spark, feed_topic(spark, data_dir), good, bad, f"{work}/checkpoint", TOPIC_FILES)
    return bad.read(spark)


def stream_upsert_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "stream-upsert")
    target = VersionedTable(f"{work}/latest")
    ingest.stream_upsert_latest(spark, feed_topic(spark, data_dir), target, f"{work}/checkpoint", TOPIC_FILES)
    return target.read(spark)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "stream-health")
    target = VersionedTable(f"{work}/days")
    live_tables.stream_feed_health(spark, feed_topic(spark, data_dir), target, f"{work}/checkpoint", TOPIC_FILES)
    return target.read(spark)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "stream-alerts")
    target = VersionedTable(f"{work}/alerts")
    live_tables.stream_delay_alerts(spark, feed_topic(spark, data_dir), target, f"{work}/checkpoint", TOPIC_FILES)
    return target.read(spark)


def stream_network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "stream-network")
    target = VersionedTable(f"{work}/months")
    live_tables.stream_network_totals(spark, feed_topic(spark, data_dir), target, f"{work}/checkpoint", TOPIC_FILES)
    return target.read(spark)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    with _analysis(spark, data_dir) as analysis:
        encoders, classifier = analysis.encoders, analysis.model("logistic_regression")
    work = run_dir(spark, "stream-score")
    table = Store(path=f"{work}/scores")
    scoring.stream_score(spark, feed_topic(spark, data_dir), encoders, classifier, table, f"{work}/checkpoint")
    return spark.read.parquet(table.path)


# ---- publishing and whole flows -------------------------------------------------

def publish_stats_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = Topic(path=f"{run_dir(spark, 'topic')}/flight_live_data")
    flows.publish_stats(_stats(spark, data_dir), topic, headers="export")
    return flows.published_values(spark, topic)


def publish_canonical_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = Topic(path=f"{run_dir(spark, 'topic')}/flight_live_data")
    flows.publish_stats(_stats(spark, data_dir), topic, headers="canonical")
    return flows.published_values(spark, topic)


def publish_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.publish_round_trip_check(spark, _stats(spark, data_dir), run_dir(spark, "round-trip"))


def end_to_end_delay_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_dir(spark, "end-to-end")
    topic, store = Topic(path=f"{work}/topic"), Store(path=f"{work}/store")
    return flows.end_to_end(spark, _stats(spark, data_dir), topic, store, f"{work}/checkpoint")
