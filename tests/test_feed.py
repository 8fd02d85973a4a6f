"""Feed snapshots, upserts, reconciliation and streams against plain Python."""

import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.operators import feed
from tarmac.plans import jobs
from tarmac.schema import ANALYSIS_FIELDS, STREAM_COLUMNS, TOPIC_SCHEMA
from tarmac.session import shared_dir
from tarmac.sources.store import Store, VersionedTable
from tarmac.sources.tables import read_table
from tarmac.sources.topic import Topic, publish
from tarmac.streaming import ingest
from tests.brute import decode


def _fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _latest_by_python(messages):
    best = {}
    for r in messages.select("partition", "offset", "timestamp", "value").collect():
        fields, reason = decode(r["value"], ANALYSIS_FIELDS)
        if reason is not None or fields["airport_code"] is None or fields["time_label"] is None:
            continue
        key = (fields["airport_code"], fields["time_label"])
        rank = (r["timestamp"], r["partition"], r["offset"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, fields)
    return best


@pytest.fixture(scope="module")
def odd_feed(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "feed_messages")


def test_latest_snapshot_matches_python(spark, odd_feed):
    expected = _latest_by_python(odd_feed)
    got = feed.latest_snapshot(feed.decode_analysis_fields(odd_feed)).collect()
    assert len(got) == len(expected)
    for row in got:
        rank, fields = expected[(row["airport_code"], row["time_label"])]
        assert (row["timestamp"], row["partition"], row["offset"]) == rank
        for name, _ in ANALYSIS_FIELDS:
            assert row[name] == fields[name]


def test_stream_upsert_in_portions_equals_batch(spark, odd_feed):
    work = _fresh(spark, "upsert")
    topic = Topic(path=f"{work}/topic")
    target = VersionedTable(f"{work}/latest")
    # deliver newest messages first, so late older snapshots must not win
    cut = odd_feed.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    late = odd_feed.filter(F.col("timestamp") < cut)
    for portion in (odd_feed.filter(F.col("timestamp") >= cut), late.filter(F.col("partition") < 6),
                    late.filter(F.col("partition") >= 6)):
        portion.write.mode("append").parquet(topic.path)
        ingest.stream_upsert_latest(spark, topic, target, f"{work}/checkpoint")
    ingest.stream_upsert_latest(spark, topic, target, f"{work}/checkpoint")  # restart, nothing new
    streamed = target.read(spark)
    assert target.read(spark, 0).count() <= streamed.count()  # every version is a whole table
    batch = feed.latest_snapshot(feed.decode_analysis_fields(odd_feed))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_resume_sequence_never_loses_or_repeats(spark, data_root):
    stats = read_table(spark, f"{data_root}/sf0.01", "airport_monthly_stats").orderBy("airport_code", "time_label")
    first5 = stats.limit(5).select(F.to_json(F.struct("airport_code", "time_label")).alias("value"))
    next3 = stats.offset(5).limit(3).select(F.to_json(F.struct("airport_code", "time_label")).alias("value"))
    work = _fresh(spark, "resume")
    topic, store, ck = Topic(path=f"{work}/topic"), Store(path=f"{work}/store"), f"{work}/checkpoint"

    def drain():
        ingest.ingest_stream_fields(spark, topic, store, ck)
        return spark.read.parquet(store.path).count()

    publish(first5, topic)
    assert drain() == 5
    assert drain() == 5
    publish(next3, topic)
    assert drain() == 8
    publish(first5, topic)
    assert drain() == 13


def test_stream_quarantine_equals_batch(spark, data_root):
    data_dir = f"{data_root}/odd"
    streamed = jobs.stream_quarantine_bad_messages(spark, data_dir)
    batch = feed.bad_messages(read_table(spark, data_dir, "feed_messages"))
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_ingest_store_equals_decoded_feed(spark, data_root):
    data_dir = f"{data_root}/odd"
    stored = jobs.ingest_topic_to_store(spark, data_dir)
    batch = feed.decode_stream_fields(read_table(spark, data_dir, "feed_messages"))
    assert stored.count() == batch.count()
    assert stored.select(*STREAM_COLUMNS).exceptAll(batch).count() == 0


def test_upsert_store_replaces_all_copies(spark, data_root):
    data_dir = f"{data_root}/odd"
    merged = jobs.upsert_store_from_feed(spark, data_dir)
    snapshot = jobs.latest_feed_snapshot(spark, data_dir)
    stored = read_table(spark, data_dir, "stored_records")
    keys = {(r[0], r[1]) for r in snapshot.select("airport_code", "time_label").collect()}
    kept = [r for r in stored.collect() if (r["Airport_Code"], r["Time_Label"]) not in keys]
    counts = {r["source"]: r["count"] for r in merged.groupBy("source").count().collect()}
    assert counts == {"feed": len(keys), "store": len(kept)}


def test_reconcile_matches_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    messages = read_table(spark, data_dir, "feed_messages")
    stats = read_table(spark, data_dir, "airport_monthly_stats").collect()
    latest = _latest_by_python(messages)
    feed_rows = {}
    for r in messages.select("value").collect():
        fields, reason = decode(r["value"], ANALYSIS_FIELDS)
        if reason is None and fields["airport_code"] is not None and fields["time_label"] is not None:
            key = (fields["airport_code"], fields["time_label"])
            feed_rows[key] = feed_rows.get(key, 0) + 1
    pairs, stats_rows = {}, {}
    for s in stats:
        if s["airport_code"] is None or s["time_label"] is None:
            continue
        key = (s["airport_code"], s["time_label"])
        stats_rows[key] = stats_rows.get(key, 0) + 1
        pairs.setdefault(key, set()).add((s["statistics_flights_total"], s["statistics_minutes_delayed_total"]))
    got = {(r[0], r[1]): r for r in jobs.reconcile_feed_with_stats(spark, data_dir).collect()}
    assert set(got) == set(stats_rows) | set(feed_rows)
    for key, row in got.items():
        assert row["stats_rows"] == stats_rows.get(key, 0)
        assert row["feed_rows"] == feed_rows.get(key, 0)
        p = pairs.get(key, set())
        snap = latest.get(key)
        expected = (
            len(p) == 1
            and snap is not None
            and next(iter(p)) == (snap[1]["statistics_flights_total"], snap[1]["statistics_minutes_delayed_total"])
        )
        assert row["matches"] == expected, key


def test_delivery_lag_matches_python(spark, data_root):
    import datetime as dt
    import re

    data_dir = f"{data_root}/odd"
    messages = read_table(spark, data_dir, "feed_messages")
    groups = {}
    for r in messages.select("timestamp", "value").collect():
        fields, reason = decode(r["value"], ANALYSIS_FIELDS)
        if reason is not None or fields["airport_code"] is None or fields["time_label"] is None:
            continue
        groups.setdefault((fields["airport_code"], fields["time_label"]), []).append((r["timestamp"], fields))
    got = {(r["airport_code"], r["time_label"]): r for r in jobs.feed_delivery_lag(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, msgs in groups.items():
        row = got[key]
        m = re.fullmatch(r"(\d{4})[/-](\d{1,2})", key[1])
        assert row["messages"] == len(msgs)
        if not m or not 1 <= int(m.group(2)) <= 12:
            assert row["month_end"] is None
            continue
        y, mo = int(m.group(1)), int(m.group(2))
        end = dt.datetime(y + (mo == 12), mo % 12 + 1, 1)
        assert row["month_end"] == end
        after = [(t, f) for t, f in msgs if t >= end]
        assert row["in_month_messages"] == len(msgs) - len(after)
        assert row["final_at"] == (min(t for t, _ in after) if after else None)
        pairs = {(f["statistics_flights_total"], f["statistics_minutes_delayed_total"]) for _, f in after}
        assert row["revised"] == (len(pairs) > 1)


def test_stream_scores_equal_batch_scores(spark, data_root):
    from tarmac.operators.features import clean_feature_rows, delay_features
    from tarmac.operators.models import probability_of_delay
    from tarmac.plans.analysis import DelayAnalysis
    from tarmac.streaming.scoring import stream_score

    data_dir = f"{data_root}/sf0.01"
    with DelayAnalysis(read_table(spark, data_dir, "airport_monthly_stats")) as a:
        encoders, lr = a.encoders, a.model("logistic_regression")
    work = _fresh(spark, "score")
    table = Store(path=f"{work}/scores")
    stream_score(spark, jobs.feed_topic(spark, data_dir), encoders, lr, table, f"{work}/checkpoint")
    streamed = spark.read.parquet(table.path)
    decoded = feed.decode_analysis_fields(read_table(spark, data_dir, "feed_messages")).filter(~F.col("corrupt"))
    rows = clean_feature_rows(delay_features(decoded, keep=("partition", "offset")))
    batch = lr.transform(encoders.transform(rows)).select(
        "partition", "offset", "origin_airport", "time_label",
        probability_of_delay().alias("probability"), "prediction",
    )
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
    bad = streamed.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count()
    assert bad == 0


def test_store_vs_feed_gaps_matches_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    feed_keys = {tuple(r) for r in jobs.latest_feed_snapshot(spark, data_dir).select("airport_code", "time_label").collect()}
    store_keys = {
        (r["Airport_Code"], r["Time_Label"])
        for r in read_table(spark, data_dir, "stored_records").collect()
        if r["Airport_Code"] is not None and r["Time_Label"] is not None
    }
    expected = {}
    for key in feed_keys | store_keys:
        e = expected.setdefault(key[0], [0, 0, 0])
        e[0 if key not in store_keys else 1 if key not in feed_keys else 2] += 1
    got = {r["airport_code"]: [r["feed_only_months"], r["store_only_months"], r["shared_months"]]
           for r in jobs.store_vs_feed_gaps(spark, data_dir).collect()}
    assert got == expected


def test_a_failing_stream_fails_the_run(spark, data_root):
    from pyspark.errors import StreamingQueryException

    # the MongoDB connector is not installed here, so every batch write fails
    store = Store(uri="mongodb://localhost:27017/airtraffic.flight_history_live")
    work = _fresh(spark, "failing")
    with pytest.raises(StreamingQueryException):
        ingest.ingest_stream_fields(spark, jobs.feed_topic(spark, f"{data_root}/sf0.001"), store, f"{work}/checkpoint")


def _message(offset, code, label, total, when):
    import datetime as dt
    import json

    # made-up statistics for the test
    body = {"airport_code": code, "time_label": label, "statistics_flights_total": total}
    return ("flight_live_data", 0, offset, dt.datetime(2024, 1, when), 0, None, json.dumps(body).encode())


def test_upsert_keeps_rows_with_empty_and_very_long_labels(spark):
    work = _fresh(spark, "labels")
    topic = Topic(path=f"{work}/topic")
    target = VersionedTable(f"{work}/latest")
    long_label = "x" * 3000
    batches = [
        [_message(0, "AAAA", "", 1, 1), _message(1, "AAAA", long_label, 2, 1), _message(2, "AAAA", "2024/01", 3, 2)],
        [_message(3, "BBBB", "", 4, 1), _message(4, "AAAA", "2024/01", 9, 1)],
        [_message(5, "CCCC", long_label, 5, 1), _message(6, "CCCC", "2024-1", 6, 1)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(topic.path)
        ingest.stream_upsert_latest(spark, topic, target, f"{work}/checkpoint")
    got = {(r["airport_code"], r["time_label"]): r["statistics_flights_total"] for r in target.read(spark).collect()}
    assert got == {
        ("AAAA", ""): 1, ("AAAA", long_label): 2, ("AAAA", "2024/01"): 3,
        ("BBBB", ""): 4, ("CCCC", long_label): 5, ("CCCC", "2024-1"): 6,
    }


@pytest.mark.parametrize(
    "job",
    ["ingest_topic_to_store", "ingest_all_analysis_fields", "stream_delay_features", "stream_quarantine_bad_messages",
     "stream_upsert_latest_snapshot", "stream_score_feed"],
)
def test_streams_read_a_feed_stored_as_a_folder(spark, data_root, job):
    single = f"{data_root}/sf0.001"
    folder = _fresh(spark, "folder")
    read_table(spark, single, "feed_messages").repartition(4).write.parquet(f"{folder}/feed_messages.parquet")
    read_table(spark, single, "airport_monthly_stats").coalesce(1).write.parquet(f"{folder}/airport_monthly_stats.parquet")
    one, many = getattr(jobs, job)(spark, single), getattr(jobs, job)(spark, folder)
    assert one.count() == many.count() > 0
    if job != "stream_score_feed":  # models of two runs may differ in the last digits
        assert one.exceptAll(many.select(*one.columns)).isEmpty()


def test_a_topic_drains_in_several_batches_without_loss(spark, data_root):
    messages = read_table(spark, f"{data_root}/odd", "feed_messages")
    work = _fresh(spark, "batches")
    topic, good, bad = Topic(path=f"{work}/topic"), ingest.BatchFolders(f"{work}/good"), ingest.BatchFolders(f"{work}/bad")
    messages.repartition(5).write.parquet(topic.path)
    ingest.stream_with_quarantine(spark, topic, good, bad, f"{work}/checkpoint", max_files_per_trigger=2)
    assert spark.read.parquet(good.root).select("batch_id").distinct().count() == 3
    assert good.read(spark).count() + bad.read(spark).count() == messages.count()


def test_quarantine_holds_no_bodies_of_good_messages(spark):
    held = lambda: sum(rdd.memSize() + rdd.diskSize() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, during = held(), []

    class Watched(ingest.BatchFolders):
        def write(self, df, batch_id):
            super().write(df, batch_id)
            during.append(held() - before)

    work = _fresh(spark, "bodies")
    topic, bad = Topic(path=f"{work}/topic"), ingest.BatchFolders(f"{work}/bad")
    # made-up messages: 200 good ones of 20 KB each and a broken one
    body = F.when(F.col("id") < 200, F.concat(F.lit('{"airport_code": "AAAA", "note": "'), F.repeat(F.sha2(F.col("id").cast("string"), 512), 160), F.lit('"}')))
    publish(spark.range(201).select(F.coalesce(body, F.lit("{broken")).alias("value")), topic)
    ingest.stream_with_quarantine(spark, topic, Watched(f"{work}/good"), bad, f"{work}/checkpoint")
    assert [(bytes(r["value"]), r["reason"]) for r in bad.read(spark).collect()] == [(b"{broken", "not_json")]
    assert 0 < max(during) < 1_000_000


def test_a_key_only_in_the_feed_never_matches(spark):
    feed_only = spark.createDataFrame([_message(0, "AAAA", "2024/01", None, 1)], TOPIC_SCHEMA)
    stats = spark.createDataFrame(
        [], "airport_code string, time_label string, statistics_flights_total long, statistics_minutes_delayed_total long"
    )
    row = feed.reconcile_feed_with_stats(stats, feed.decode_analysis_fields(feed_only)).first()
    assert (row["stats_rows"], row["feed_rows"], row["matches"]) == (0, 1, False)
