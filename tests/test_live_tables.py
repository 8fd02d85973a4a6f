"""Live tables over any split into portions, restarts included, against plain Python."""

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.operators.features import delay_features
from tarmac.operators.feed import decode_analysis_fields
from tarmac.plans import jobs
from tarmac.schema import ANALYSIS_FIELDS
from tarmac.session import shared_dir
from tarmac.sources.store import VersionedTable
from tarmac.sources.tables import read_table
from tarmac.sources.topic import Topic
from tarmac.streaming.live_tables import stream_delay_alerts, stream_feed_health, stream_network_totals
from tests.brute import decode


def in_portions(spark, messages, stream):
    """The table after the newest messages came first, with a restart that finds nothing new."""
    work = f"{shared_dir(spark)}/tests/live-{uuid.uuid4().hex[:8]}"
    topic, target = Topic(path=f"{work}/topic"), VersionedTable(f"{work}/table")
    cut = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    late = F.col("timestamp") < cut
    for portion in (~late, late & (F.col("partition") < 5), late & (F.col("partition") >= 5)):
        messages.filter(portion).coalesce(2).write.mode("append").parquet(topic.path)
        stream(spark, topic, target, f"{work}/checkpoint", 1)
    stream(spark, topic, target, f"{work}/checkpoint", 1)
    return sorted(map(tuple, target.read(spark).collect()))


@pytest.fixture(scope="module")
def messages(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "feed_messages")


def test_feed_health(spark, data_root, messages):
    days = {}
    for row in messages.select("timestamp", "value").collect():
        found = days.setdefault(row["timestamp"].date(), {"messages": 0, "empty": 0, "not_json": 0, "bad_type": 0})
        found["messages"] += 1
        reason = decode(row["value"], ANALYSIS_FIELDS)[1]
        if reason:
            found[reason] += 1
    expected = sorted((day, *n.values(), sum(list(n.values())[1:]) / n["messages"]) for day, n in days.items())
    assert in_portions(spark, messages, stream_feed_health) == expected
    assert sorted(map(tuple, jobs.stream_feed_health(spark, f"{data_root}/odd").collect())) == expected


def test_delay_alerts(spark, data_root, messages):
    rows = delay_features(decode_analysis_fields(messages).filter("not corrupt"), keep=("timestamp", "partition", "offset"))
    months = {}
    for row in rows.collect():
        if row["origin_airport"] is not None and row["time_label"] is not None:
            months.setdefault((row["origin_airport"], row["time_label"]), []).append(row)
    expected = []
    for key, found in months.items():
        found.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        first = next((r for r in found if r["is_delayed"] == 1), None)
        if first:
            place = first["timestamp"], first["partition"], first["offset"], first["avg_delay_per_flight"]
            expected.append((*key, *place, found[-1]["is_delayed"] == 1))
    assert in_portions(spark, messages, stream_delay_alerts) == sorted(expected)
    assert sorted(map(tuple, jobs.stream_delay_alerts(spark, f"{data_root}/odd").collect())) == sorted(expected)
    assert {row[-1] for row in expected} == {True, False}


def test_network_totals(spark, data_root, messages):
    newest, months = {}, {}
    for row in decode_analysis_fields(messages).filter("not corrupt").collect():
        label = re.fullmatch(r"([0-9]{4})(?:/([0-9]{1,2})|-([0-9]{2}))", row["time_label"] or "")
        month = int(label[2] or label[3]) if label else 0
        flights, minutes = row["statistics_flights_total"], row["statistics_minutes_delayed_total"]
        if row["airport_code"] is None or not 1 <= month <= 12 or flights is None or minutes is None:
            continue
        airport = re.sub("[a-z]", lambda letter: letter[0].upper(), row["airport_code"].strip(" "))
        key, place = (airport, f"{label[1]}/{month:02d}"), (row["timestamp"], row["partition"], row["offset"])
        newest[key] = max(newest.get(key, (place, flights, minutes)), (place, flights, minutes))
    for (_, month), (_, flights, minutes) in newest.items():
        months.setdefault(month, []).append((flights, minutes))
    expected = []
    for month, found in sorted(months.items()):
        flights, minutes = sum(f for f, _ in found), sum(m for _, m in found)
        delayed = sum(f > 0 and m / f > 15 for f, m in found)
        expected.append((month, len(found), flights, minutes, minutes / flights if flights > 0 else None, delayed))
    assert in_portions(spark, messages, stream_network_totals) == expected
    assert sorted(map(tuple, jobs.stream_network_totals(spark, f"{data_root}/odd").collect())) == expected


def test_days_are_utc_whatever_the_session(spark, messages):
    zone = spark.conf.get("spark.sql.session.timeZone")
    late = messages.limit(1).withColumn("timestamp", F.timestamp_micros(F.lit(86_400_000_000 * 365 - 1)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert in_portions(spark, late, stream_feed_health)[0][0] == dt.date(1970, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
