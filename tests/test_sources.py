"""CSV export round trip, location fallback, publishing and canonical names."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.operators.canonical import canonical_stats
from tarmac.plans import flows, jobs
from tarmac.schema import HEADER_OF, STATS_COLUMNS, STATS_SCHEMA, canonical_name, canonical_names
from tarmac.session import shared_dir
from tarmac.sources.csv import (
    NoReadableLocation,
    has_quoted_line_breaks,
    read_stats_csv,
    read_stats_with_fallback,
    write_stats_csv,
)
from tarmac.sources.tables import read_table
from tarmac.sources.topic import Topic


def _fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def odd_stats(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "airport_monthly_stats")


def test_canonical_names():
    assert canonical_name("Statistics.# of Delays.Carrier") == "statistics_of_delays_carrier"
    assert canonical_name("Statistics.Flights.On Time") == "statistics_flights_on_time"
    with pytest.raises(ValueError):
        canonical_names(["Airport.Code", "airport_code"])


def test_canonical_stats_restores_the_table(odd_stats):
    exported = odd_stats.toDF(*[HEADER_OF[c] for c in odd_stats.columns])
    back = canonical_stats(exported)
    assert back.schema == STATS_SCHEMA
    assert back.exceptAll(odd_stats).count() == 0 and odd_stats.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_text_exactly(spark, odd_stats):
    # made-up awkward text for the test: quotes, commas, a line break, spaces, an empty string
    extra = spark.createDataFrame(
        [("X1", ' "quoted", name ', "line\nbreak", "", "  ")],
        "airport_code string, airport_name string, time_label string, statistics_carriers_names string, x string",
    ).drop("x")
    for c in STATS_COLUMNS:
        if c not in extra.columns:
            extra = extra.withColumn(c, F.lit(None).cast(STATS_SCHEMA[c].dataType))
    source = odd_stats.unionByName(extra.select(*STATS_COLUMNS))
    path = _fresh(spark, "csv") + "/stats.csv"
    write_stats_csv(source, path)
    back = read_stats_csv(spark, path)
    assert back.schema == STATS_SCHEMA
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_fallback_reads_first_existing_location(spark, odd_stats):
    work = _fresh(spark, "fallback")
    write_stats_csv(odd_stats, f"{work}/home/s.csv")
    write_stats_csv(odd_stats.limit(3), f"{work}/later/s.csv")
    df = read_stats_with_fallback(spark, [f"{work}/shared/s.csv", f"{work}/home/s.csv", f"{work}/later/s.csv"])
    assert df.count() == odd_stats.count()
    with pytest.raises(NoReadableLocation, match="nowhere1.*nowhere2"):
        read_stats_with_fallback(spark, [f"{work}/nowhere1", f"{work}/nowhere2"])


def test_fallback_surfaces_other_errors(spark, odd_stats):
    work = _fresh(spark, "fallback-error")
    odd_stats.write.parquet(f"{work}/not-csv")
    write_stats_csv(odd_stats, f"{work}/home/s.csv")
    dup = f"{work}/dup.csv"
    spark.createDataFrame([("a", "b")], "`Airport.Code` string, `Airport_Code` string").write.option("header", True).csv(dup)
    with pytest.raises(ValueError):
        read_stats_with_fallback(spark, [dup, f"{work}/home/s.csv"])


def test_published_messages_parse_back_to_the_table(spark, odd_stats):
    topic = Topic(path=_fresh(spark, "topic"))
    n = flows.publish_stats(odd_stats, topic)
    assert n == odd_stats.count()
    values = [json.loads(r["value"]) for r in flows.published_values(spark, topic).collect()]
    canon_of = {h: c for c, h in HEADER_OF.items()}
    rebuilt = sorted(
        (tuple(obj.get(HEADER_OF[c]) for c in STATS_COLUMNS) for obj in values), key=repr
    )
    assert all(set(obj) <= set(canon_of) for obj in values)
    original = sorted((tuple(r) for r in odd_stats.select(*STATS_COLUMNS).collect()), key=repr)
    assert rebuilt == original


def test_round_trip_check_passes(spark, data_root):
    row = jobs.publish_round_trip_check(spark, f"{data_root}/odd").first()
    assert row["published_rows"] == row["ingested_rows"] and row["mismatched_rows"] == 0


def test_canonical_messages_ingest_without_corruption(spark, data_root):
    data_dir = f"{data_root}/odd"
    values = jobs.publish_canonical_messages(spark, data_dir)
    obj = json.loads(values.first()["value"])
    assert all(k == canonical_name(k) for k in obj)


def test_kafka_topic_options():
    topic = Topic(brokers="broker-1:9092", spread_to=64)
    assert topic.is_kafka
    assert topic.kafka_options() == {
        "kafka.bootstrap.servers": "broker-1:9092",
        "subscribe": "flight_live_data",
        "minPartitions": "64",
    }


def test_file_topic_positions_are_unique_and_increase(spark, odd_stats):
    from pyspark.sql import functions as F

    from tarmac.sources.topic import read_batch

    topic = Topic(path=_fresh(spark, "positions"))
    flows.publish_stats(odd_stats, topic)
    first_max = read_batch(spark, topic).agg(F.max("offset")).first()[0]
    flows.publish_stats(odd_stats.repartition(3), topic)
    messages = read_batch(spark, topic)
    n = messages.count()
    assert n == 2 * odd_stats.count()
    assert messages.select("topic", "partition", "offset").distinct().count() == n
    second = messages.filter(F.col("offset") > first_max).count()
    assert second == odd_stats.count()
    assert messages.filter(F.col("key").isNotNull()).count() == 0


def test_a_csv_file_with_another_column_order_fails_the_read(spark):
    import uuid

    from tarmac.session import shared_dir

    folder = f"{shared_dir(spark)}/tests/csv-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("AAAA", "2020/01")], "`Airport.Code` string, `Time.Label` string").write.csv(folder, header=True)
    one_order = read_stats_csv(spark, folder)
    assert one_order.columns == ["airport_code", "time_label"] and one_order.count() == 1
    other = spark.createDataFrame([("2020/01", "BBBB")], "`Time.Label` string, `Airport.Code` string")
    other.write.mode("append").csv(folder, header=True)
    with pytest.raises(Exception, match="header|Header"):
        read_stats_csv(spark, folder).collect()


def test_a_large_csv_file_is_read_in_several_tasks(spark, data_root):
    stats = read_table(spark, f"{data_root}/sf0.001", "airport_monthly_stats")
    path = _fresh(spark, "csv") + "/stats.csv"
    write_stats_csv(stats.coalesce(1), path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        split, whole = read_stats_csv(spark, path), read_stats_csv(spark, path, multi_line=True)
        tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (split, whole)]
        assert tasks[0] > 1 and tasks[1] == 1
        assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
        assert split.count() == stats.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


@pytest.mark.parametrize(
    "text, broken",
    [
        ('a,b\n1,"x ""y"", z"\n', False),
        ('a,b\r\n1,"x"\r\n', False),
        ('a,b\n1,"x\ny"\n', True),
        ('a,b\n1,"x ""\n"" y"\n', True),
        ("a,b\n1,x\ry\n", True),
        ("a,b\n  \n1,x\n", True),
        ("", False),
    ],
)
def test_quoted_line_breaks_are_noticed(spark, tmp_path, text, broken):
    (tmp_path / "made-up.csv").write_bytes(text.encode())
    assert has_quoted_line_breaks(spark, f"{tmp_path}/made-up.csv") is broken
