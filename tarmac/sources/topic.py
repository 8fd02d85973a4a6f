"""Message topics: Kafka, or a folder of Parquet files shaped like Kafka records.

A :class:`Topic` names either Kafka brokers or a file-backed topic. The file
form holds the columns a Kafka source delivers (``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``, ``key``, ``value``), so every
job reads both forms the same way. Reading is Structured Streaming from the
earliest retained message when no checkpoint exists; a checkpoint restarts
after the last committed batch.

Kafka needs the ``spark-sql-kafka`` package on the classpath; the options
below follow its documented names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import DEFAULT_TOPIC, TOPIC_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where messages are published and read.

    ``brokers`` selects Kafka; otherwise ``path`` is a folder of Parquet
    message files, optionally narrowed to the files matching ``file_glob``.
    ``spread_to`` asks for at least that many reading tasks: a Kafka source
    splits its topic partitions (``minPartitions``); a file-backed topic
    redistributes each micro-batch, which is worth it only for topics stored
    as a few large files whose row groups would otherwise be decoded by one
    task each.
    """

    name: str = DEFAULT_TOPIC
    path: str | None = None
    brokers: str | None = None
    file_glob: str | None = None
    spread_to: int | None = None
    max_messages: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.brokers is not None

    def kafka_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.brokers or "", "subscribe": self.name}
        if self.spread_to:
            options["minPartitions"] = str(self.spread_to)
        if self.max_messages:
            options["maxOffsetsPerTrigger"] = str(self.max_messages)
        return options


def _file_reader(reader, topic: Topic):
    reader = reader.schema(TOPIC_SCHEMA)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader


def read_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream of messages, earliest first.

    ``max_files_per_trigger`` bounds a micro-batch of a file-backed topic, and
    ``Topic.max_messages`` one of a Kafka topic; all messages are still read.
    """
    if topic.is_kafka:
        return (
            spark.readStream.format("kafka")
            .options(**topic.kafka_options())
            .option("startingOffsets", "earliest")
            .load()
        )
    reader = _file_reader(spark.readStream, topic)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(topic.path)
    return stream.repartition(topic.spread_to) if topic.spread_to else stream


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message currently in the topic, as a bounded table."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**topic.kafka_options())
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return _file_reader(spark.read, topic).parquet(topic.path)


def _next_offset(spark: SparkSession, topic: Topic) -> int:
    try:
        top = read_batch(spark, topic).agg(F.max("offset")).first()[0]
    except Exception as exc:  # an empty or missing folder holds no offsets yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    return 0 if top is None else int(top) + 1


def publish(values: DataFrame, topic: Topic, key: str | None = None) -> None:
    """Append one message per row of ``values`` (a ``value`` column) to ``topic``.

    Messages are unkeyed unless ``key`` names a column. A failed write raises,
    so later stages of a flow do not start. Kafka assigns positions itself;
    a file-backed topic uses the writing task as partition and numbers each
    partition's messages after the highest offset already in the topic.
    """
    body = F.col("value").cast("string")
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    if topic.is_kafka:
        (
            values.select(key_col.alias("key"), body.alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.brokers)
            .option("topic", topic.name)
            .save()
        )
        return
    base = _next_offset(spark=values.sparkSession, topic=topic)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    messages = values.withColumn("_id", F.monotonically_increasing_id()).select(
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(base) + local).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        key_col.cast("binary").alias("key"),
        body.cast("binary").alias("value"),
    )
    messages.write.mode("append").parquet(topic.path)
