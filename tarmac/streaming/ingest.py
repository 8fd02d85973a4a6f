"""Checkpointed ingest of the topic into stores.

Each job reads the topic as a stream, decodes message bodies row by row (no
state, no shuffle) and appends to its own sink under its own checkpoint. A
job processes what is available when it starts and then stops; run again
with the same checkpoint it takes only messages that arrived since the last
committed batch, so nothing is lost or stored twice across restarts.
A first run takes a whole topic; ``max_files_per_trigger`` cuts that into
micro-batches of bounded size.
Messages the producer redelivered at new offsets are new messages and are
stored again (at-least-once delivery upstream).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.features import delay_features
from tarmac.functions.messages import decode_messages
from tarmac.operators.feed import (
    POSITION,
    decode_analysis_fields,
    decode_stream_fields,
    latest_snapshot,
    merge_snapshots,
)
from tarmac.schema import ANALYSIS_FIELDS
from tarmac.sources.store import Store, VersionedTable, append_stream, run_to_end
from tarmac.sources.topic import Topic, read_stream


def ingest_stream_fields(
    spark: SparkSession, topic: Topic, store: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append one record of the six stream fields per message to ``store``."""
    records = decode_stream_fields(read_stream(spark, topic, max_files_per_trigger))
    run_to_end(append_stream(records, store, checkpoint))


def ingest_analysis_fields(
    spark: SparkSession, topic: Topic, store: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append position, the ten analysis fields and a corrupt flag per message."""
    rows = decode_analysis_fields(read_stream(spark, topic, max_files_per_trigger))
    run_to_end(append_stream(rows, store, checkpoint))


def stream_delay_features(
    spark: SparkSession, topic: Topic, table: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append delay features for every decodable message, keyed by position."""
    decoded = decode_analysis_fields(read_stream(spark, topic, max_files_per_trigger)).filter(~F.col("corrupt"))
    rows = delay_features(decoded, keep=("partition", "offset"))
    run_to_end(append_stream(rows, table, checkpoint))


@dataclass(frozen=True)
class BatchFolders:
    """A table written by ``foreachBatch``, one folder per micro-batch.

    A retried micro-batch overwrites its own folder, so each batch lands
    exactly once even though ``foreachBatch`` is at-least-once.
    """

    root: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root.rstrip('/')}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.root).drop("batch_id")


def stream_with_quarantine(
    spark: SparkSession, topic: Topic, good: BatchFolders, quarantine: BatchFolders, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Route each micro-batch: decodable records to ``good``, bad messages with
    their position, body and reason to ``quarantine``, in the same run.

    The batch is decoded once and persisted for its two writes, with the bodies
    of bad messages only.
    """
    decoded = decode_messages(read_stream(spark, topic, max_files_per_trigger), ANALYSIS_FIELDS, keep=POSITION, with_corrupt=False)

    def route(batch: DataFrame, batch_id: int) -> None:
        body = F.when(F.col("reason").isNotNull(), F.col("_value"))
        batch = batch.withColumn("_value", body).persist()
        try:
            good.write(batch.filter(F.col("reason").isNull()).drop("_value", "reason"), batch_id)
            bad = batch.filter(F.col("reason").isNotNull())
            quarantine.write(bad.select(*POSITION, F.col("_value").alias("value"), "reason"), batch_id)
        finally:
            batch.unpersist()

    query = (
        decoded.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def stream_upsert_latest(
    spark: SparkSession,
    topic: Topic,
    target: VersionedTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep ``target`` holding the latest snapshot per airport and month.

    Each micro-batch is reduced to its own latest row per key, merged with the
    table before it by (timestamp, partition, offset), and written whole as the
    version numbered by the batch id; the table has one row per airport and
    month. A retried batch reads the version before it and rewrites its own, so
    retries are idempotent, and a late message with an older timestamp never
    overwrites a newer row.
    """
    decoded = decode_analysis_fields(read_stream(spark, topic, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_snapshot(batch)
        previous = target.read(batch.sparkSession, batch_id - 1) if batch_id else None
        target.write(incoming if previous is None else merge_snapshots(previous, incoming), batch_id)

    query = (
        decoded.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
