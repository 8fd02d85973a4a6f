"""Small tables kept up to date from the live topic.

Each job is a streaming aggregate whose state lives in its checkpoint. Counts
and alerts therefore go on after a restart, and however the messages were cut
into portions, the table ends up the same. There is no watermark: a message
takes its place by its timestamp, however late it arrives. Every micro-batch
writes the whole table as the version numbered by its id, so a retried batch
replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import DELAY_THRESHOLD_MINUTES
from tarmac.functions.messages import REASON_BAD_TYPE, REASON_EMPTY, REASON_NOT_JSON, decode_messages
from tarmac.functions.months import month_label, month_number
from tarmac.operators.consolidation import airport_key
from tarmac.operators.feed import decode_analysis_fields
from tarmac.operators.features import delay_features
from tarmac.schema import ANALYSIS_FIELDS
from tarmac.sources.store import VersionedTable, run_to_end
from tarmac.sources.topic import Topic, read_stream

MICROS_PER_DAY = 86_400_000_000


def _keep(table: DataFrame, finish: Callable[[DataFrame], DataFrame], target: VersionedTable, checkpoint: str) -> None:
    """Writes the streaming aggregate ``table``, finished per micro-batch, to ``target`` until the topic is drained."""
    query = (
        table.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: target.write(finish(batch), batch_id) and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def stream_feed_health(
    spark: SparkSession, topic: Topic, target: VersionedTable, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Messages per UTC day of their timestamp, and how many cannot be decoded, by reason."""
    decoded = decode_messages(
        read_stream(spark, topic, max_files_per_trigger), ANALYSIS_FIELDS, keep=["timestamp"], with_corrupt=False
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / MICROS_PER_DAY).cast("int"))
    reasons = [REASON_EMPTY, REASON_NOT_JSON, REASON_BAD_TYPE]
    counts = decoded.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("reason") == reason).alias(reason) for reason in reasons]
    )
    share = (F.col(reasons[0]) + F.col(reasons[1]) + F.col(reasons[2])) / F.col("messages")
    _keep(counts, lambda days: days.withColumn("bad_share", share), target, checkpoint)


def stream_delay_alerts(
    spark: SparkSession, topic: Topic, target: VersionedTable, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """One alert per airport and month that ever showed over 15 minutes of delay per flight.

    The state holds, per airport and month, the first delayed and the last message by
    timestamp, partition and offset. A late message can move an alert to an earlier time,
    but never overrides newer figures.
    """
    decoded = decode_analysis_fields(read_stream(spark, topic, max_files_per_trigger)).filter(~F.col("corrupt"))
    rows = delay_features(decoded, keep=("timestamp", "partition", "offset"))
    rows = rows.filter(F.col("origin_airport").isNotNull() & F.col("time_label").isNotNull())
    place, delayed = ["timestamp", "partition", "offset"], F.coalesce(F.col("is_delayed") == 1, F.lit(False))
    found = rows.groupBy("origin_airport", "time_label").agg(
        F.min(F.when(delayed, F.struct(*place, "avg_delay_per_flight"))).alias("first"),
        F.max(F.struct(*place, delayed.alias("delayed"))).alias("last"),
    )

    def alerts(state: DataFrame) -> DataFrame:
        return state.filter(F.col("first").isNotNull()).select(
            "origin_airport", "time_label", F.col("first.timestamp").alias("alerted_at"), "first.partition", "first.offset",
            "first.avg_delay_per_flight", F.col("last.delayed").alias("still_delayed"),
        )

    _keep(found, alerts, target, checkpoint)


def stream_network_totals(
    spark: SparkSession, topic: Topic, target: VersionedTable, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Airports, flights, delay minutes and delayed airports of the whole network per month.

    The state holds the newest figures of each airport and month, so newer ones replace
    older ones instead of adding to them. Messages without a code, a readable month or
    one of the totals are left out.
    """
    decoded = decode_analysis_fields(read_stream(spark, topic, max_files_per_trigger)).filter(~F.col("corrupt"))
    rows = decoded.select(
        airport_key(F.col("airport_code")).alias("airport"), month_number(F.col("time_label")).alias("month"),
        F.col("statistics_flights_total").alias("flights"), F.col("statistics_minutes_delayed_total").alias("minutes"),
        "timestamp", "partition", "offset",
    ).dropna(subset=["airport", "month", "flights", "minutes"])
    newest = rows.groupBy("airport", "month").agg(
        F.max(F.struct("timestamp", "partition", "offset", "flights", "minutes")).alias("newest")
    )

    def totals(state: DataFrame) -> DataFrame:
        delayed = (F.col("flights") > 0) & (F.try_divide("minutes", "flights") > DELAY_THRESHOLD_MINUTES)
        months = state.select("month", "newest.*").groupBy("month").agg(
            F.count(F.lit(1)).alias("airports"), F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"),
            F.count_if(delayed).alias("delayed_airports"),
        )
        average = F.when(F.col("flights") > 0, F.col("minutes") / F.col("flights")).alias("avg_delay_per_flight")
        return months.select(
            month_label(F.col("month")).alias("month"), "airports", "flights", "minutes", average, "delayed_airports"
        )

    _keep(newest, totals, target, checkpoint)
