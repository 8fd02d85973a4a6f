"""Jobs over the live topic and the document store.

Messages are decoded per row by :func:`tarmac.functions.messages.decode_messages`,
a projection that needs no shuffle. Reductions per airport and month use one
aggregate with a map-side partial step: the latest snapshot of a key is the
maximum of ``struct(timestamp, partition, offset, fields...)``, so a late
message with an older timestamp can never replace a newer one, whatever its
offset, and no window sorts all messages of a key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.messages import decode_messages
from tarmac.functions.months import month_number
from tarmac.operators.features import delay_features
from tarmac.schema import ANALYSIS_COLUMNS, ANALYSIS_FIELDS, STREAM_COLUMNS, STREAM_FIELDS

POSITION = ["partition", "offset", "timestamp"]
SNAPSHOT_KEY = ["airport_code", "time_label"]
SNAPSHOT_COLUMNS = [
    "airport_code",
    "time_label",
    "airport_name",
    "time_month",
    "statistics_flights_total",
    "statistics_flights_cancelled",
    "statistics_minutes_delayed_total",
    "statistics_minutes_delayed_carrier",
    "statistics_minutes_delayed_national_aviation_system",
    "statistics_carriers_names",
    "timestamp",
    "partition",
    "offset",
]


def decode_analysis_fields(messages: DataFrame, with_reason: bool = False) -> DataFrame:
    """Position, the ten analysis fields and a corrupt flag per message."""
    return decode_messages(messages, ANALYSIS_FIELDS, keep=POSITION, with_reason=with_reason).drop("_value")


def decode_stream_fields(messages: DataFrame) -> DataFrame:
    """The six fields of the original stream schema per message.

    Every message yields a record; undecodable ones give six NULLs, as the
    original ingest stored them.
    """
    decoded = decode_messages(messages, STREAM_FIELDS, with_reason=False, with_corrupt=False)
    return decoded.drop("_value")


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages the analysis cannot decode, with position, body and reason."""
    decoded = decode_messages(messages, ANALYSIS_FIELDS, keep=POSITION, with_corrupt=False)
    return decoded.filter(F.col("reason").isNotNull()).select(
        *POSITION, F.col("_value").alias("value"), "reason"
    )


def bad_message_counts(bad: DataFrame) -> DataFrame:
    """Bad messages per reason."""
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def _usable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(
        ~F.col("corrupt") & F.col("airport_code").isNotNull() & F.col("time_label").isNotNull()
    )


def _latest_struct():
    payload = [c for c in SNAPSHOT_COLUMNS if c not in ("timestamp", "partition", "offset")]
    return F.max(F.struct("timestamp", "partition", "offset", *payload))


def latest_snapshot(decoded: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per (airport_code, time_label): the message with the greatest
    (timestamp, partition, offset) among usable decoded messages.

    With ``with_count`` the number of usable messages of the key is kept as
    ``feed_rows`` from the same aggregate.
    """
    aggs = [_latest_struct().alias("_latest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("feed_rows"))
    reduced = _usable(decoded).groupBy(*SNAPSHOT_KEY).agg(*aggs)
    cols = [F.col("_latest").getField(c).alias(c) for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY]
    return reduced.select(*SNAPSHOT_KEY, *cols, *(["feed_rows"] if with_count else []))


def merge_snapshots(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` snapshot rows into ``current`` by airport and month.

    Both inputs have the snapshot columns; for each key the row with the
    greatest (timestamp, partition, offset) wins, so an older snapshot never
    overwrites a newer one.
    """
    both = current.select(*SNAPSHOT_COLUMNS).unionByName(incoming.select(*SNAPSHOT_COLUMNS))
    reduced = both.groupBy(*SNAPSHOT_KEY).agg(_latest_struct().alias("_latest"))
    cols = [F.col("_latest").getField(c).alias(c) for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY]
    return reduced.select(*SNAPSHOT_KEY, *cols)


def features_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Delay features of each airport-month from its latest snapshot."""
    return delay_features(snapshot)


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages equal in partition, key, body and timestamp.

    A first aggregate over a 64-bit hash of key and body finds candidate
    groups while shuffling only fixed-width columns; the exact grouping on
    the bytes then runs only over messages of candidate groups. When the
    candidate set is small, adaptive execution broadcasts it and message
    bodies are never shuffled; when it is large, the semi-join shuffles the
    bodies once, about the cost of grouping on the bytes directly.
    """
    h = F.xxhash64(F.col("key"), F.col("value"), F.col("key").isNull(), F.col("value").isNull())
    hashed = messages.select("partition", "timestamp", "offset", "key", "value", h.alias("_h"))
    candidates = (
        hashed.groupBy("partition", "timestamp", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("partition", "timestamp", "_h")
    )
    suspects = hashed.join(candidates, ["partition", "timestamp", "_h"], "left_semi")
    # Null keys and bodies group together, as grouping treats NULL as a value.
    groups = suspects.groupBy("partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "partition", "timestamp", "first_offset", "last_offset", "copies"
    )


def store_quality_audit(stored: DataFrame) -> DataFrame:
    """Documents, empty documents, missing minutes, extra copies and distinct
    airport-months of the document store, in one aggregate."""
    fields = [F.col(c) for c in STREAM_COLUMNS]
    empty = fields[0].isNull()
    for f in fields[1:]:
        empty = empty & f.isNull()
    pair_known = F.col("Airport_Code").isNotNull() & F.col("Time_Label").isNotNull()
    agg = stored.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(empty).alias("empty_documents"),
        F.count_if(~empty & F.col("Statistics_Minutes_Delayed_Total").isNull()).alias("missing_minutes"),
        F.count_if(~empty).alias("_non_empty"),
        F.count_distinct(F.when(~empty, F.struct(*fields))).alias("_distinct"),
        F.count_distinct(F.when(pair_known, F.struct("Airport_Code", "Time_Label"))).alias(
            "distinct_airport_months"
        ),
    )
    return agg.select(
        "documents",
        "empty_documents",
        "missing_minutes",
        (F.col("_non_empty") - F.col("_distinct")).alias("extra_copies"),
        "distinct_airport_months",
    )


def compact_store(stored: DataFrame) -> DataFrame:
    """The document store without empty documents, and with only the newest document per airport and month.

    An ``_id`` starts with its time of creation, so the greatest one is the newest; it
    stays even if an older document says more. Documents that lack a code or label
    but hold another field all stay.
    """
    key = ["Airport_Code", "Time_Label"]
    rest = [c for c in stored.columns if c not in key and c != "_id"]
    keyed = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()
    newest = stored.filter(keyed).groupBy(*key).agg(F.max(F.struct("_id", *rest)).alias("newest"))
    filled = F.coalesce(*[F.col(c).cast("string") for c in STREAM_COLUMNS]).isNotNull()
    return newest.select(*key, "newest.*").select(*stored.columns).unionByName(stored.filter(~keyed & filled))


def dropped_documents(stored: DataFrame) -> DataFrame:
    """How many documents ``compact_store`` drops as empty and as outdated."""
    pair = F.when(F.col("Airport_Code").isNotNull() & F.col("Time_Label").isNotNull(), F.struct("Airport_Code", "Time_Label"))
    filled = F.coalesce(*[F.col(c).cast("string") for c in STREAM_COLUMNS])
    return stored.agg(
        F.count_if(filled.isNull()).alias("empty"), (F.count(pair) - F.count_distinct(pair)).alias("outdated")
    )


def stored_statistics(stored: DataFrame) -> DataFrame:
    """Stored documents as statistics rows; counters that the store never kept are null."""
    own = {
        "airport_code": "Airport_Code", "time_label": "Time_Label", "statistics_carriers_names": "Statistics_Carriers_Names",
        "statistics_flights_total": "Statistics_Flights_Total",
        "statistics_minutes_delayed_total": "Statistics_Minutes_Delayed_Total",
    }
    lacking = [c for c in ANALYSIS_COLUMNS if c.startswith("statistics_") and c not in own]
    return stored.select(
        *[F.col(source).alias(name) for name, source in own.items()],
        (month_number(F.col("Time_Label")) % 12 + 1).alias("time_month"),
        *[F.lit(None).cast("bigint").alias(c) for c in lacking],
    )


def reconcile_feed_with_stats(stats: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per airport and month, whether the latest feed snapshot agrees with the
    export's flight and minute totals.

    Both sides are reduced to one row per key before a full outer join on
    that key, so the join input is bounded by the number of airport-months.
    """
    key_ok = F.col("airport_code").isNotNull() & F.col("time_label").isNotNull()
    pair = F.struct("statistics_flights_total", "statistics_minutes_delayed_total")
    # one distinct pair exactly when the smallest and largest pair are equal
    export = stats.filter(key_ok).groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("stats_rows"),
        F.min(pair).alias("_pair"),
        F.max(pair).alias("_pair_max"),
    )
    feed = latest_snapshot(decoded, with_count=True).select(
        *SNAPSHOT_KEY,
        "feed_rows",
        F.struct("statistics_flights_total", "statistics_minutes_delayed_total").alias("_latest_pair"),
    )
    joined = export.join(feed, SNAPSHOT_KEY, "full_outer")
    same = (
        F.col("_pair").isNotNull()
        & F.col("_pair").eqNullSafe(F.col("_pair_max"))
        & F.col("_latest_pair").isNotNull()
        & F.col("_pair").getField("statistics_flights_total").eqNullSafe(
            F.col("_latest_pair").getField("statistics_flights_total")
        )
        & F.col("_pair").getField("statistics_minutes_delayed_total").eqNullSafe(
            F.col("_latest_pair").getField("statistics_minutes_delayed_total")
        )
    )
    return joined.select(
        *SNAPSHOT_KEY,
        F.coalesce("stats_rows", F.lit(0)).cast("bigint").alias("stats_rows"),
        F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"),
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


def month_end(label):
    """Start (UTC) of the month after a ``YYYY/MM`` label (also ``YYYY-MM`` and
    ``YYYY/M``), as a timestamp; NULL for other labels."""
    pattern = r"^(\d{4})[/-](\d{1,2})$"
    year = F.regexp_extract(label, pattern, 1)
    month = F.regexp_extract(label, pattern, 2)
    y, m = year.try_cast("int"), month.try_cast("int")
    ok = y.isNotNull() & m.between(1, 12)
    next_year = F.when(m == 12, y + 1).otherwise(y)
    next_month = F.when(m == 12, F.lit(1)).otherwise(m + 1)
    start = F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(ok, start)


def feed_delivery_lag(decoded: DataFrame) -> DataFrame:
    """How long after month end each airport-month's final snapshot arrived.

    Per (airport_code, time_label) over usable decoded messages: all
    messages, those sent during the month (running snapshots), the first
    message at or after month end (the final snapshot), its delay in hours,
    and whether later messages changed the flight or minute totals (a
    revision). Labels that do not name a month give NULL timing columns.
    """
    end = month_end(F.col("time_label"))
    after = F.col("timestamp") >= F.col("_end")
    totals = F.struct("statistics_flights_total", "statistics_minutes_delayed_total")
    grouped = (
        _usable(decoded)
        .withColumn("_end", end)
        .groupBy(*SNAPSHOT_KEY, "_end")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("timestamp") < F.col("_end")).alias("in_month_messages"),
            F.min(F.when(after, F.col("timestamp"))).alias("final_at"),
            F.min(F.when(after, totals)).alias("_lo"),
            F.max(F.when(after, totals)).alias("_hi"),
        )
    )
    lag = (F.unix_micros("final_at") - F.unix_micros("_end")) / 3.6e9
    return grouped.select(
        *SNAPSHOT_KEY,
        F.col("_end").alias("month_end"),
        "messages",
        "in_month_messages",
        "final_at",
        lag.alias("lag_hours"),
        (F.col("_lo").isNotNull() & ~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("revised"),
    )


def store_vs_feed_gaps(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per airport: months only in the feed, only in the store, and in both.

    Keys are (code, label) compared exactly; stored documents without a full
    key are left out. Both sides are reduced to distinct keys before a full
    outer join, and the per-airport counts use a map-side partial aggregate,
    so a hub airport with many months is combined early.
    """
    store_keys = (
        stored.filter(F.col("Airport_Code").isNotNull() & F.col("Time_Label").isNotNull())
        .select(F.col("Airport_Code").alias("airport_code"), F.col("Time_Label").alias("time_label"))
        .distinct()
        .withColumn("_in_store", F.lit(True))
    )
    feed_keys = snapshot.select(*SNAPSHOT_KEY).withColumn("_in_feed", F.lit(True))
    both = feed_keys.join(store_keys, SNAPSHOT_KEY, "full_outer")
    in_feed, in_store = F.col("_in_feed").isNotNull(), F.col("_in_store").isNotNull()
    return both.groupBy("airport_code").agg(
        F.count_if(in_feed & ~in_store).alias("feed_only_months"),
        F.count_if(in_store & ~in_feed).alias("store_only_months"),
        F.count_if(in_feed & in_store).alias("shared_months"),
    )


def _int32(c):
    col = F.col(c)
    return F.when(col.between(-(2**31), 2**31 - 1), col.cast("int"))


def upsert_store(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The document store with every feed key replaced by its latest snapshot.

    Stored documents whose (Airport_Code, Time_Label) matches a feed key are
    dropped, all copies; the rest, including documents with a NULL code or
    label, are kept as they are. Totals outside 32-bit range become NULL.
    """
    keys = snapshot.select(
        F.col("airport_code").alias("Airport_Code"), F.col("time_label").alias("Time_Label")
    )
    # Documents without a full key can match no feed key; they bypass the join
    # so that the many empty records do not all land in one join partition.
    keyed = F.col("Airport_Code").isNotNull() & F.col("Time_Label").isNotNull()
    unmatched = stored.filter(keyed).join(keys, ["Airport_Code", "Time_Label"], "left_anti")
    kept = unmatched.unionByName(stored.filter(~keyed)).select(
        F.lit("store").alias("source"), *STREAM_COLUMNS
    )
    fresh = snapshot.select(
        F.lit("feed").alias("source"),
        F.col("airport_code").alias("Airport_Code"),
        F.col("airport_name").alias("Airport_Name"),
        F.col("time_label").alias("Time_Label"),
        _int32("statistics_flights_total").alias("Statistics_Flights_Total"),
        _int32("statistics_minutes_delayed_total").alias("Statistics_Minutes_Delayed_Total"),
        F.col("statistics_carriers_names").alias("Statistics_Carriers_Names"),
    )
    return fresh.unionByName(kept)


__all__ = [
    "bad_message_counts",
    "bad_messages",
    "compact_store",
    "decode_analysis_fields",
    "decode_stream_fields",
    "dropped_documents",
    "features_from_snapshot",
    "feed_delivery_lag",
    "latest_snapshot",
    "merge_snapshots",
    "reconcile_feed_with_stats",
    "redelivered_messages",
    "store_quality_audit",
    "store_vs_feed_gaps",
    "stored_statistics",
    "upsert_store",
]


# DuckDB statements over the feed and store views; they state what the jobs above return.
REDELIVERED_MESSAGES_SQL = """
SELECT "partition", "timestamp", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS copies
FROM feed_messages
GROUP BY "partition", "key", "value", "timestamp"
HAVING count(*) >= 2
"""

COMPACT_DOCUMENT_STORE_SQL = """
SELECT * FROM stored_records s
WHERE coalesce(Airport_Code, Airport_Name, Time_Label, Statistics_Flights_Total::VARCHAR,
               Statistics_Minutes_Delayed_Total::VARCHAR, Statistics_Carriers_Names) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_records n
                  WHERE n.Airport_Code = s.Airport_Code AND n.Time_Label = s.Time_Label AND n._id > s._id)
"""

STORE_QUALITY_AUDIT_SQL = """
WITH d AS (
  SELECT *, Airport_Code IS NULL AND Airport_Name IS NULL AND Time_Label IS NULL
            AND Statistics_Flights_Total IS NULL AND Statistics_Minutes_Delayed_Total IS NULL
            AND Statistics_Carriers_Names IS NULL AS empty
  FROM stored_records
)
SELECT count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE empty)::BIGINT AS empty_documents,
       count(*) FILTER (WHERE NOT empty AND Statistics_Minutes_Delayed_Total IS NULL)::BIGINT AS missing_minutes,
       (count(*) FILTER (WHERE NOT empty)
        - (SELECT count(*) FROM (SELECT DISTINCT Airport_Code, Airport_Name, Time_Label, Statistics_Flights_Total,
                                        Statistics_Minutes_Delayed_Total, Statistics_Carriers_Names
                                 FROM d WHERE NOT empty) u))::BIGINT AS extra_copies,
       (SELECT count(*) FROM (SELECT DISTINCT Airport_Code, Time_Label FROM stored_records
                              WHERE Airport_Code IS NOT NULL AND Time_Label IS NOT NULL) p)::BIGINT
           AS distinct_airport_months
FROM d
"""
