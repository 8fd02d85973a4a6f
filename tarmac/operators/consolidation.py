"""One trusted record per airport and month, from the export, the live feed and the document store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.months import month_label, month_number

#: Sources from the most to the least trusted.
EXPORT, FEED, STORE = "export", "feed", "store"
TRUST = {EXPORT: 3, FEED: 2, STORE: 1}

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def airport_key(code: Column) -> Column:
    """An airport code without outer spaces, its letters a to z in upper case."""
    return F.translate(F.trim(code), _LOWER, _UPPER)


def _records(
    rows: DataFrame, source: str, code: str, label: str, flights: str, minutes: str, carriers: str,
    at: Column, numbers: list[Column], text: Column,
) -> DataFrame:
    """One layout for all sources; within a source the greatest (``at``, ``numbers``, ``text``) wins."""
    return rows.select(
        airport_key(F.col(code)).alias("airport_code"),
        month_label(month_number(F.col(label))).alias("month"),
        F.struct(
            F.lit(TRUST[source]).alias("trust"), at.alias("as_of"),
            *[n.cast("bigint").alias(f"order_{i}") for i, n in enumerate(numbers)], text.alias("order_text"),
            F.lit(source).alias("source"), F.col(flights).cast("bigint").alias("flights"),
            F.col(minutes).cast("bigint").alias("minutes"), F.col(carriers).alias("carriers"),
        ).alias("record"),
    ).filter(
        F.col("airport_code").isNotNull() & F.col("month").isNotNull()
        & F.col("record.flights").isNotNull() & F.col("record.minutes").isNotNull()
    )


def consolidated_months(stats: DataFrame, decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """(airport_code, month, source, flights, minutes, carriers, as_of), one row per airport and month.

    The export is trusted most, then the feed, then the store. Of several rows in the
    export the one with the greatest totals is taken, of messages the newest, of
    documents the one created last. ``as_of`` is the message's timestamp, as figures
    of the feed may be those of an unfinished month. Records without a code, a
    readable month or one of the totals are ignored. One aggregate reduces each task's
    rows before they are shuffled.
    """
    names = ["airport_code", "time_label", "statistics_flights_total", "statistics_minutes_delayed_total", "statistics_carriers_names"]
    totals, no_time, no_text = [F.col(names[2]), F.col(names[3])], F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    place = [F.col("partition"), F.col("offset")]
    documents = ["Airport_Code", "Time_Label", "Statistics_Flights_Total", "Statistics_Minutes_Delayed_Total", "Statistics_Carriers_Names"]
    everything = (
        _records(stats, EXPORT, *names, no_time, totals, F.col(names[4]))
        .unionByName(_records(decoded.filter(~F.col("corrupt")), FEED, *names, F.col("timestamp"), place, no_text))
        .unionByName(_records(stored, STORE, *documents, no_time, [F.lit(0), F.lit(0)], F.col("_id")))
    )
    best = everything.groupBy("airport_code", "month").agg(F.max("record").alias("best"))
    return best.select("airport_code", "month", *[f"best.{c}" for c in ("source", "flights", "minutes", "carriers", "as_of")])
