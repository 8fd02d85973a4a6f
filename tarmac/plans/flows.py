"""Composed flows: publish the statistics, ingest them back, analyse them.

The original prototype ran publisher, consumer and analysis as separate
processes joined by fixed sleeps. Here one session runs them in order: the
publish write completes (or raises) before the ingest stream starts, the
stream drains what is available and stops, and the analysis reads what was
stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.messages import encode_json
from tarmac.operators.feed import compact_store, stored_statistics
from tarmac.plans.analysis import DelayAnalysis
from tarmac.schema import ANALYSIS_COLUMNS, HEADER_OF, canonical_names, declared_type
from tarmac.session import run_dir
from tarmac.sources.csv import read_stats_with_fallback
from tarmac.sources.store import Store, read_store
from tarmac.sources.topic import Topic, publish, read_batch
from tarmac.streaming.ingest import ingest_analysis_fields


class RoundTripMismatch(AssertionError):
    """Statistics published and ingested again did not come back unchanged."""


def stats_messages(stats: DataFrame, headers: str = "export") -> DataFrame:
    """One JSON body per statistics row, NULL cells left out.

    ``headers="export"`` keys each value by the export header of its column
    (``Airport.Code``); ``"canonical"`` keys it by the canonical column name.
    Columns are cast to their declared types first, so counters are written
    as JSON integers and text as JSON strings. Two columns with the same
    canonical name fail before anything is published.
    """
    names = canonical_names(stats.columns)
    cols = []
    for original, canon in zip(stats.columns, names):
        key = HEADER_OF.get(canon, original) if headers == "export" else canon
        cols.append(F.col(f"`{original}`").cast(declared_type(canon)).alias(key))
    return stats.select(encode_json(cols).alias("value"))


def publish_stats(stats: DataFrame, topic: Topic, headers: str = "export") -> int:
    """Publish every statistics row as one unkeyed message; returns the count.

    The count is observed while the messages are written, so the table is
    read once.
    """
    observation = Observation("published")
    messages = stats_messages(stats, headers).observe(observation, F.count(F.lit(1)).alias("rows"))
    publish(messages, topic)
    return int(observation.get["rows"])


def published_values(spark: SparkSession, topic: Topic) -> DataFrame:
    return read_batch(spark, topic).select(F.col("value").cast("string").alias("value"))


def publish_round_trip_check(spark: SparkSession, stats: DataFrame, work: str) -> DataFrame:
    """Publish to a fresh topic, ingest it, and pair the ten analysis fields.

    ``mismatched_rows`` counts ingested rows that are corrupt or cannot be
    paired, as a multiset, with the ten columns of the table (``exceptAll``,
    NULLs pairing with NULLs). Raises :class:`RoundTripMismatch` when it is
    not 0.
    """
    topic = Topic(path=f"{work}/topic")
    published = publish_stats(stats, topic)
    store = Store(path=f"{work}/store")
    ingest_analysis_fields(spark, topic, store, f"{work}/checkpoint")
    ingested = spark.read.parquet(store.path)
    source = stats.select(*[F.col(c).cast(declared_type(c)).alias(c) for c in ANALYSIS_COLUMNS])
    good = ingested.filter(~F.col("corrupt")).select(*ANALYSIS_COLUMNS)
    counts = ingested.agg(
        F.count(F.lit(1)).alias("ingested_rows"), F.count_if(F.col("corrupt")).alias("corrupt_rows")
    ).first()
    unpaired = good.exceptAll(source).count()
    mismatched = int(counts["corrupt_rows"]) + unpaired
    if mismatched:
        raise RoundTripMismatch(f"{mismatched} of {counts['ingested_rows']} ingested rows do not match")
    schema = T.StructType(
        [T.StructField(n, T.LongType(), False) for n in ("published_rows", "ingested_rows", "mismatched_rows")]
    )
    return spark.createDataFrame([(published, int(counts["ingested_rows"]), mismatched)], schema)


def end_to_end(spark: SparkSession, stats: DataFrame, topic: Topic, store: Store, checkpoint: str) -> DataFrame:
    """Publish the statistics, ingest the topic into the store, read the stored
    records back and run the delay analysis on them; returns its summary.

    Confusion matrices, classification reports and the rmse are written beside
    the models. Topic and store may be Kafka and MongoDB or folders of files.
    """
    publish_stats(stats, topic)
    ingest_analysis_fields(spark, topic, store, checkpoint)
    stored = read_store(spark, store).filter(~F.col("corrupt"))
    with DelayAnalysis(stored) as analysis:
        analysis.write_reports()
        return analysis.summary()


def analyse_export(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """The delay analysis of a CSV export, from the first of ``locations`` that has one.

    Only a missing location is passed over. Fewer than 1000 rows or an empty training
    split stop the analysis. The typed rows are kept as Parquet, so the text is parsed
    once; all reports are written beside the models, and the test report is returned.
    """
    place = f"{run_dir(spark, 'export')}/statistics"
    read_stats_with_fallback(spark, locations).write.parquet(place)
    with DelayAnalysis(spark.read.parquet(place)) as analysis:
        analysis.write_reports()
        return analysis.test_report()


def analyse_store(stored: DataFrame) -> DataFrame:
    """The delay analysis of a document store, on the model inputs that its fields allow.

    Returns one row per model; reports are written beside the models.
    """
    slots = ["origin_index", "carrier_index", "avg_delay_per_flight", "month_feature"]
    required = ["origin_airport", "carrier_flight_id", "delay_minutes_target", "avg_delay_per_flight", "month_feature"]
    stats = stored_statistics(compact_store(stored))
    with DelayAnalysis(stats, slots=slots, required=required, check_gate=False) as analysis:
        analysis.write_reports()
        clean_rows = F.lit(analysis.clean.count()).alias("clean_rows")
        return analysis.summary().select("model", clean_rows, "test_rows", "scored_rows", "accuracy", "rmse")
