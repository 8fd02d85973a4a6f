"""Sinks: the document store and versioned tables.

The document store is either a MongoDB collection, written through the
connector's batch writer inside ``foreachBatch``, or a folder of Parquet
files written by Spark's file sink, which commits each micro-batch exactly
once through its metadata log. Both are append-only.

A :class:`VersionedTable` keeps whole versions of a table side by side under
``version=<n>`` folders; a new version is written next to the old one and
becomes current only once complete (Spark's commit protocol publishes a
job's files when it succeeds), so a failed write never leaves a half-updated
table behind.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Store:
    """A document collection: MongoDB when ``uri`` is set, else Parquet at ``path``."""

    path: str | None = None
    uri: str | None = None
    database: str = "airtraffic"
    collection: str = "flight_history_live"

    @property
    def is_mongo(self) -> bool:
        return self.uri is not None


def append_stream(
    stream: DataFrame, store: Store, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start appending ``stream`` to ``store`` with its own checkpoint.

    With ``available_now`` the query processes what the source holds at
    start and then stops.
    """
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if store.is_mongo:
        uri, db, coll = store.uri, store.database, store.collection

        def write_batch(batch: DataFrame, _batch_id: int) -> None:
            (
                batch.write.format("mongodb")
                .mode("append")
                .option("connection.uri", uri)
                .option("database", db)
                .option("collection", coll)
                .save()
            )

        return writer.foreachBatch(write_batch).start()
    return writer.format("parquet").start(store.path)


def run_to_end(query: StreamingQuery) -> None:
    """Block until ``query`` stops; a failure of the stream raises here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_store(spark: SparkSession, store: Store) -> DataFrame:
    if store.is_mongo:
        return (
            spark.read.format("mongodb")
            .option("connection.uri", store.uri)
            .option("database", store.database)
            .option("collection", store.collection)
            .load()
        )
    return spark.read.parquet(store.path)


_VERSION = re.compile(r"/version=(\d+)/")


@dataclass(frozen=True)
class VersionedTable:
    """Whole-table versions of a Parquet table under ``root/version=<n>``."""

    root: str

    def path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/version={version}"

    def versions(self, spark: SparkSession) -> list[int]:
        try:
            files = spark.read.parquet(self.root).inputFiles()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return []
            raise
        return sorted({int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m})

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        found = [v for v in self.versions(spark) if before is None or v < before]
        return found[-1] if found else None

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        v = self.latest(spark) if version is None else version
        if v is None:
            return None
        return spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: one after the latest); returns it.

        Writing the same version again replaces it, which makes a retried
        micro-batch idempotent.
        """
        if version is None:
            last = self.latest(df.sparkSession)
            version = 0 if last is None else last + 1
        df.write.mode("overwrite").parquet(self.path(version))
        return version
