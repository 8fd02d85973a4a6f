"""Parquet tables by name below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATS_TABLE = "airport_monthly_stats"
FEED_TABLE = "feed_messages"
STORE_TABLE = "stored_records"
SCORES_TABLE = "delay_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``, a file or a folder of files.

    ``partitions`` deals the rows out to that many tasks, at the price of a
    shuffle. It helps heavy per-row work on a table written as one large row
    group, which a single task reads otherwise.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.repartition(partitions) if partitions else df
