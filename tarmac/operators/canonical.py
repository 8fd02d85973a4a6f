"""Canonical snake-case column names and declared types for statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import canonical_names, declared_type


def canonical_stats(stats: DataFrame) -> DataFrame:
    """Rename every column to its canonical name and cast it to its declared type.

    ``Statistics.# of Delays.Carrier`` becomes ``statistics_of_delays_carrier``;
    ``time_month`` and ``time_year`` are int, the statistics counters bigint
    and the rest strings, kept exactly. Two columns whose canonical names
    collide raise ``ValueError`` before any data is read.
    """
    names = canonical_names(stats.columns)
    return stats.select(
        *[F.col(f"`{orig}`").cast(declared_type(name)).alias(name) for orig, name in zip(stats.columns, names)]
    )
