"""Ranking helpers that stay distributed when a group is very large.

``top_k_per_group`` filters a rank window by ``<= k``; Spark plans that as a
partial window-group limit before the shuffle, so every map task forwards at
most ``k`` rows per group and a group holding a third of the data is not
sorted in one task.

``consecutive_index`` numbers rows 0, 1, 2, ... in a global order without a
single-partition window: the rows are range-partitioned by the order, each
partition numbers its rows locally, and a per-partition offset (one row per
partition, so its size is bounded by the partition count) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import durable

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """The first ``k`` distinct rows of each group in ``order``.

    Rows that are exact copies tie on every order column, share a dense rank
    and collapse into one by the final ``distinct``.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rank", F.dense_rank().over(w))
    return ranked.filter(F.col("_rank") <= k).drop("_rank").distinct()


def consecutive_index(df: DataFrame, order: Sequence[Column], name: str = "index") -> DataFrame:
    """``df`` with ``name`` = 0, 1, 2, ... following ``order`` (ties must not occur).

    The sorted rows are checkpointed to the session's shared folder so that
    the local numbering and the per-partition offsets are read from the same
    materialised data, even when an executor is lost and tasks rerun.
    """
    mask = (1 << _LOCAL_BITS) - 1
    numbered = durable(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit(mask))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos"))
        .drop("_id", "_part", "_pos", "_offset")
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``df`` with ``<value>_through``, the sum up to a row in ``order``, and ``<value>_total``, that of its group.

    Rows of a group must differ in ``order``. They are range-partitioned by it, and each
    partition adds up its own piece after the totals of the pieces before it, so a group
    that holds most rows is never sorted in one task. The partitioned rows are
    checkpointed, so that both steps see the same pieces. The join keeps them spread
    out: its hint names the small side, or else Spark may broadcast all rows.
    """
    pieces = durable(df.repartitionByRange(*group_cols, *order).withColumn("_part", F.spark_partition_id()))
    sums = pieces.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(v) for v in values])
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_part", *group_cols,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values],
        *[F.sum(v).over(group).alias(f"{v}_total") for v in values],
    )
    within = Window.partitionBy("_part", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = pieces.join(starts.hint("shuffle_hash"), ["_part", *group_cols])
    through = {f"{v}_through": F.col(f"_{v}") + F.sum(v).over(within) for v in values}
    return joined.withColumns(through).drop("_part", *[f"_{v}" for v in values])
