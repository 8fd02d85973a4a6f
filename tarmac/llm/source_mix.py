"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time
is the number of words its source has served up to its end, divided by the
source's target. Served in the order of these times, all sources advance in
proportion to their targets and reach them together at time 1, when the words
served add up to the whole budget. There the order is cut: a document that is
being served at that moment is taken in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression class without its brackets.
SPACE = r"\x20\x09-\x0D"

#: Documents of one source that share a task when their sizes are added up.
ROWS_PER_SLICE = 5000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target): each source's share of all words.

    ``sizes`` has a row (source, source_size) per source. Weights go to the
    sources by code point order, null last, and repeat. A target stops at
    ``max_repeats`` times its source's size; what is left over is shared by
    weight among the others until none is above. The single-task windows hold
    one row per source, never documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    total = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_repeats)
    # Sources reach their limit in this order as the common level (words per unit of weight) rises.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("most") / F.col("weight")
    filled = F.sum("most").over(so_far) + level * (F.sum("weight").over(total) - F.sum("weight").over(so_far))
    full = ranked.withColumn("full", filled <= F.sum("source_size").over(total))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(total)
    left = F.sum("source_size").over(total) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(total)
    share = F.when(F.col("full"), F.col("most").cast("double")).otherwise(left * F.col("weight") / open_weight)
    return full.select("source", "source_size", F.coalesce(share, F.lit(0.0)).alias("target"))


def mix(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    weights: Sequence[float],
    max_repeats: int = 3,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Every document with its place in the mix, in the order of virtual finish times.

    Columns: ``row`` (a struct of the columns to ``keep``, by default all), ``size``, ``source_size``,
    ``target``, ``taken`` (words the mix takes, repeats counted) and ``finish``
    (virtual finish time of the first pass). A source whose target exceeds its
    size is served again from its start, at most ``max_repeats`` times in all.

    A source's taken words equal its target, rounded. Null, empty and blank
    texts have size 0 and are never taken; documents without a source form one
    of their own. Equal inputs give equal mixes: the shuffle orders by a seeded
    hash of id and text, so only identical rows can tie. An empty table gives
    no rows.

    Sizes are summed per slice of a source's shuffled documents first, so that
    no task holds a whole source.
    """
    slices = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / ROWS_PER_SLICE)).alias("slices")
    count = docs.agg(slices).first()["slices"]
    rows = docs.select(
        F.struct(*(keep or ["*"])).alias("row"),
        F.col(source_col).alias("source"),
        F.col(id_col).alias("id"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("place"),
    ).withColumn("slice", F.shiftrightunsigned("place", 33) % F.lit(count))
    # the slice is the high part of the order, so that slices follow one another
    slice_sizes = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slice_sizes.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    sizes = slice_sizes.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    plan = starts.alias("s").join(targets.alias("t"), same).select("s.*", "source_size", "target")
    joined = rows.alias("r").join(
        plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.slice") == F.col("p.slice"))
    )
    within = Window.partitionBy("r.source", "r.slice").orderBy("place", "id")
    end = F.col("slice_start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    served = joined.withColumn("end", end)
    limit = F.round("target").cast("long")
    taken = F.lit(0).cast("long")
    for again in range(max_repeats):
        open_words = limit - (F.col("end") - F.col("size") + again * F.col("source_size"))
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), open_words))
    finish = F.try_divide("end", "target")
    timed = served.select("row", "size", "source_size", "target", taken.alias("taken"), finish.alias("finish"))
    return timed.orderBy(F.col("finish").asc_nulls_last())


def with_whole_documents(mixed: DataFrame) -> DataFrame:
    """``mix`` with the last document of each source taken whole or left, whichever ends nearer to the target.

    A source can miss its target by up to half of that document; ``taken_by_source`` tells by how much.
    """
    part = F.coalesce(F.try_mod("taken", "size"), F.lit(0))
    missing = F.col("size") - part
    return mixed.withColumn("taken", F.col("taken") + F.when((part > 0) & (missing <= part), missing).otherwise(-part))


def taken_by_source(mixed: DataFrame, source_col: str) -> DataFrame:
    """(source, source_size, target, taken): how near each source comes to its target."""
    return mixed.groupBy(F.col("row")[source_col].alias("source")).agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum("taken").alias("taken")
    )


def taken_documents(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix`` as training rows, whole and as often as taken, with their original columns."""
    times = F.coalesce(F.try_divide("taken", "size"), F.lit(0)).cast("int")
    whole = with_whole_documents(mixed).select("row", F.explode(F.array_repeat(F.lit(1), times)))
    return whole.select("row.*")
