"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few random directions, shifted, and put in the order
in which a Hilbert curve passes them; vectors that are close in space tend to be
close in that order. One curve separates many neighbours, so several are drawn,
each with its own directions and shift. Every order is range-partitioned into
windows of equal size. A query is compared with its own window and its
neighbours, and the best candidates of all curves are merged and ranked by
their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.vectors import best_rows, every, is_finite, matrix
from tarmac.session import durable

#: Bits per projected dimension; with eight dimensions a key has 48 bits.
BITS, DIMENSIONS = 6, 8

#: Bits below the curve's key that spread vectors with equal keys over windows, in another order on every curve.
TIE_BITS = 14

#: Places between two bounds of the most windows, from which the bounds of fewer windows are taken.
EDGE_STEPS = 12

#: Most candidates and queries, about, that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 1_000

#: Scores from a matrix product may be off by this much, relative to the vectors' lengths.
ROUNDING = 1e-12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of integer points (one a row, ``bits`` bits a coordinate) on a Hilbert curve.

    Turns coordinates into the curve's transposed index with John Skilling's
    method (AIP Conference Proceedings 707, 2004), then interleaves its bits.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            is_set = (axis & bit) > 0
            swapped = np.where(is_set, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(is_set, below, swapped)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    axes ^= flip
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Each vector's key on every curve, one column a curve.

    Only directions matter to the order, so vectors are scaled to length one.
    Projections spread over about three standard deviations of a random
    direction; a shift of up to half that range moves each curve's grid.
    """
    rng = np.random.default_rng([seed, vectors.shape[1]])
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    keys = np.empty((len(vectors), curves), dtype=np.int64)
    for curve in range(curves):
        directions = np.linalg.qr(rng.normal(size=(vectors.shape[1], max(DIMENSIONS, vectors.shape[1]))))[0]
        directions = np.resize(directions[:, :DIMENSIONS], (vectors.shape[1], DIMENSIONS))
        spread = unit @ directions * np.sqrt(vectors.shape[1]) / 6 + 0.5
        shifted = (spread + rng.random(DIMENSIONS)) / 2
        keys[:, curve] = hilbert_keys((np.clip(shifted, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS)
    return keys


def _keys_column(vector: Column, curves: int, seed: int) -> Column:
    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        lengths = batch.map(len)
        same = [group for _, group in batch.groupby(lengths)]  # others are never compared
        keyed = [pd.Series(list(curve_keys(matrix(group), curves, seed)), group.index) for group in same]
        return pd.concat(keyed).reindex(batch.index) if keyed else batch

    return keys(vector)


def _compare(k: int):
    """Compares the queries of one window with its candidates."""

    def best(group: pd.DataFrame) -> pd.DataFrame:
        asked, others = group[group["asks"]], group[~group["asks"]]
        if asked.empty or others.empty:
            return best_rows(*(np.empty(0, t) for t in (np.int64, np.int64, float)), k)
        q, c = matrix(asked["vector"]), matrix(others["vector"])
        q_ids, c_ids = asked["vec_id"].to_numpy(np.int64), others["vec_id"].to_numpy(np.int64)
        rough = q @ c.T
        rough[q_ids[:, None] == c_ids[None, :]] = -np.inf
        slack = ROUNDING * np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(c, axis=1)[None, :]
        kth = np.partition(rough, -min(k, len(c)), axis=1)[:, [-min(k, len(c))]]
        rows, columns = np.nonzero((rough >= kth - 2 * slack) & (rough > -np.inf))
        exact = (q[rows] * c[columns]).sum(axis=1)  # the same sum for a pair wherever it meets
        return best_rows(q_ids[rows], c_ids[columns], exact, k)

    return best


def nearest(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    is_query: Column,
    k: int = 20,
    curves: int = 12,
    share: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k found rows with the largest inner products.

    Rows where ``is_query`` holds are compared with all others: on each curve,
    with the windows around their own that hold about ``share`` of all rows of
    their length, or all of them if these are few.
    A smaller share costs less and finds less. Data with few true dimensions
    needs a small one; vectors that fill all their dimensions evenly need a
    large one.

    Vectors that are null, empty, zero or not finite take no part; vectors of
    different lengths are not compared. Rows with a query's own id are not its
    neighbours, and a row that repeats appears once. Ties go to the smaller id.
    Of many equal vectors, only the k+1 smallest ids can rank, so only those are
    candidates. An empty table gives no rows.
    """
    length = F.size("vector")
    clean = (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .filter(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
        .withColumn("asks", F.coalesce("asks", F.lit(False)))
        .distinct()
    )
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = clean.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    rows = candidates.select("vec_id", "vector", F.lit(False).alias("asks")).unionByName(clean.filter("asks"))
    tie = F.pmod(F.xxhash64("vec_id", "curve"), F.lit(1 << TIE_BITS))
    keys = rows.withColumn("keys", _keys_column(F.col("vector"), curves, seed)).select(
        "vec_id", "vector", "asks", length.alias("length"), F.posexplode("keys").alias("curve", "key"),
    )
    keyed = durable(keys.withColumn("key", F.col("key") * (1 << TIE_BITS) + tie))

    reach = 2  # windows on either side
    most = max(1, round((2 * reach + 1) / share))
    steps = EDGE_STEPS * most
    edges = F.percentile_approx("key", [at / steps for at in range(1, steps + 1)], 100 * most)
    # a window holds several times k rows, so that the windows around a query never hold too few
    windows = F.greatest(F.lit(1), F.least(F.lit(most), F.floor(F.col("count") / (4 * k)))).cast("int")
    inner = F.slice(F.sequence(F.lit(1), F.col("windows")), F.lit(1), F.col("windows") - 1)
    bounds = (
        keyed.filter("not asks")
        .groupBy("length", "curve")
        .agg(F.count(F.lit(1)).alias("count"), edges.alias("edges"))
        .withColumn("windows", windows)
        # a large window is compared in parts
        .withColumn("parts", F.ceil(F.col("count") / (F.col("windows") * BLOCK_ROWS)))
        .withColumn("bounds", F.transform(inner, lambda at: F.get("edges", F.round(at * steps / F.col("windows")).cast("int") - 1)))
        .drop("count", "edges")
    )
    placed = keyed.join(bounds, ["length", "curve"]).withColumn(
        "window", F.size(F.filter("bounds", lambda bound: bound < F.col("key")))
    )
    own = placed.filter("not asks").withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.col("parts")))
    # near either end the windows shift inwards, so that every query sees as many
    last = F.greatest(F.lit(0), F.col("windows") - 2 * reach - 1)
    first = F.greatest(F.lit(0), F.least(F.col("window") - reach, last))
    around = F.explode(F.sequence(first, first + 2 * reach))
    asked = placed.filter("asks").withColumn("window", around)
    # many queries may lie at one place, so the busiest window decides how finely they are cut
    busiest = asked.groupBy("length", "curve", "window").count().agg(F.max("count")).first()[0] or 0
    query_parts = -(-busiest // BLOCK_QUERIES) or 1
    own = own.withColumn("query_part", every(query_parts))
    query_part = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(query_parts))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    asked = asked.withColumn("part", every_part).withColumn("query_part", query_part)
    columns = ["length", "curve", "window", "part", "query_part", "vec_id", "vector", "asks"]
    found = (
        own.select(columns)
        .unionByName(asked.select(columns))
        .groupBy("length", "curve", "window", "part", "query_part")
        .applyInPandas(_compare(k), "query_id long, vec_id long, score double")
    )
    return ranked(found, k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query among found rows (query_id, vec_id, score), repeats counted once."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    best = found.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k).distinct()
    return best.select("query_id", "rank", "vec_id", "score")
