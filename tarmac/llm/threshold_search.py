"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of the partial scores of a few segments of the vector. If a
total reaches a cutoff, then at least one of the ``m`` partial scores reaches an
``m``-th of it. (The idea is that of Cao and Wang's TPUT for top-k sums over
distributed lists.) The search runs in three phases:

1. each block of rows gathers, per query and segment, the rows with the highest
   partial scores. The k-th best total among all of them is a safe cutoff: the
   true k best are no worse;
2. the cutoffs go back to the blocks, which collect every row with a partial
   score of at least an m-th of the cutoff;
3. the remaining partial scores of these rows are added, and their exact totals
   ranked.

Blocks of rows hold whole vectors, so the last phase fetches nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.curve_search import ranked
from tarmac.llm.vectors import at_least_best, best_rows, every, is_finite, matrix
from tarmac.session import durable

#: Rows and queries that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 10_000, 2_000

#: Segments of a vector.
SEGMENTS = 4

#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53

FOUND = "query_id long, vec_id long, score long"


def _partial_scores(q: np.ndarray, c: np.ndarray) -> list[np.ndarray]:
    """Integer scores of each segment, queries by rows; exact in every case that fits 64 bits."""
    parts = zip(np.array_split(q, SEGMENTS, axis=1), np.array_split(c, SEGMENTS, axis=1))
    small = float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < EXACT
    if small:  # floating point products are much faster, and exact for these
        return [(a.astype(float) @ b.astype(float).T).astype(np.int64) for a, b in parts]
    return [a @ b.T for a, b in parts]


def _sides(group: pd.DataFrame) -> tuple[pd.DataFrame, list[np.ndarray], np.ndarray, np.ndarray] | None:
    asked, others = group[group["asks"]], group[~group["asks"]]
    if asked.empty or others.empty:
        return None
    scores = _partial_scores(matrix(asked["vector"], np.int64), matrix(others["vector"], np.int64))
    q_ids, c_ids = asked["vec_id"].to_numpy(np.int64), others["vec_id"].to_numpy(np.int64)
    return asked, scores, q_ids, c_ids


def _chosen(mask: np.ndarray, scores: list[np.ndarray], q_ids: np.ndarray, c_ids: np.ndarray, k: int) -> pd.DataFrame:
    rows, columns = np.nonzero(mask & (q_ids[:, None] != c_ids[None, :]))
    return best_rows(q_ids[rows], c_ids[columns], sum(part[rows, columns] for part in scores), k)


def _nothing(k: int) -> pd.DataFrame:
    return best_rows(*(np.empty(0, np.int64) for _ in range(3)), k)


def _gather(k: int):
    """Phase 1: totals of the rows with the k+1 highest partial scores (one may be the query itself)."""

    def lists(group: pd.DataFrame) -> pd.DataFrame:
        if (sides := _sides(group)) is None:
            return _nothing(k)
        _, scores, q_ids, c_ids = sides
        seen = np.logical_or.reduce([at_least_best(part, k + 1) for part in scores])
        return _chosen(seen, scores, q_ids, c_ids, k)

    return lists


def _collect(k: int):
    """Phases 2 and 3: rows that can reach the cutoff, with exact totals."""

    def resolve(group: pd.DataFrame) -> pd.DataFrame:
        if (sides := _sides(group)) is None:
            return _nothing(k)
        asked, scores, q_ids, c_ids = sides
        # a query that has fewer than k others so far has no cutoff and takes all
        share = np.ceil(asked["cutoff"].to_numpy(float) / SEGMENTS)[:, None]
        enough = np.logical_or.reduce([part >= share for part in scores]) | np.isnan(share)
        return _chosen(enough, scores, q_ids, c_ids, k)

    return resolve


def highest_scores(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner products, exactly.

    ``vector_col`` holds arrays of whole numbers. Rows where ``is_query`` holds
    are compared with all others, in blocks. Vectors that are null, empty or hold
    nulls or non-finite numbers take no part; vectors of different lengths are
    not compared. Rows with a query's own id are not its neighbours, and a row
    that repeats appears once. Ties go to the smaller id. An empty table gives
    no rows.
    """
    clean = durable(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .filter(is_finite(F.col("vector")) & F.col("vec_id").isNotNull())
        .withColumn("length", F.size("vector"))
        .distinct()
    )
    counts = clean.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("asks"), 1)).alias("queries")).first()
    blocks = max(1, -(-counts["rows"] // BLOCK_ROWS))
    query_blocks = max(1, -(-counts["queries"] // BLOCK_QUERIES))
    number = F.xxhash64("vec_id", "vector")
    keys = ["length", "block", "query_block"]

    candidates = (
        clean.withColumn("asks", F.lit(False))
        .withColumn("cutoff", F.lit(None).cast("double"))
        .withColumn("block", F.pmod(number, F.lit(blocks)))
        .withColumn("query_block", every(query_blocks))
    )

    def compare(queries: DataFrame, how) -> DataFrame:
        asked = queries.withColumn("query_block", F.pmod(number, F.lit(query_blocks))).withColumn("block", every(blocks))
        return ranked(candidates.unionByName(asked).groupBy(*keys).applyInPandas(how(k), FOUND), k)

    queries = clean.filter("asks")
    gathered = compare(queries.withColumn("cutoff", F.lit(None).cast("double")), _gather)
    cutoffs = gathered.filter(F.col("rank") == k).groupBy("query_id").agg(F.min("score").cast("double").alias("cutoff"))
    known = queries.join(cutoffs, queries.vec_id == cutoffs.query_id, "left").drop("query_id")
    return compare(known, _collect)
