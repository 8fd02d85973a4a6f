"""Rows of vectors as matrices, and the best rows of a score matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a non-null, non-empty vector without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pd.Series, dtype: type = np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(dtype) if len(vectors) else np.empty((0, 0), dtype)


def at_least_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Mask of the entries not below the k-th largest of their row; ties at that place all stay."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    return scores >= np.partition(scores, -k, axis=1)[:, [-k]]


def best_rows(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k best entries (query_id, vec_id, score) of each query; ties go to the smaller id, repeats count once."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    repeats = (queries[1:] == queries[:-1]) & (ids[1:] == ids[:-1]) & (scores[1:] == scores[:-1])
    once = np.r_[np.ones(min(1, len(queries)), dtype=bool), ~repeats]
    queries, ids, scores = queries[once], ids[once], scores[once]
    starts = np.flatnonzero(np.r_[True, queries[1:] != queries[:-1]]) if len(queries) else np.empty(0, int)
    place = np.arange(len(queries)) - np.repeat(starts, np.diff(np.r_[starts, len(queries)]))
    keep = place < k
    return pd.DataFrame({"query_id": queries[keep], "vec_id": ids[keep], "score": scores[keep]})


def every(count: int) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
