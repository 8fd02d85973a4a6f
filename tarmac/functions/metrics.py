"""Classification metrics as column arithmetic over confusion cells.

Every metric here is computed from the four cells TN, FP, FN, TP of one
group, so reports need only one aggregate of the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0.0 when the denominator is 0 or missing."""
    return F.when(
        denominator.isNotNull() & (denominator != 0), numerator.cast("double") / denominator
    ).otherwise(F.lit(0.0))


def f1(precision: Column, recall: Column) -> Column:
    return safe_divide(2 * precision * recall, precision + recall)


def class_metrics(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[int, dict[str, Column]]:
    """Precision, recall, F1 and support of classes 0 and 1 (1 is positive)."""
    p1, r1 = safe_divide(tp, tp + fp), safe_divide(tp, tp + fn)
    p0, r0 = safe_divide(tn, tn + fn), safe_divide(tn, tn + fp)
    return {
        0: {"precision": p0, "recall": r0, "f1": f1(p0, r0), "support": tn + fp},
        1: {"precision": p1, "recall": r1, "f1": f1(p1, r1), "support": tp + fn},
    }


def macro_average(metrics: dict[int, dict[str, Column]]) -> dict[str, Column]:
    """Plain mean over both classes; F1 is the mean of the two F1 values."""
    return {m: (metrics[0][m] + metrics[1][m]) / 2.0 for m in ("precision", "recall", "f1")}


def weighted_average(metrics: dict[int, dict[str, Column]]) -> dict[str, Column]:
    """Mean over both classes weighted by support."""
    total = metrics[0]["support"] + metrics[1]["support"]
    out = {}
    for m in ("precision", "recall", "f1"):
        weighted = metrics[0][m] * metrics[0]["support"] + metrics[1][m] * metrics[1]["support"]
        out[m] = F.try_divide(weighted, total.cast("double"))
    return out
