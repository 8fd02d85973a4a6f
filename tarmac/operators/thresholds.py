"""How well logged probabilities rank delayed rows, and which threshold suits them best."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.evaluation import RUN_KEYS, distinct_scores
from tarmac.operators.ranking import running_totals
from tarmac.schema import CLASSIFIERS


def decision_threshold_by_run(scores: DataFrame) -> DataFrame:
    """Exact area under the ROC curve and the probability threshold with the best F1, per classifier run.

    Scores are counted per run and distinct probability, and the counts added up from
    the greatest probability down. These totals are the confusion matrix of every possible
    threshold. ``roc_auc`` is the share of pairs of a delayed and another row that are ranked
    rightly, equal probabilities counting half; it is null when a class is missing. Of
    thresholds that are equally good the greatest is given.
    """
    usable = scores.filter(
        F.col("model").isin(*CLASSIFIERS) & F.col("is_delayed").isin(0, 1)
        & F.col("probability").isNotNull() & ~F.isnan("probability")
    )
    levels = distinct_scores(usable, ["is_delayed", "probability"]).groupBy(*RUN_KEYS, "probability").agg(
        F.count_if(F.col("is_delayed") == 1).alias("delayed"), F.count_if(F.col("is_delayed") == 0).alias("other")
    )
    totals = running_totals(levels, RUN_KEYS, [F.desc("probability")], ["delayed", "other"])
    found, called = F.col("delayed_through"), F.col("delayed_through") + F.col("other_through")
    f1 = 2 * found / (called + F.col("delayed_total"))
    whole = lambda number: number.cast("decimal(19,0)")  # products outgrow 64 bits
    below = F.col("other_total") - F.col("other_through")
    right_twice = whole(F.col("delayed")) * whole(2 * below + F.col("other"))
    pairs = whole(F.first("delayed_total")) * whole(F.first("other_total"))
    runs = totals.groupBy(*RUN_KEYS).agg(
        F.sum(F.col("delayed") + F.col("other")).alias("scored_rows"),
        F.sum(right_twice).cast("double").alias("right_twice"),
        pairs.cast("double").alias("pairs"),
        F.max(F.struct(f1.alias("f1"), "probability")).alias("best"),
    )
    auc = F.when(F.col("pairs") > 0, F.col("right_twice") / F.col("pairs") / 2)
    return runs.select(
        *RUN_KEYS, "scored_rows", auc.alias("roc_auc"), F.col("best.probability").alias("best_threshold"),
        F.col("best.f1").alias("best_f1"),
    )


# A DuckDB statement over the score view; it states what the job above returns.
DECISION_THRESHOLD_BY_RUN_SQL = """
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, is_delayed AS y, probability AS p FROM delay_scores
  WHERE model IN ('logistic_regression', 'random_forest') AND is_delayed IN (0, 1)
    AND probability IS NOT NULL AND NOT isnan(probability)
), l AS (
  SELECT model, run_id, p, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY ALL
), c AS (
  SELECT *, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp, sum(pos) OVER run AS all_pos, sum(neg) OVER run AS all_neg
  FROM l WINDOW run AS (PARTITION BY model, run_id), down AS (PARTITION BY model, run_id ORDER BY p DESC)
), f AS (
  SELECT *, 2 * tp::DOUBLE / (tp + fp + all_pos) AS f1,
         row_number() OVER (PARTITION BY model, run_id ORDER BY 2 * tp::DOUBLE / (tp + fp + all_pos) DESC, p DESC) AS n
  FROM c
)
SELECT model, run_id, sum(pos + neg)::BIGINT AS scored_rows,
       CASE WHEN any_value(all_pos) > 0 AND any_value(all_neg) > 0
            THEN sum(pos * (all_neg - fp + neg / 2))::DOUBLE / any_value(all_pos * all_neg) END AS roc_auc,
       any_value(p) FILTER (WHERE n = 1) AS best_threshold, any_value(f1) FILTER (WHERE n = 1) AS best_f1
FROM f GROUP BY model, run_id
"""
