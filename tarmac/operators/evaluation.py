"""Evaluation of scored rows: confusion matrices, reports and errors.

All classifier metrics derive from one aggregate, the confusion cells of each
group (a logged run, or a model of the analysis). That aggregate runs with a
map-side partial step, so a group holding a large share of the rows is
combined on every executor before the small final shuffle. Reports are
unpivoted from the single row per group with ``inline``; nothing is
collected to the driver.

Logged scores (``delay_scores``) may repeat a score under the same
``score_id``; such copies are identical, so they are removed with a
``distinct`` over the few projected columns, keyed by ``score_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import metrics as M
from tarmac.operators.ranking import top_k_per_group
from tarmac.schema import CLASSIFIERS, REGRESSORS

RUN_KEYS = ["model", "run_id"]
REPORT_ROWS = ["0", "1", "accuracy", "macro avg", "weighted avg"]


def predicted_class(prediction: Column) -> Column:
    """Class 1 only when the prediction equals 1.0, else class 0."""
    return F.when(prediction == 1.0, F.lit(1)).otherwise(F.lit(0))


def confusion_cells(
    scored: DataFrame,
    group_cols: Sequence[str],
    label: str = "is_delayed",
    prediction: str = "prediction",
) -> DataFrame:
    """Per group: scored rows, correct rows and the cells TN, FP, FN, TP."""
    return scored.groupBy(*group_cols).agg(*cell_counts(F.col(label), F.col(prediction)))


def cell_counts(y: Column, prediction: Column) -> list[Column]:
    """The aggregates of ``confusion_cells`` for one label and one prediction column."""
    p = predicted_class(prediction)
    return [
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(p == y).alias("correct_rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]


def _cells() -> tuple[Column, Column, Column, Column]:
    return F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")


def accuracy_column() -> Column:
    return F.try_divide(F.col("correct_rows").cast("double"), F.col("scored_rows"))


def confusion_matrix(cells: DataFrame, group_cols: Sequence[str], with_rows: bool = False) -> DataFrame:
    """Two rows per group, actual 0 and actual 1, split by predicted class."""
    def row(actual: int, p0: str, p1: str) -> Column:
        fields = [F.lit(actual).alias("actual")]
        if with_rows:
            fields.append((F.col(p0) + F.col(p1)).alias("actual_rows"))
        fields += [F.col(p0).alias("predicted_0"), F.col(p1).alias("predicted_1")]
        return F.struct(*fields)

    return cells.select(*group_cols, F.inline(F.array(row(0, "tn", "fp"), row(1, "fn", "tp"))))


def class_metrics(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1 per group."""
    m = M.class_metrics(*_cells())

    def row(cls: int) -> Column:
        return F.struct(
            F.lit(cls).alias("class_label"),
            m[cls]["precision"].alias("precision"),
            m[cls]["recall"].alias("recall"),
            m[cls]["f1"].alias("f1"),
            m[cls]["support"].alias("support"),
        )

    return cells.select(*group_cols, F.inline(F.array(row(0), row(1))))


def macro_average(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    avg = M.macro_average(M.class_metrics(*_cells()))
    return cells.select(*group_cols, *[avg[k].alias(k) for k in ("precision", "recall", "f1")])


def weighted_average(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    avg = M.weighted_average(M.class_metrics(*_cells()))
    return cells.select(*group_cols, *[avg[k].alias(k) for k in ("precision", "recall", "f1")])


def classification_report(cells: DataFrame, group_cols: Sequence[str], total: Column | None = None) -> DataFrame:
    """Five rows per group: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.

    The accuracy row carries the accuracy in the F1 column with 0 precision
    and recall; the three summary rows give ``total`` as support, by default all
    scored rows.
    """
    m = M.class_metrics(*_cells())
    macro, weighted = M.macro_average(m), M.weighted_average(m)
    total = F.col("scored_rows") if total is None else total

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = [
        row("0", m[0]["precision"], m[0]["recall"], m[0]["f1"], m[0]["support"]),
        row("1", m[1]["precision"], m[1]["recall"], m[1]["f1"], m[1]["support"]),
        row("accuracy", F.lit(0.0), F.lit(0.0), accuracy_column(), total),
        row("macro avg", macro["precision"], macro["recall"], macro["f1"], total),
        row("weighted avg", weighted["precision"], weighted["recall"], weighted["f1"], total),
    ]
    return cells.select(*group_cols, F.inline(F.array(*rows)))


def rmse(scored: DataFrame, group_cols: Sequence[str], label: str, prediction: str = "prediction") -> DataFrame:
    """Rows and root mean squared error per group, over rows with both values."""
    err = F.col(label) - F.col(prediction)
    usable = scored.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return usable.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


# ---- logged scores -------------------------------------------------------

def distinct_scores(scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Logged scores with copies (same ``score_id``) counted once."""
    return scores.select(*RUN_KEYS, "score_id", *columns).distinct()


def classifier_scores(scores: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct classifier scores with both label and prediction present."""
    usable = scores.filter(
        F.col("model").isin(*CLASSIFIERS)
        & F.col("is_delayed").isNotNull()
        & F.col("prediction").isNotNull()
    )
    return distinct_scores(usable, ["is_delayed", "prediction", *extra])


def run_cells(scores: DataFrame) -> DataFrame:
    """Confusion cells of every classifier run with at least one usable row."""
    return confusion_cells(classifier_scores(scores), RUN_KEYS)


def accuracy_by_month(scores: DataFrame) -> DataFrame:
    """Accuracy and delayed share of each classifier run per report month.

    Shows whether a model degrades on some months. Distinct usable scores
    are grouped by run and ``time_label`` (NULL labels form their own group)
    in one aggregate.
    """
    rows = classifier_scores(scores, ["time_label"])
    p, y = predicted_class(F.col("prediction")), F.col("is_delayed")
    return rows.groupBy(*RUN_KEYS, "time_label").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        (F.count_if(p == y) / F.count(F.lit(1))).alias("accuracy"),
        (F.count_if(y == 1) / F.count(F.lit(1))).alias("delayed_share"),
    )


def accuracy_by_run(scores: DataFrame) -> DataFrame:
    return run_cells(scores).select(*RUN_KEYS, "scored_rows", accuracy_column().alias("accuracy"))


def rmse_by_run(scores: DataFrame) -> DataFrame:
    regs = scores.filter(F.col("model").isin(*REGRESSORS))
    return rmse(distinct_scores(regs, ["delay_minutes_target", "prediction"]), RUN_KEYS, "delay_minutes_target")


def prediction_sample(scores: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct scores of each classifier run in a fixed order.

    Order is origin_airport, then time_label (nulls last), then score_id,
    text in code-point order. Copies of a score are removed after the
    per-run limit, so only the few surviving rows are deduplicated.
    """
    rows = scores.filter(
        F.col("model").isin(*CLASSIFIERS)
        & F.col("is_delayed").isNotNull()
        & F.col("prediction").isNotNull()
    ).select(*RUN_KEYS, "score_id", "is_delayed", "prediction", "origin_airport", "carrier_flight_id", "time_label")
    order = [
        F.col("origin_airport").asc_nulls_first(),
        F.col("time_label").asc_nulls_last(),
        F.col("score_id").asc(),
    ]
    top = top_k_per_group(rows, RUN_KEYS, order, n)
    return top.select(
        *RUN_KEYS,
        "score_id",
        F.col("is_delayed").alias("actual"),
        F.col("prediction").alias("predicted"),
        (predicted_class(F.col("prediction")) == F.col("is_delayed")).alias("correct"),
        "origin_airport",
        "carrier_flight_id",
    )


def model_scoreboard(scores: DataFrame) -> DataFrame:
    """One line per logged run: rows scored and its headline metrics.

    Classifier and regressor rows are reduced by the same single aggregate
    after the copies are removed.
    """
    rows = distinct_scores(scores, ["is_delayed", "prediction", "delay_minutes_target"])
    model, y, pred, target = F.col("model"), F.col("is_delayed"), F.col("prediction"), F.col("delay_minutes_target")
    cls_ok = model.isin(*CLASSIFIERS) & y.isNotNull() & pred.isNotNull()
    reg_ok = model.isin(*REGRESSORS) & target.isNotNull() & pred.isNotNull()
    p = predicted_class(pred)
    err = target - pred
    agg = rows.groupBy(*RUN_KEYS).agg(
        F.count_if(cls_ok).alias("cls_rows"),
        F.count_if(cls_ok & (p == y)).alias("correct_rows"),
        F.count_if(cls_ok & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(cls_ok & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(cls_ok & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(cls_ok & (y == 1) & (p == 1)).alias("tp"),
        F.count_if(reg_ok).alias("reg_rows"),
        F.sum(F.when(reg_ok, err * err)).alias("sse"),
    )
    m = M.class_metrics(*_cells())
    macro, weighted = M.macro_average(m), M.weighted_average(m)
    is_cls, is_reg = model.isin(*CLASSIFIERS), model.isin(*REGRESSORS)
    scored = F.when(is_cls, F.col("cls_rows")).when(is_reg, F.col("reg_rows")).otherwise(F.lit(0))
    has_cls = is_cls & (F.col("cls_rows") > 0)
    return agg.select(
        *RUN_KEYS,
        scored.cast("bigint").alias("scored_rows"),
        F.when(has_cls, F.col("correct_rows") / F.col("cls_rows")).alias("accuracy"),
        F.when(has_cls, macro["f1"]).alias("macro_f1"),
        F.when(has_cls, weighted["f1"]).alias("weighted_f1"),
        F.when(is_reg & (F.col("reg_rows") > 0), F.sqrt(F.col("sse") / F.col("reg_rows"))).alias("rmse"),
    )




def calibration_by_run(scores: DataFrame, buckets: int = 10) -> DataFrame:
    """Predicted probability against the observed delay rate, per classifier run.

    Distinct scores with a 0/1 label and a probability fall into ``buckets``
    equal-width probability bins (a probability of 1.0 joins the top bin).
    Per run and bin: rows, mean predicted probability and the share actually
    delayed. A well calibrated model has the two close in every bin. One
    aggregate with a map-side partial step, so a hot run is combined early.
    """
    usable = scores.filter(
        F.col("model").isin(*CLASSIFIERS)
        & F.col("is_delayed").isin(0, 1)
        & F.col("probability").isNotNull()
        & ~F.isnan("probability")
    )
    rows = distinct_scores(usable, ["is_delayed", "probability"])
    bucket = F.least(F.floor(F.col("probability") * buckets), F.lit(buckets - 1)).cast("int")
    return rows.groupBy(*RUN_KEYS, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("is_delayed").cast("double")).alias("delayed_share"),
    )


# ---- DuckDB statements over the score table; they state what the jobs above return.

def _sql_safe(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN ({a})::DOUBLE / ({b}) ELSE 0.0 END)"


def _sql_class_metrics() -> dict[str, str]:
    p1, r1 = _sql_safe("tp", "tp + fp"), _sql_safe("tp", "tp + fn")
    p0, r0 = _sql_safe("tn", "tn + fn"), _sql_safe("tn", "tn + fp")
    return {
        "p0": p0, "r0": r0, "f0": _sql_safe(f"2 * {p0} * {r0}", f"{p0} + {r0}"), "s0": "(tn + fp)",
        "p1": p1, "r1": r1, "f1": _sql_safe(f"2 * {p1} * {r1}", f"{p1} + {r1}"), "s1": "(tp + fn)",
    }


_M = _sql_class_metrics()
_CLS = "('logistic_regression', 'random_forest')"

RUN_CELLS_SQL = f"""
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, is_delayed, prediction
  FROM delay_scores
  WHERE model IN {_CLS} AND is_delayed IS NOT NULL AND prediction IS NOT NULL
)
SELECT model, run_id, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE (CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) = is_delayed)::BIGINT AS ok,
       count(*) FILTER (WHERE is_delayed = 0 AND NOT prediction = 1.0)::BIGINT AS tn,
       count(*) FILTER (WHERE is_delayed = 0 AND prediction = 1.0)::BIGINT AS fp,
       count(*) FILTER (WHERE is_delayed = 1 AND NOT prediction = 1.0)::BIGINT AS fn,
       count(*) FILTER (WHERE is_delayed = 1 AND prediction = 1.0)::BIGINT AS tp
FROM s GROUP BY model, run_id
"""

ACCURACY_BY_RUN_SQL = f"SELECT model, run_id, n AS scored_rows, ok::DOUBLE / n AS accuracy FROM ({RUN_CELLS_SQL}) c"

CONFUSION_MATRIX_BY_RUN_SQL = f"""
SELECT model, run_id, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM ({RUN_CELLS_SQL}) c
UNION ALL
SELECT model, run_id, 1 AS actual, fn AS predicted_0, tp AS predicted_1 FROM ({RUN_CELLS_SQL}) c
"""

CLASS_METRICS_BY_RUN_SQL = f"""
SELECT model, run_id, 0 AS class_label, {_M['p0']} AS precision, {_M['r0']} AS recall, {_M['f0']} AS f1,
       {_M['s0']}::BIGINT AS support FROM ({RUN_CELLS_SQL}) c
UNION ALL
SELECT model, run_id, 1 AS class_label, {_M['p1']} AS precision, {_M['r1']} AS recall, {_M['f1']} AS f1,
       {_M['s1']}::BIGINT AS support FROM ({RUN_CELLS_SQL}) c
"""

MACRO_AVERAGE_BY_RUN_SQL = f"""
SELECT model, run_id, ({_M['p0']} + {_M['p1']}) / 2 AS precision, ({_M['r0']} + {_M['r1']}) / 2 AS recall,
       ({_M['f0']} + {_M['f1']}) / 2 AS f1
FROM ({RUN_CELLS_SQL}) c
"""

WEIGHTED_AVERAGE_BY_RUN_SQL = f"""
SELECT model, run_id,
       ({_M['p0']} * {_M['s0']} + {_M['p1']} * {_M['s1']}) / ({_M['s0']} + {_M['s1']}) AS precision,
       ({_M['r0']} * {_M['s0']} + {_M['r1']} * {_M['s1']}) / ({_M['s0']} + {_M['s1']}) AS recall,
       ({_M['f0']} * {_M['s0']} + {_M['f1']} * {_M['s1']}) / ({_M['s0']} + {_M['s1']}) AS f1
FROM ({RUN_CELLS_SQL}) c
"""

CLASSIFICATION_REPORT_BY_RUN_SQL = f"""
SELECT model, run_id, '0' AS row_name, precision, recall, f1, support FROM ({CLASS_METRICS_BY_RUN_SQL}) m WHERE class_label = 0
UNION ALL
SELECT model, run_id, '1', precision, recall, f1, support FROM ({CLASS_METRICS_BY_RUN_SQL}) m WHERE class_label = 1
UNION ALL
SELECT model, run_id, 'accuracy', 0.0, 0.0, ok::DOUBLE / n, n FROM ({RUN_CELLS_SQL}) c
UNION ALL
SELECT a.model, a.run_id, 'macro avg', a.precision, a.recall, a.f1, c.n
FROM ({MACRO_AVERAGE_BY_RUN_SQL}) a JOIN ({RUN_CELLS_SQL}) c USING (model, run_id)
UNION ALL
SELECT a.model, a.run_id, 'weighted avg', a.precision, a.recall, a.f1, c.n
FROM ({WEIGHTED_AVERAGE_BY_RUN_SQL}) a JOIN ({RUN_CELLS_SQL}) c USING (model, run_id)
"""

RMSE_BY_RUN_SQL = """
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, delay_minutes_target, prediction
  FROM delay_scores
  WHERE model = 'decision_tree_regression'
    AND delay_minutes_target IS NOT NULL AND prediction IS NOT NULL
)
SELECT model, run_id, count(*)::BIGINT AS scored_rows,
       sqrt(avg((delay_minutes_target - prediction) * (delay_minutes_target - prediction))) AS rmse
FROM s GROUP BY model, run_id
"""

PREDICTION_SAMPLE_SQL = f"""
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, is_delayed, prediction, origin_airport, carrier_flight_id, time_label
  FROM delay_scores
  WHERE model IN {_CLS} AND is_delayed IS NOT NULL AND prediction IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY model, run_id
                               ORDER BY origin_airport NULLS FIRST, time_label NULLS LAST, score_id) AS rn
  FROM s
)
SELECT model, run_id, score_id, is_delayed AS actual, prediction AS predicted,
       (CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) = is_delayed AS correct,
       origin_airport, carrier_flight_id
FROM r WHERE rn <= 10
"""

MODEL_SCOREBOARD_SQL = f"""
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, is_delayed, prediction, delay_minutes_target FROM delay_scores
), c AS (
  SELECT model, run_id,
    count(*) FILTER (WHERE model IN {_CLS} AND is_delayed IS NOT NULL AND prediction IS NOT NULL)::BIGINT AS cn,
    count(*) FILTER (WHERE model IN {_CLS} AND is_delayed IS NOT NULL AND prediction IS NOT NULL
                     AND (CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) = is_delayed)::BIGINT AS ok,
    count(*) FILTER (WHERE model IN {_CLS} AND is_delayed = 0 AND prediction IS NOT NULL AND NOT prediction = 1.0)::BIGINT AS tn,
    count(*) FILTER (WHERE model IN {_CLS} AND is_delayed = 0 AND prediction = 1.0)::BIGINT AS fp,
    count(*) FILTER (WHERE model IN {_CLS} AND is_delayed = 1 AND prediction IS NOT NULL AND NOT prediction = 1.0)::BIGINT AS fn,
    count(*) FILTER (WHERE model IN {_CLS} AND is_delayed = 1 AND prediction = 1.0)::BIGINT AS tp,
    count(*) FILTER (WHERE model = 'decision_tree_regression' AND delay_minutes_target IS NOT NULL
                     AND prediction IS NOT NULL)::BIGINT AS rn,
    sum((delay_minutes_target - prediction) * (delay_minutes_target - prediction))
        FILTER (WHERE model = 'decision_tree_regression') AS sse
  FROM s GROUP BY model, run_id
)
SELECT model, run_id,
       (CASE WHEN model IN {_CLS} THEN cn WHEN model = 'decision_tree_regression' THEN rn ELSE 0 END)::BIGINT
           AS scored_rows,
       CASE WHEN model IN {_CLS} AND cn > 0 THEN ok::DOUBLE / cn END AS accuracy,
       CASE WHEN model IN {_CLS} AND cn > 0 THEN ({_M['f0']} + {_M['f1']}) / 2 END AS macro_f1,
       CASE WHEN model IN {_CLS} AND cn > 0
            THEN ({_M['f0']} * {_M['s0']} + {_M['f1']} * {_M['s1']}) / ({_M['s0']} + {_M['s1']}) END AS weighted_f1,
       CASE WHEN model = 'decision_tree_regression' AND rn > 0 THEN sqrt(sse / rn) END AS rmse
FROM c
"""

CALIBRATION_BY_RUN_SQL = f"""
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, is_delayed, probability
  FROM delay_scores
  WHERE model IN {_CLS} AND is_delayed IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)
)
SELECT model, run_id, least(floor(probability * 10), 9)::INTEGER AS bucket, count(*)::BIGINT AS scored_rows,
       avg(probability) AS mean_probability, avg(is_delayed::DOUBLE) AS delayed_share
FROM s GROUP BY ALL
"""

ACCURACY_BY_MONTH_SQL = f"""
WITH s AS (
  SELECT DISTINCT model, run_id, score_id, is_delayed, prediction, time_label
  FROM delay_scores
  WHERE model IN {_CLS} AND is_delayed IS NOT NULL AND prediction IS NOT NULL
)
SELECT model, run_id, time_label, count(*)::BIGINT AS scored_rows,
       count(*) FILTER (WHERE (CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) = is_delayed)::DOUBLE / count(*) AS accuracy,
       count(*) FILTER (WHERE is_delayed = 1)::DOUBLE / count(*) AS delayed_share
FROM s GROUP BY model, run_id, time_label
"""
