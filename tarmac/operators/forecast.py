"""Forecast of next month's delays from the statistics of months before it.

Every airport-month with an average gives a forecast for the calendar month after
it. Its inputs are windows that end with the airport-month itself, so neither the
target month nor anything later can reach a forecast.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import DELAY_THRESHOLD_MINUTES
from tarmac.functions.months import month_label
from tarmac.operators.calendar import airport_months

INPUTS = ["now", "quarter", "year", "ever", "last_year", "delayed_share", "network", "season_sin", "season_cos"]


def forecast_rows(stats: DataFrame) -> DataFrame:
    """(airport_code, target, was_delayed, is_delayed, inputs...) per airport-month with an average.

    ``target`` is the number of the next month, ``was_delayed`` the label of the current one
    and ``is_delayed`` the outcome, null while it is unknown.
    """
    known = airport_months(stats).filter(F.col("average").isNotNull()).select("airport_code", "month", "average")
    known = known.withColumn("level", F.log1p(F.greatest("average", F.lit(0.0))))
    delayed = (F.col("average") > DELAY_THRESHOLD_MINUTES).cast("int")
    months = Window.partitionBy("airport_code").orderBy("month")
    over = lambda first, last: F.avg("level").over(months.rangeBetween(first, last))
    network = known.groupBy("month").agg(F.avg("level").alias("network"))  # one row per month of the calendar
    season = F.col("month") % 12 * (math.pi / 6)
    rows = known.select(
        "airport_code", "month", (F.col("month") + 1).alias("target"), delayed.alias("was_delayed"),
        F.max(delayed).over(months.rangeBetween(1, 1)).alias("is_delayed"),
        F.col("level").alias("now"), over(-2, 0).alias("quarter"), over(-11, 0).alias("year"),
        over(Window.unboundedPreceding, 0).alias("ever"),
        F.coalesce(over(-11, -11), over(-11, 0)).alias("last_year"),  # the target's month, a year before
        F.avg(delayed).over(months.rangeBetween(-11, 0)).alias("delayed_share"),
        F.sin(season).alias("season_sin"), F.cos(season).alias("season_cos"),
    )
    return rows.join(network, "month").drop("month")


def train(rows: DataFrame, before: int, path: str) -> PipelineModel | None:
    """Fits the model on known outcomes of target months before ``before``, saves it at ``path`` and loads the copy.

    Returns None when the outcomes do not hold both classes.
    """
    known = rows.filter((F.col("target") < before) & F.col("is_delayed").isNotNull())
    if known.select("is_delayed").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=INPUTS, outputCol="raw_inputs"),
        StandardScaler(inputCol="raw_inputs", outputCol="scaled_inputs", withMean=True),
        LogisticRegression(featuresCol="scaled_inputs", labelCol="is_delayed", probabilityCol="chances", maxIter=50, regParam=0.01),
    ]
    Pipeline(stages=stages).fit(known).write().save(path)
    return PipelineModel.load(path)


def forecasts(rows: DataFrame, model: PipelineModel | None, since: int) -> DataFrame:
    """Forecasts for target months from ``since`` on. Without a model, the current month's label is repeated."""
    wanted = rows.filter(F.col("target") >= since)
    if model is None:
        scored = wanted.withColumn("probability", F.col("was_delayed").cast("double"))
    else:
        scored = model.transform(wanted).withColumn("probability", vector_to_array("chances")[1])
    return scored.select(
        "airport_code", month_label(F.col("target")).alias("target_month"), "is_delayed", "probability",
        (F.col("probability") > 0.5).cast("double").alias("prediction"), "was_delayed",
    )


def skill(forecast: DataFrame) -> DataFrame:
    """Known outcomes, the share forecast rightly, and that of repeating the current month's label."""
    known = forecast.filter(F.col("is_delayed").isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.avg((F.col("prediction") == F.col("is_delayed")).cast("int")).alias("accuracy"),
        F.avg((F.col("was_delayed") == F.col("is_delayed")).cast("int")).alias("accuracy_of_repeating"),
    )
