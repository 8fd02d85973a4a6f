"""Encoders and estimators of the delay analysis (Spark MLlib).

The encoders (two string indexes, the vector assembler and the scaler) are
fitted once on training rows and shared by every estimator, instead of being
refitted inside each model's pipeline. Category indexes skip rows whose value
was never seen in training, so scoring can return fewer rows than it is
given. The scaler divides by the training sample standard deviation without
centring; a constant slot scales to 0. Category indexes are scaled too,
which strips their nominal metadata, so trees treat them as ordered numbers
and accept any number of categories.

Indexers keep their labels on the driver and broadcast them to tasks: their
size is the number of distinct airports and carrier lists, which
:func:`tarmac.operators.encoding.approx_category_cardinality` estimates before
fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame

from tarmac.schema import CATEGORY_COLUMNS, INDEX_COLUMNS, VECTOR_SLOTS

LABEL = "is_delayed"
TARGET = "delay_minutes_target"


def feature_pipeline(slots: Sequence[str] = VECTOR_SLOTS) -> Pipeline:
    """Index categories, assemble ``slots`` into ``raw_features``, scale into ``features``."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=CATEGORY_COLUMNS,
                outputCols=INDEX_COLUMNS,
                handleInvalid="skip",
                stringOrderType="frequencyDesc",
            ),
            VectorAssembler(inputCols=list(slots), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=False),
        ]
    )


def logistic_regression(max_iter: int = 10) -> LogisticRegression:
    """Binary logistic regression, unregularised, with intercept, threshold 0.5."""
    return LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter)


def random_forest(num_trees: int = 30, seed: int = 42) -> RandomForestClassifier:
    """Random forest of bootstrap trees, depth at most 5, 32 bins, Gini impurity."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=num_trees,
        seed=seed,
        maxDepth=5,
        maxBins=32,
        impurity="gini",
        bootstrap=True,
    )


def regression_tree(max_depth: int = 8, seed: int = 42) -> DecisionTreeRegressor:
    """Regression tree of total delay minutes, variance impurity, 32 bins."""
    return DecisionTreeRegressor(
        featuresCol="features", labelCol=TARGET, maxDepth=max_depth, maxBins=32, seed=seed
    )


ESTIMATORS = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "decision_tree_regression": regression_tree,
}


def probability_of_delay() -> Column:
    """Probability of class 1 from a classifier's ``probability`` vector."""
    return vector_to_array("probability").getItem(1)


def saved_and_reloaded(model, path: str):
    """Save ``model`` to shared storage and return the reloaded copy.

    The copy carries no training summary. A logistic regression summary
    holds the session, and tasks that score with the in-memory model would
    otherwise serialize the session with it; the saved model also lets later
    jobs and streams score without refitting.
    """
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_encoders(train: DataFrame, slots: Sequence[str] = VECTOR_SLOTS) -> PipelineModel:
    return feature_pipeline(slots).fit(train)


def as_arrays(*vectors: str) -> list[Column]:
    """Vector columns as ``array<double>`` columns of the same names."""
    return [vector_to_array(v).alias(v) for v in vectors]


def scored_as(model, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the model's prediction as column ``name``, so that several models can score in one pass."""
    renamed = {model.predictionCol: name}
    for extra in ("rawPredictionCol", "probabilityCol"):
        if model.hasParam(extra):
            renamed[model.getParam(extra)] = f"{name}_{extra}"
    return model.transform(rows, renamed)
