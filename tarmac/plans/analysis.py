"""The delay analysis: features → cleaning → keyed split → encoders → models → metrics.

:class:`DelayAnalysis` runs the whole analysis over any table of statistics
with canonical column names (the export, decoded messages or stored
records). The data-size gate runs first; the encoders are fitted once on
training rows; the three estimators share the persisted, encoded training
rows. Every result is a DataFrame: the driver only receives fitted models
and the gate's single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import encoding, evaluation, models
from tarmac.operators.features import clean_feature_rows, delay_features
from tarmac.operators.splitting import TEST, TRAIN, enforce_gate, hash_split, min_rows_gate
from tarmac.schema import CLASSIFIERS, MODEL_COLUMNS, VECTOR_SLOTS
from tarmac.session import run_dir

MODEL_NAMES = ("logistic_regression", "random_forest", "decision_tree_regression")


class DelayAnalysis:
    """Fit and evaluate the delay models on one statistics table."""

    def __init__(
        self,
        stats: DataFrame,
        *,
        seed: int = 42,
        train_fraction: float = 0.7,
        minimum_rows: int = 1000,
        slots: Sequence[str] = VECTOR_SLOTS,
        required: Sequence[str] = MODEL_COLUMNS,
        check_gate: bool = True,
        model_dir: str | None = None,
    ):
        self.features = delay_features(stats)
        self.seed = seed
        self.train_fraction = train_fraction
        self.minimum_rows = minimum_rows
        self.slots = list(slots)
        self.model_dir = model_dir or run_dir(stats.sparkSession, "models")
        self._models: dict[str, object] = {}
        self.clean = clean_feature_rows(self.features, columns=list(required))
        self.split = hash_split(self.clean, seed=seed, train_fraction=train_fraction)
        self.train = self.split.filter(F.col("split") == TRAIN)
        self.test = self.split.filter(F.col("split") == TEST)
        if check_gate:
            enforce_gate(self.gate)

    @cached_property
    def gate(self) -> DataFrame:
        return min_rows_gate(
            self.features, self.minimum_rows, seed=self.seed, train_fraction=self.train_fraction
        )

    @cached_property
    def encoders(self) -> PipelineModel:
        return models.fit_encoders(self.train, self.slots)

    @cached_property
    def encoded_train(self) -> DataFrame:
        return self.encoders.transform(self.train).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def encoded_test(self) -> DataFrame:
        return self.encoders.transform(self.test)

    def model(self, name: str):
        """Model ``name`` fitted on the encoded training rows (fitted on first use)."""
        if name not in self._models:
            fitted = models.ESTIMATORS[name]().fit(self.encoded_train)
            self._models[name] = models.saved_and_reloaded(fitted, f"{self.model_dir}/{name}")
        return self._models[name]

    def scored(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """Rows (default: encoded test rows) scored by model ``name``."""
        return self.model(name).transform(self.encoded_test if rows is None else rows)

    def scored_test(self, name: str) -> DataFrame:
        """Test rows kept by the encoders with the model's outputs as plain columns."""
        s = self.scored(name)
        if name in CLASSIFIERS:
            return s.select(
                "origin_airport", "time_label", "is_delayed",
                models.probability_of_delay().alias("probability"), "prediction",
            )
        return s.select("origin_airport", "time_label", "delay_minutes_target", "prediction")

    def scored_all(self) -> DataFrame:
        """Every kept clean row of both splits, scored by each model."""
        rows = self.encoders.transform(self.split)
        out = None
        for name in MODEL_NAMES:
            part = self.model(name).transform(rows).select(
                F.lit(name).alias("model"), "origin_airport", "time_label", "split", "prediction"
            )
            out = part if out is None else out.unionByName(part)
        return out

    @cached_property
    def measures(self) -> DataFrame:
        """One row with a struct of counts per model, from one pass over the test rows.

        The aggregate has no group keys, so a model without a scored test row
        has its zeros all the same. Its single row is kept on the driver.
        """
        return self._measured(MODEL_NAMES)

    def _measured(self, names: Sequence[str]) -> DataFrame:
        rows = self.encoded_test
        for name in names:
            rows = models.scored_as(self.model(name), rows, name)
        y, target = F.col("is_delayed"), F.col("delay_minutes_target")
        found = []
        for name in names:
            if name in CLASSIFIERS:
                found.append(F.struct(*evaluation.cell_counts(y, F.col(name))).alias(name))
            else:
                error = target - F.col(name)
                scored, root = F.count(error).alias("scored_rows"), F.sqrt(F.avg(error * error)).alias("rmse")
                found.append(F.struct(scored, root).alias(name))
        measured = rows.agg(*found)
        return measured.sparkSession.createDataFrame(measured.collect(), measured.schema)

    def _classifier_cells(self, names: Sequence[str] = CLASSIFIERS, measures: DataFrame | None = None) -> DataFrame:
        rows = [F.struct(F.lit(name).alias("model"), F.col(name).alias("cells")) for name in names]
        found = self.measures if measures is None else measures
        return found.select(F.inline(F.array(*rows))).select("model", "cells.*")

    def confusion_matrices(self) -> DataFrame:
        return evaluation.confusion_matrix(self._classifier_cells(), ["model"], with_rows=True)

    def classification_reports(self) -> DataFrame:
        return evaluation.classification_report(self._classifier_cells(), ["model"])

    def test_report(self) -> DataFrame:
        """One table for all models: five report rows per classifier and the regressor's rmse.

        Classes are supported by their scored test rows, all other rows by the test rows
        before encoding, so that rows with unseen categories show as the difference.
        """
        test_rows = F.lit(self.test.count()).cast("bigint")
        none = F.lit(None).cast("double")
        columns = ["model", "row_name", "precision", "recall", "f1", "rmse", "support"]
        classes = evaluation.classification_report(self._classifier_cells(), ["model"], test_rows).withColumn("rmse", none)
        name = "decision_tree_regression"
        regressor = self.measures.select(
            F.lit(name).alias("model"), F.lit("rmse").alias("row_name"), none.alias("precision"), none.alias("recall"),
            none.alias("f1"), f"{name}.rmse", test_rows.alias("support"),
        )
        return classes.select(columns).unionByName(regressor)

    def prediction_samples(self, n: int = 10) -> DataFrame:
        """The same ``n`` first scored test rows for each classifier, with actual and predicted delay."""
        order = ["origin_airport", F.asc_nulls_last("time_label"), "carrier_flight_id", "is_delayed"]
        rows = self.encoded_test.orderBy(*order).limit(n)
        out = None
        for name in CLASSIFIERS:
            part = self.scored(name, rows).select(
                F.lit(name).alias("model"), F.col("is_delayed").alias("actual"), F.col("prediction").alias("predicted"),
                (F.col("prediction") == F.col("is_delayed")).alias("correct"), "origin_airport", "time_label", "carrier_flight_id",
            )
            out = part if out is None else out.unionByName(part)
        return out

    def write_reports(self, names: Sequence[str] | None = None) -> str:
        """Writes the test reports of the named models (default: all); returns their folder.

        ``confusion_matrices`` and ``classification_reports`` hold the
        classifiers, ``rmse`` the regressor.
        """
        place = f"{self.model_dir}/reports"
        measures = self.measures if names is None else self._measured(names)
        names = names or MODEL_NAMES
        classifiers = [name for name in names if name in CLASSIFIERS]
        if classifiers:
            cells = self._classifier_cells(classifiers, measures)
            evaluation.confusion_matrix(cells, ["model"], with_rows=True).write.parquet(f"{place}/confusion_matrices")
            evaluation.classification_report(cells, ["model"]).write.parquet(f"{place}/classification_reports")
        for name in set(names) - set(classifiers):
            measures.select(F.lit(name).alias("model"), f"{name}.*").write.parquet(f"{place}/rmse")
        return place

    def summary(self) -> DataFrame:
        """Per model: test rows, scored rows, accuracy (classifiers), rmse (regressor)."""
        test_rows = F.lit(self.test.count()).cast("bigint").alias("test_rows")
        none = F.lit(None).cast("double")
        classifiers = self._classifier_cells().select(
            "model", test_rows, "scored_rows", evaluation.accuracy_column().alias("accuracy"), none.alias("rmse")
        )
        regressor = "decision_tree_regression"
        return classifiers.unionByName(
            self.measures.select(
                F.lit(regressor).alias("model"), test_rows, f"{regressor}.scored_rows", none.alias("accuracy"),
                f"{regressor}.rmse",
            )
        )

    def scaled_vectors(self) -> DataFrame:
        rows = self.encoders.transform(self.split)
        return rows.select("origin_airport", "time_label", "split", *models.as_arrays("raw_features", "features"))

    def scaler_statistics(self) -> DataFrame:
        indexer = self.encoders.stages[0]
        return encoding.scaler_statistics(indexer.transform(self.train), self.slots)

    def close(self) -> None:
        """Release the cached training rows; fitted models stay usable."""
        if "encoded_train" in self.__dict__:
            self.encoded_train.unpersist()

    def __enter__(self) -> "DelayAnalysis":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def analysis_without_leak(stats: DataFrame, **kwargs) -> DataFrame:
    """Both classifiers trained without ``avg_delay_per_flight``.

    Per model: scored test rows, the majority-class share among them, and
    accuracy. The label is a threshold on the left-out feature, so this shows
    how much skill remains without it.
    """
    slots = [s for s in VECTOR_SLOTS if s != "avg_delay_per_flight"]
    a = DelayAnalysis(stats, slots=slots, **kwargs)
    for name in CLASSIFIERS:
        a.model(name)
    a.close()
    out = None
    for name in CLASSIFIERS:
        s = a.scored(name)
        y = F.col("is_delayed")
        part = s.agg(
            F.count(F.lit(1)).alias("scored_rows"),
            F.count_if(y == 1).alias("_pos"),
            F.count_if(F.col("prediction") == y.cast("double")).alias("_ok"),
        ).select(
            F.lit(name).alias("model"),
            "scored_rows",
            F.try_divide(F.greatest("_pos", F.col("scored_rows") - F.col("_pos")).cast("double"), F.col("scored_rows")).alias("majority_share"),
            F.try_divide(F.col("_ok").cast("double"), F.col("scored_rows")).alias("accuracy"),
        )
        out = part if out is None else out.unionByName(part)
    return out
