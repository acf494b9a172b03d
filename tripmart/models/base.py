"""Shared model components: persistence to a folder and backtesting on the trips after a cutoff date."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sinks.table import Table
from tripmart.sources.literal import create_literal_df

HOLDOUT_REPORT_SCHEMA = (
    "metric string, model_score double, baseline_score double, held_out_rows bigint"
)


class BacktestedModel(ABC):
    """A model saved under `folder`, along with the `predictions` and `report` of its latest backtest."""

    prediction_columns: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.predictions = Table(
            spark, f"{folder}/predictions", self.prediction_columns
        )
        self.report = Table(spark, f"{folder}/held_out_report", HOLDOUT_REPORT_SCHEMA)

    @abstractmethod
    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        """Train on the clean trips before `cutoff`, then save and return predictions for the holdout period.

        The result is empty if there is no training data.
        """

    def _keep(self, predictions: DataFrame) -> DataFrame:
        self.predictions.replace(predictions)
        return self.predictions.read()

    def _no_predictions(self) -> DataFrame:
        return self._keep(create_literal_df(self.spark, [], self.prediction_columns))

    def _report(
        self,
        holdout: DataFrame,
        metric: str,
        model_score: Column,
        baseline_score: Column,
    ) -> None:
        """Compute and save the scores of the model and a naive baseline on the holdout set."""
        scores = holdout.agg(F.lit(metric), model_score, baseline_score, F.count("*"))
        self.report.replace(scores.toDF(*self.report.struct.names))


class LinearModel(BacktestedModel):
    """A Spark ML linear model whose features are plain column expressions.

    Least squares is solved without iterating, regardless of row count. A new instance pointed at a trained
    model's folder can predict without retraining.
    """

    model_type: type = LinearRegressionModel

    @abstractmethod
    def features(self) -> Mapping[str, Column]:
        """Return the feature expressions by name. Nulls are treated as 0."""

    def estimator(self) -> Estimator:
        """Return the estimator. Light regularisation keeps the fit well defined for constant or collinear features."""
        return LinearRegression(solver="normal", regParam=1e-4)

    @cached_property
    def fitted(self) -> Model:
        return self._stored_model()

    @cached_property
    def _vector(self) -> Column:
        values = (
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in self.features().values()
        )
        return array_to_vector(F.array(*values)).alias("features")

    def _fit(self, df: DataFrame, label: Column) -> None:
        """Train and save the model, then reload it for prediction.

        A newly trained model has a summary that can reference the SparkSession. Both would be sent to tasks, and a
        session cannot be serialized once it has observed metrics, as every data load does. Reloading drops the summary.
        """
        model = self.estimator().fit(
            df.select(self._vector, label.cast("double").alias("label"))
        )
        model.write().overwrite().save(f"{self.folder}/model")
        self.fitted = self._stored_model()

    def _stored_model(self) -> Model:
        return self.model_type.load(f"{self.folder}/model")

    def _apply(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns, such as `prediction`, to `df`."""
        return self.fitted.transform(df.select("*", self._vector))


class StationTargetEncoder:
    """Target-encodes each station as the difference between its mean label and the global mean.

    Stations with few trips are smoothed toward zero, and unseen stations have no effect.
    """

    _PRIOR_TRIPS = 20

    def __init__(self, spark: SparkSession, folder: str, side: str) -> None:
        self.name = f"{side}_station_effect"
        self._station = f"{side}_station_id"
        self._table = Table(
            spark,
            f"{folder}/{self.name}s",
            f"{self._station} bigint, {self.name} double",
        )

    def fit(self, df: DataFrame, deviation: Column) -> None:
        """Fit the station effects from `deviation`, each row's label minus the global mean."""
        effect = F.sum(deviation) / (F.count("*") + self._PRIOR_TRIPS)
        self._table.replace(df.groupBy(self._station).agg(effect.alias(self.name)))

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add each row's station effect to `df` as the column `self.name`."""
        return df.join(self._table.read(), self._station, "left")
