"""Classification of riders as casual customers or subscribers based on trip features."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.base import LinearModel, StationTargetEncoder
from tripmart.models.features import (
    TRIP_INPUTS,
    is_customer,
    log_duration,
    route_features,
    time_of_week_features,
)
from tripmart.operators.marts import SIDES
from tripmart.schemas import TRIP_KEY, TRIP_KEY_SCHEMA
from tripmart.workspace import Workspace

USER_TYPES = ("Customer", "Subscriber")


class UserTypeClassifier(LinearModel):
    """A logistic regression on pace, time and station features. It uses no rider attributes."""

    prediction_columns = (
        f"{TRIP_KEY_SCHEMA}, user_type string, customer_probability double"
    )
    model_type = LogisticRegressionModel

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._stations = [StationTargetEncoder(spark, folder, side) for side in SIDES]

    def estimator(self) -> Estimator:
        return LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-3)

    def features(self) -> Mapping[str, Column]:
        station_features = {
            encoder.name: F.col(encoder.name) for encoder in self._stations
        }
        return {
            "log_duration": log_duration(),
            **route_features(),
            **time_of_week_features(),
            **station_features,
        }

    def fit(self, trips: DataFrame) -> bool:
        """Train on clean trips. Skip training and return False unless both user types are present."""
        label = is_customer().cast("double")
        customer_share = trips.agg(F.avg(label)).first()[0]
        if customer_share in (None, 0.0, 1.0):
            return False
        for encoder in self._stations:
            encoder.fit(trips, label - customer_share)
        self._fit(self._with_stations(trips), label)
        return True

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `customer_probability`."""
        probability = vector_to_array(F.col("probability"))[1].alias(
            "customer_probability"
        )
        return self._apply(self._with_stations(trips)).select(
            *trips.columns, probability
        )

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        is_training = F.col("start_date") < cutoff
        with Workspace(self.spark, "user-type") as workspace:
            labelled = trips.filter(F.col("user_type").isin(*USER_TYPES))
            trips = workspace.save(
                labelled.select(*TRIP_KEY, *TRIP_INPUTS, "user_type")
            )
            if not self.fit(trips.filter(is_training)):
                return self._no_predictions()
            grouped_predictions = self.predict(trips.filter(~is_training)).groupBy(
                *TRIP_KEY, "user_type"
            )
            holdout = self._keep(
                grouped_predictions.agg(
                    F.avg("customer_probability").alias("customer_probability")
                )
            )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="customer_probability"
        )
        auc = evaluator.evaluate(
            holdout.withColumn("label", is_customer().cast("double"))
        )
        self._report(holdout, "area under the ROC curve", F.lit(auc), F.lit(0.5))
        return holdout

    def _with_stations(self, trips: DataFrame) -> DataFrame:
        for encoder in self._stations:
            trips = encoder.add_to(trips)
        return trips
