"""Trip duration prediction from features available at the start of a trip."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.base import LinearModel
from tripmart.models.features import (
    TRIP_INPUTS,
    clamp,
    is_customer,
    log_duration,
    route_features,
    time_of_week_features,
)
from tripmart.schemas import TRIP_KEY, TRIP_KEY_SCHEMA
from tripmart.workspace import Workspace


class TripDurationModel(LinearModel):
    """Regresses log duration on distance, time and rider features, so errors are relative.

    It uses coordinates rather than station ids, so new stations have no cold-start problem.
    """

    prediction_columns = (
        f"{TRIP_KEY_SCHEMA}, user_type string, predicted_seconds double"
    )

    def features(self) -> Mapping[str, Column]:
        route, age = route_features(), F.col("rider_age")
        return {
            **route,
            **time_of_week_features(),
            "customer": is_customer(),
            "customer_log_km": F.when(is_customer(), route["log_km"]),
            "years_over_40": F.when(age.between(2, 100), age - 40),
        }

    def fit(self, trips: DataFrame) -> None:
        """Train on clean trips with a positive duration."""
        self._fit(trips, log_duration())

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_seconds`."""
        seconds = F.exp(clamp(F.col("prediction"), 0, 12))
        return self._apply(trips).select(
            *trips.columns, seconds.alias("predicted_seconds")
        )

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        is_training = F.col("start_date") < cutoff
        actual = F.col("trip_duration")
        with Workspace(self.spark, "duration") as workspace:
            trips = workspace.save(
                trips.filter(actual > 0).select(
                    *TRIP_KEY, *TRIP_INPUTS, "user_type", "rider_age"
                )
            )
            median = (
                trips.filter(is_training)
                .agg(F.percentile_approx(actual, 0.5))
                .first()[0]
            )
            if median is None:
                return self._no_predictions()
            self.fit(trips.filter(is_training))
            grouped_predictions = self.predict(trips.filter(~is_training)).groupBy(
                *TRIP_KEY, "user_type"
            )
            holdout = self._keep(
                grouped_predictions.agg(
                    F.avg("predicted_seconds").alias("predicted_seconds")
                )
            )
        errors = (
            F.avg(F.abs(F.log(predicted / actual)))
            for predicted in (F.col("predicted_seconds"), F.lit(median))
        )
        self._report(holdout, "mean absolute log error", *errors)
        return holdout
