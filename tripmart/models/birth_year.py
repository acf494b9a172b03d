"""Imputation of unknown or implausible birth years."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.base import LinearModel, StationTargetEncoder
from tripmart.models.features import (
    TRIP_INPUTS,
    clamp,
    is_customer,
    log_duration,
    route_features,
    time_of_week_features,
)
from tripmart.operators.cleaning import DEFAULT_RULES
from tripmart.workspace import Workspace

_YOUNGEST, _OLDEST = 2, 100
_RIDER_KEY = ("bike_id", "start_ts", "start_station_id", "birth_year")


class BirthYearModel(LinearModel):
    """Regresses the rider's age at the time of the trip on station, time and pace, then derives the birth year."""

    prediction_columns = (
        "bike_id bigint, start_ts timestamp_ntz, start_station_id bigint, birth_year int, "
        "is_usable boolean, estimated_birth_year double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of_year: int = DEFAULT_RULES.as_of_year,
    ) -> None:
        super().__init__(spark, folder)
        self._plausible_years = (as_of_year - _OLDEST, as_of_year - _YOUNGEST)
        self._stations = StationTargetEncoder(spark, folder, "start")

    def is_usable(self) -> Column:
        """Return true if the birth year is plausible and is not the placeholder for unknown values."""
        return F.col("birth_year").between(*self._plausible_years)

    def features(self) -> Mapping[str, Column]:
        rider_features = {
            "customer": is_customer(),
            "log_duration": log_duration(),
            "station": F.col(self._stations.name),
        }
        return {**rider_features, **route_features(), **time_of_week_features()}

    def fit(self, trips: DataFrame) -> None:
        """Train on clean trips with a usable birth year."""
        age = clamp(F.year("start_date") - F.col("birth_year"), 0, _OLDEST)
        self._stations.fit(trips, age - trips.agg(F.avg(age)).first()[0])
        self._fit(self._stations.add_to(trips), age)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `estimated_birth_year`."""
        year = clamp(F.year("start_date") - F.col("prediction"), *self._plausible_years)
        return self._apply(self._stations.add_to(trips)).select(
            *trips.columns, year.alias("estimated_birth_year")
        )

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        """Estimate birth years for all trips from `cutoff` onward and for earlier trips without a usable one."""
        is_training = F.col("is_usable") & (F.col("start_date") < cutoff)
        input_columns = (
            *_RIDER_KEY,
            *TRIP_INPUTS,
            "trip_duration",
            "user_type",
            self.is_usable().alias("is_usable"),
        )
        with Workspace(self.spark, "birth-year") as workspace:
            trips = workspace.save(trips.select(*input_columns))
            median = (
                trips.filter(is_training)
                .agg(F.percentile_approx("birth_year", 0.5))
                .first()[0]
            )
            if median is None:
                return self._no_predictions()
            self.fit(trips.filter(is_training))
            grouped_predictions = self.predict(trips.filter(~is_training)).groupBy(
                *_RIDER_KEY, "is_usable"
            )
            estimates = self._keep(
                grouped_predictions.agg(
                    F.avg("estimated_birth_year").alias("estimated_birth_year")
                )
            )
        prediction_exprs = (F.col("estimated_birth_year"), F.lit(median))
        errors = (
            F.avg(F.abs(predicted - F.col("birth_year")))
            for predicted in prediction_exprs
        )
        self._report(estimates.filter("is_usable"), "mean absolute error", *errors)
        return estimates
