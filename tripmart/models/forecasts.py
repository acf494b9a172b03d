"""One-step-ahead demand forecasts. Each forecast uses only the counts from preceding periods."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.measures import trip_count
from tripmart.models.base import LinearModel
from tripmart.models.features import time_of_year_features
from tripmart.operators.ridership import aggregate_daily_ridership, with_calendar
from tripmart.operators.stations import is_known_station
from tripmart.workspace import Workspace


def _with_trailing_means(
    counts: DataFrame, window: WindowSpec, spans: Sequence[int]
) -> DataFrame:
    """Add `mean_<span>`, the mean `trip_count` of the `span` periods before each row."""
    means = {
        f"mean_{span}": F.avg("trip_count").over(window.rowsBetween(-span, -1))
        for span in spans
    }
    return counts.withColumns(means)


def _predicted_trips() -> Column:
    return F.greatest("prediction", F.lit(0.0)).alias("predicted_trips")


class DailyRidershipForecast(LinearModel):
    """Forecasts next-day trips from the 28-day trailing mean, scaled by weekday, holiday and seasonal factors.
    Shorter trailing means adjust the forecast and act as a proxy for the weather.
    """

    prediction_columns = "start_date date, trip_count bigint, predicted_trips double"

    def __init__(
        self, spark: SparkSession, folder: str, calendar_days: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._calendar_days = calendar_days

    def features(self) -> Mapping[str, Column]:
        day = F.col("start_date")
        factors = {
            f"weekday_{weekday}": (F.weekday(day) == weekday).cast("int")
            for weekday in range(7)
        }
        factors |= {
            "holiday": F.col("holiday_name").isNotNull().cast("int"),
            **time_of_year_features(day),
        }
        recent_means = {name: F.col(name) for name in ("mean_1", "mean_3", "mean_7")}
        return {
            name: factor * F.col("mean_28") for name, factor in factors.items()
        } | recent_means

    def fit(self, daily_counts: DataFrame) -> None:
        """Train on the `start_date` and `trip_count` of consecutive days."""
        self._fit(self._with_history(daily_counts), F.col("trip_count"))

    def predict(self, daily_counts: DataFrame) -> DataFrame:
        """Forecast each day in a consecutive series. To forecast the next day, add its date with a null count."""
        return self._apply(self._with_history(daily_counts)).select(
            *daily_counts.columns, _predicted_trips()
        )

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        is_training = F.col("start_date") < cutoff
        actual = F.col("trip_count")
        prev_week_count = F.lag(actual, 7, 0).over(Window.orderBy("start_date"))
        with Workspace(self.spark, "forecast") as workspace:
            daily_counts = workspace.save(
                aggregate_daily_ridership(trips).withColumn(
                    "week_before", prev_week_count
                )
            )
            if daily_counts.filter(is_training).isEmpty():
                return self._no_predictions()
            self.fit(daily_counts.filter(is_training))
            holdout = workspace.save(self.predict(daily_counts).filter(~is_training))
            errors = (
                F.avg(F.abs(F.col(name) - actual))
                for name in ("predicted_trips", "week_before")
            )
            self._report(holdout, "mean absolute error", *errors)
            return self._keep(holdout)

    def _with_history(self, daily_counts: DataFrame) -> DataFrame:
        history = _with_trailing_means(
            daily_counts, Window.orderBy("start_date"), (1, 3, 7, 28)
        )
        return with_calendar(history, self._calendar_days)


class StationDemandForecast(LinearModel):
    """Forecasts next-week departures per station from its trailing means, with a seasonal adjustment.

    A single model is pooled across all stations, so those with little history benefit from the others' data.
    """

    prediction_columns = "start_station_id bigint, week_start date, trip_count bigint, predicted_trips double"
    _SPANS = (1, 2, 4, 12, 52)

    def features(self) -> Mapping[str, Column]:
        means = {f"mean_{span}": F.col(f"mean_{span}") for span in self._SPANS}
        return means | {
            name: factor * F.col("mean_12")
            for name, factor in time_of_year_features(F.col("week_start")).items()
        }

    def fit(self, weekly_counts: DataFrame) -> None:
        """Train on each station's `trip_count` over consecutive weeks."""
        self._fit(self._with_history(weekly_counts), F.col("trip_count"))

    def predict(self, weekly_counts: DataFrame) -> DataFrame:
        """Forecast each station and week. To forecast the next week, add its rows with a null count."""
        return self._apply(self._with_history(weekly_counts)).select(
            *weekly_counts.columns,
            _predicted_trips(),
            F.col("mean_1").alias("week_before"),
        )

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        """Backtest only the stations with a departure before `cutoff`, which must be a Monday."""
        week = F.col("week_start")
        actual = F.col("trip_count")
        with Workspace(self.spark, "forecast") as workspace:
            counts = trips.groupBy(
                "start_station_id", F.trunc("start_date", "week").alias("week_start")
            )
            counts = workspace.save(counts.agg(trip_count()))
            weekly_counts = workspace.save(_fill_missing_weeks(counts, cutoff))
            if weekly_counts.isEmpty():
                return self._no_predictions()
            self.fit(weekly_counts.filter(week < cutoff))
            holdout = workspace.save(self.predict(weekly_counts).filter(week >= cutoff))
            errors = (
                F.sqrt(F.avg((F.col(name) - actual) ** 2))
                for name in ("predicted_trips", "week_before")
            )
            self._report(holdout, "root mean squared error", *errors)
            return self._keep(holdout)

    def _with_history(self, weekly_counts: DataFrame) -> DataFrame:
        return _with_trailing_means(
            weekly_counts,
            Window.partitionBy("start_station_id").orderBy("week_start"),
            self._SPANS,
        )


def _fill_missing_weeks(counts: DataFrame, opened_before: date) -> DataFrame:
    """Zero-fill each station's missing weeks, from its first week to the latest week across all stations."""
    last_week = F.lit(counts.agg(F.max("week_start")).first()[0]).cast("date")
    weeks = F.explode(F.sequence("first_week", last_week, F.expr("INTERVAL 7 DAYS")))
    return (
        counts.filter(
            is_known_station("start_station_id") & (F.col("week_start") < opened_before)
        )
        .groupBy("start_station_id")
        .agg(F.min("week_start").alias("first_week"))
        .select("start_station_id", weeks.alias("week_start"))
        .join(counts, ["start_station_id", "week_start"], "left")
        .fillna(0, ["trip_count"])
    )
