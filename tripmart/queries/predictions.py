"""Queries that train a model on earlier trips and return its predictions for the final holdout year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.birth_year import BirthYearModel
from tripmart.models.destinations import DestinationModel
from tripmart.models.duration import TripDurationModel
from tripmart.models.forecasts import DailyRidershipForecast, StationDemandForecast
from tripmart.models.station_profiles import cluster_stations
from tripmart.models.user_type import UserTypeClassifier
from tripmart.queries.inputs import read_clean
from tripmart.sources.tables import read_table
from tripmart.workspace import generate_temp_path

HOLDOUT_START_DATE = date(2019, 6, 1)
FIRST_HOLDOUT_MONDAY = date(2019, 6, 3)


def forecast_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual trip count and one-day-ahead forecast for each holdout day."""
    model = DailyRidershipForecast(
        spark,
        generate_temp_path(spark, "model"),
        read_table(spark, data_dir, "calendar_days"),
    )
    return model.backtest(read_clean(spark, data_dir), HOLDOUT_START_DATE)


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual departures and the one-week-ahead forecast for each station and holdout week."""
    model = StationDemandForecast(spark, generate_temp_path(spark, "model"))
    return model.backtest(read_clean(spark, data_dir), FIRST_HOLDOUT_MONDAY)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each holdout trip."""
    return TripDurationModel(spark, generate_temp_path(spark, "model")).backtest(
        read_clean(spark, data_dir), HOLDOUT_START_DATE
    )


def classify_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout trip was taken by a casual customer."""
    return UserTypeClassifier(spark, generate_temp_path(spark, "model")).backtest(
        read_clean(spark, data_dir), HOLDOUT_START_DATE
    )


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five destinations from each station, before and after noon."""
    return DestinationModel(spark, generate_temp_path(spark, "model")).backtest(
        read_clean(spark, data_dir), HOLDOUT_START_DATE
    )


def impute_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rider's birth year for trips without a valid one and for all holdout trips."""
    return BirthYearModel(spark, generate_temp_path(spark, "model")).backtest(
        read_clean(spark, data_dir), HOLDOUT_START_DATE
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly departure profile."""
    return cluster_stations(
        read_clean(spark, data_dir), generate_temp_path(spark, "model")
    )
