"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips, parse_trips
from tripmart.operators.rides import get_distinct_rides
from tripmart.operators.stations import filter_valid_stock
from tripmart.sources.landing import select_trip_files
from tripmart.sources.tables import read_table, repartition_if_unsplittable

# Year partitions included in a full load.
LOAD_YEARS = range(2013, 2021)

# File name substring that identifies trip files in a data folder.
TRIP_FILE_PATTERN = "trips"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trips as raw strings."""
    return read_table(spark, data_dir, "trips")


def read_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trips for expensive per-row processing, repartitioning if the input is unsplittable."""
    return repartition_if_unsplittable(read_raw(spark, data_dir), "start_time")


def read_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged trips, keeping the raw strings alongside the typed columns."""
    return parse_trips(read_for_parsing(spark, data_dir), keep_text=True)


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the staged trips."""
    return clean_trips(read_for_parsing(spark, data_dir))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated clean trips with a positive duration."""
    return get_distinct_rides(read_clean(spark, data_dir))


def read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid midnight snapshots of dock and bike counts."""
    return filter_valid_stock(read_table(spark, data_dir, "station_stock"))


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed trip files included in a full load."""
    return select_trip_files(
        read_table(spark, data_dir, "trip_files"), LOAD_YEARS, TRIP_FILE_PATTERN
    )
