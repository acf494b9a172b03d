"""Approximate aggregations using data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import sketches
from tripmart.queries.inputs import read_clean
from tripmart.sinks.table import Table
from tripmart.workspace import generate_temp_path


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-bike sketch per start station and year, then merge the sketches into rollup estimates."""
    path = f"{generate_temp_path(spark, 'sketches')}/fleet_sketches"
    sketch_table = Table(
        spark, path, sketches.FLEET_SKETCH_SCHEMA, partition_by="batch_year"
    )
    sketch_table.replace(sketches.fleet_sketches(read_clean(spark, data_dir)))
    return sketches.estimate_active_fleet(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration, per start station and overall."""
    return sketches.compute_duration_quantiles(read_clean(spark, data_dir))


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of trips, with estimated counts."""
    return sketches.find_frequent_routes(read_clean(spark, data_dir))
