"""Fleet usage and service life metrics, computed from clean trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.geo import trip_distance_m
from tripmart.functions.measures import trip_count


def bike_mileage(trips: DataFrame) -> DataFrame:
    """Compute each bike's total straight-line distance and mean speed, for inspection planning.

    Trips with a non-positive duration or missing start or end coordinates are excluded from both metrics.
    """
    duration = F.col("trip_duration")
    distance_km = F.col("km")
    measured_hours = (
        F.sum(F.when(distance_km.isNotNull(), duration.cast("double"))) / 3600
    )
    return (
        trips.withColumn("km", F.when(duration > 0, trip_distance_m() / 1000))
        .groupBy("bike_id")
        .agg(
            trip_count(),
            F.count(distance_km).alias("measured_count"),
            F.coalesce(F.sum(distance_km), F.lit(0.0)).alias("total_km"),
            (F.sum(distance_km) / measured_hours).alias("mean_kmh"),
        )
    )


def fleet_cohorts(trips: DataFrame) -> DataFrame:
    """Group bikes into cohorts by first year of use and compute yearly active bikes, trips and retention."""
    cohort_size = F.max("active_bikes").over(Window.partitionBy("cohort_year"))
    return (
        trips.groupBy("bike_id", F.year("start_date").alias("trip_year"))
        .agg(trip_count())
        .withColumn(
            "cohort_year", F.min("trip_year").over(Window.partitionBy("bike_id"))
        )
        .groupBy("cohort_year", "trip_year")
        .agg(
            F.count("*").alias("active_bikes"), F.sum("trip_count").alias("trip_count")
        )
        .withColumn("active_share", F.col("active_bikes") / cohort_size)
    )
