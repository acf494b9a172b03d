"""Aggregate tables for dashboards, computed from clean trips.

Marts are grouped by `batch_year`, the year of a trip's source folder, so each year can be reloaded
independently. `by_batch=False` aggregates across all years. Trips are not deduplicated.
With `tallied`, `trips` holds rows pre-aggregated by hour or rider demographics instead of individual trips.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripmart.functions.measures import (
    to_minutes,
    total_minutes,
    total_seconds,
    trip_count,
)
from tripmart.functions.riders import AGE_BRACKETS
from tripmart.functions.values import is_missing
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.operators.tally import (
    sum_preaggregated_minutes,
    sum_preaggregated_seconds,
    sum_preaggregated_trips,
)
from tripmart.schemas import STATION_KEY

Side = Literal["start", "end"]
SIDES: tuple[Side, Side] = ("start", "end")

_RIDER_DIMENSIONS = ("gender", "age_bracket", "user_type")

# Number of salt buckets used to spread each year's demographics grid across tasks.
_GRID_SALTS = 32


def _batch_keys(by_batch: bool) -> list[str]:
    return ["batch_year"] if by_batch else []


def _group_trips(trips: DataFrame, by_batch: bool, *keys: str) -> GroupedData:
    return trips.groupBy(*_batch_keys(by_batch), *keys)


def _usage_aggregates(in_seconds: bool, tallied: bool = False) -> list[Column]:
    if tallied:
        return [
            sum_preaggregated_trips(),
            sum_preaggregated_seconds() if in_seconds else sum_preaggregated_minutes(),
        ]
    return [trip_count(), total_seconds() if in_seconds else total_minutes()]


def date_span() -> list[Column]:
    """Return aggregate expressions for a group's `first_date` and `last_date`."""
    return [
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
    ]


def trips_daily(
    trips: DataFrame,
    *,
    by_batch: bool = True,
    in_seconds: bool = False,
    tallied: bool = False,
) -> DataFrame:
    """Aggregate trip count and duration per day, in minutes unless `in_seconds`. Days without trips are omitted."""
    return _group_trips(trips, by_batch, "start_date").agg(
        *_usage_aggregates(in_seconds, tallied)
    )


def trips_hourly(
    trips: DataFrame,
    *,
    by_batch: bool = True,
    in_seconds: bool = False,
    tallied: bool = False,
) -> DataFrame:
    """Aggregate trip count and duration per day and hour. Each trip is attributed entirely to its start hour."""
    return _group_trips(trips, by_batch, "start_date", "start_hour").agg(
        *_usage_aggregates(in_seconds, tallied)
    )


def start_station_daily(trips: DataFrame, *, by_batch: bool = True) -> DataFrame:
    """Count departures per day and station id."""
    return _group_trips(trips, by_batch, "start_date", "start_station_id").agg(
        trip_count()
    )


def start_station_daily_geo(trips: DataFrame, *, by_batch: bool = True) -> DataFrame:
    """Count departures per day, station id and coordinates, for maps."""
    return _group_trips(
        trips, by_batch, "start_date", "start_station_id", "start_lat", "start_lon"
    ).agg(trip_count())


def count_trips_by_demographics(
    trips: DataFrame, period: Sequence[str] = ("start_date",), *, tallied: bool = False
) -> DataFrame:
    """Count trips per year, `period`, gender, age bracket and user type. Combinations without trips are omitted."""
    return trips.groupBy("batch_year", *period, *_RIDER_DIMENSIONS).agg(
        sum_preaggregated_trips() if tallied else trip_count()
    )


def rider_demographics(
    trips: DataFrame,
    unfiltered_trips: DataFrame,
    period: Sequence[str] = ("start_date",),
    *,
    tallied: bool = False,
) -> DataFrame:
    """Expand `count_trips_by_demographics` into a dense, zero-filled grid so that charts have no gaps.

    Each year's genders and user types come from `unfiltered_trips`, the raw or parsed rows including those
    dropped by cleaning. A trip without an age bracket adds its date to the grid but is not counted.
    """
    counts = with_optimizer_barrier(
        count_trips_by_demographics(trips, period, tallied=tallied)
    )
    rider_attributes = with_optimizer_barrier(
        unfiltered_trips.select("batch_year", "gender", "user_type").distinct()
    )
    genders, user_types = (
        rider_attributes.filter(~is_missing(F.col(name)))
        .select("batch_year", name)
        .distinct()
        for name in ("gender", "user_type")
    )
    segments = genders.join(user_types, "batch_year").withColumn(
        "age_bracket", F.explode(F.lit(list(AGE_BRACKETS)))
    )
    segments = segments.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_GRID_SALTS - 1)))
    )
    salt = F.pmod(F.hash("batch_year", *period), _GRID_SALTS)
    periods = counts.select("batch_year", *period).distinct().withColumn("salt", salt)
    grid = periods.join(segments, ["batch_year", "salt"]).drop("salt")
    return grid.join(
        counts, ["batch_year", *period, *_RIDER_DIMENSIONS], "left"
    ).fillna(0, ["trip_count"])


def with_gender_labels(mart: DataFrame, gender_labels: DataFrame) -> DataFrame:
    """Add `gender_label` after `gender`. Codes missing from the lookup table get a null label."""
    columns = mart.columns
    index = columns.index("gender") + 1
    return mart.join(gender_labels, "gender", "left").select(
        *columns[:index], "gender_label", *columns[index:]
    )


def station_columns(side: Side) -> list[Column]:
    """Return a trip's start or end station columns, aliased to the shared station schema."""
    source_columns = (
        f"{side}_station_id",
        f"{side}_lat",
        f"{side}_lon",
        f"{side}_station_name",
    )
    return [
        F.col(source).alias(name) for source, name in zip(source_columns, STATION_KEY)
    ]


def explode_trip_ends(
    trips: DataFrame, *passthrough_columns: str | Column
) -> DataFrame:
    """Explode trips into start and end rows in one scan, with `passthrough_columns`, `side` and station columns."""
    endpoints = (
        F.struct(F.lit(side).alias("side"), *station_columns(side)) for side in SIDES
    )
    return trips.select(*passthrough_columns, F.inline(F.array(*endpoints)))


def get_distinct_stations(
    trips: DataFrame, side: Side, *, by_batch: bool = True
) -> DataFrame:
    """Return the distinct start or end stations, depending on `side`."""
    return trips.select(*_batch_keys(by_batch), *station_columns(side)).distinct()


def stations_by_year(trips: DataFrame) -> DataFrame:
    """Return the distinct stations seen in each year, as origin or destination."""
    return explode_trip_ends(trips, "batch_year").drop("side").distinct()


def stations_final(stations: DataFrame) -> DataFrame:
    """Deduplicate stations across yearly lists. A renamed or relocated station keeps one row per variant."""
    return stations.select(*STATION_KEY).distinct()


def aggregate_bike_usage(
    trips: DataFrame, *, by_batch: bool = True, in_seconds: bool = False
) -> DataFrame:
    """Aggregate trip count and duration per bike."""
    return _group_trips(trips, by_batch, "bike_id").agg(*_usage_aggregates(in_seconds))


def compute_bike_service_span(trips: DataFrame, *, by_batch: bool = True) -> DataFrame:
    """Return the first and last trip date for each bike."""
    return _group_trips(trips, by_batch, "bike_id").agg(*date_span())


def bike_summary(
    trips: DataFrame, *, by_batch: bool = True, in_seconds: bool = False
) -> DataFrame:
    """Compute each bike's service span and usage in a single aggregation to avoid a join."""
    return _group_trips(trips, by_batch, "bike_id").agg(
        *date_span(), *_usage_aggregates(in_seconds)
    )


def sum_total_minutes() -> Column:
    """Sum `total_minutes` across mart rows via whole seconds to avoid accumulating floating-point error."""
    return to_minutes(F.sum(F.rint(F.col("total_minutes") * 60))).alias("total_minutes")


def bike_lifetime(yearly_summary: DataFrame) -> DataFrame:
    """Roll up the yearly `bike_summary` rows into one lifetime row per bike."""
    return yearly_summary.groupBy("bike_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").cast("int").alias("year_count"),
        F.sum("trip_count").alias("trip_count"),
        sum_total_minutes(),
    )
