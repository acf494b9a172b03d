"""Star schema extract for dashboards: a fact table of clean trips, and dimensions that join without fan-out."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import total_minutes, trip_count
from tripmart.operators.marts import (
    SIDES,
    station_columns,
    stations_final,
    explode_trip_ends,
)
from tripmart.operators.ridership import with_calendar
from tripmart.schemas import STATION_KEY
from tripmart.sinks.table import Table
from tripmart.workspace import run_concurrently


@dataclass(frozen=True)
class Extract:
    """The published fact and dimension tables, read back from storage."""

    facts: DataFrame
    stations: DataFrame
    calendar: DataFrame
    genders: DataFrame


def publish_extract(
    trips: DataFrame, calendar_days: DataFrame, gender_labels: DataFrame, folder: str
) -> Extract:
    """Overwrite the extract under `folder` with the fact table, partitioned by year, and the three dimensions.

    Station ids are not unique, so facts reference stations by a surrogate key hashed from the full natural key.
    The hash is stable across runs, and computing it on both sides avoids a lookup join for the fact table.
    """
    spark = trips.sparkSession

    def publish_table(
        name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        table = Table(spark, f"{folder}/{name}", df.schema, partition_by=partition_by)
        table.replace(df)
        return table.read()

    trips_with_keys = trips.withColumns(
        {f"{side}_station_key": _station_key(station_columns(side)) for side in SIDES}
    )
    facts, calendar, genders = run_concurrently(
        spark,
        [
            partial(publish_table, "trip_facts", trips_with_keys, "batch_year"),
            partial(publish_table, "calendar", calendar_days),
            partial(publish_table, "genders", gender_labels),
        ],
    )
    distinct_stations = stations_final(explode_trip_ends(facts))
    stations = publish_table(
        "stations",
        distinct_stations.select(_station_key(STATION_KEY).alias("station_key"), "*"),
    )
    check_station_keys(facts, stations)
    return Extract(facts, stations, calendar, genders)


def _station_key(key_cols: Iterable[str | Column]) -> Column:
    return F.xxhash64(*key_cols)


def check_station_keys(facts: DataFrame, stations: DataFrame) -> None:
    """Raise unless every start and end station key matches exactly one station. Also detects hash collisions."""
    referenced_keys = facts.select(
        F.explode(F.array("start_station_key", "end_station_key")).alias("station_key")
    ).distinct()
    unique_keys = stations.groupBy("station_key").count().filter(F.col("count") == 1)
    invalid_count = referenced_keys.join(
        unique_keys, "station_key", "left_anti"
    ).count()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} station keys of the facts match no station or several"
        )


def aggregate_departures_by_season_and_gender(extract: Extract) -> DataFrame:
    """Aggregate trips and minutes by start station, season and gender label, as a typical dashboard would."""
    return (
        with_calendar(extract.facts, extract.calendar)
        .join(extract.genders, "gender", "left")
        .groupBy(
            F.col("start_station_key").alias("station_key"), "season", "gender_label"
        )
        .agg(trip_count(), total_minutes())
        .join(extract.stations, "station_key")
        .select(*STATION_KEY, "season", "gender_label", "trip_count", "total_minutes")
    )
