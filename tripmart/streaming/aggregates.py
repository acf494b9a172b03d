"""Running aggregates of the trip stream, upserted into target tables."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import floor_seconds, from_seconds, to_seconds
from tripmart.functions.measures import total_minutes, trip_count
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.marts import date_span, explode_trip_ends
from tripmart.schemas import STATION_SCHEMA, STATION_KEY
from tripmart.sinks.table import Table
from tripmart.sinks.updates import upsert
from tripmart.streaming.base import StreamingJob
from tripmart.workspace import Workspace


class _RunningAggregate(StreamingJob):
    """Base class for running aggregates. Each batch holds full totals for changed keys, so upserts are idempotent."""

    output_mode = "update"
    key: Sequence[str]

    @property
    @abstractmethod
    def table(self) -> Table:
        """The target table for the aggregates, with one row per `key`."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark, "batch") as workspace:
            upsert(self.table, workspace.save(batch_df), self.key)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyRidership(_RunningAggregate):
    """Aggregates trip count and minutes by hour and user type. Late trips update their event-time hour."""

    key = ("hour_start", "user_type")

    @property
    def table(self) -> Table:
        schema = "hour_start timestamp_ntz, user_type string, trip_count bigint, total_minutes double, year int"
        return Table(
            self.spark, f"{self.folder}/hourly_ridership", schema, partition_by="year"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hour_start = from_seconds(floor_seconds(to_seconds(F.col("start_ts")), 3600))
        return (
            clean_trips(stream_df, self.rules)
            .groupBy(hour_start.alias("hour_start"), "user_type")
            .agg(trip_count(), total_minutes())
            .withColumn("year", F.year("hour_start"))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("year")


class BikeState(_RunningAggregate):
    """Tracks each bike's last known station and cumulative usage. Out-of-order trips do not overwrite the station."""

    key = ("bike_id",)

    @property
    def table(self) -> Table:
        schema = (
            "bike_id bigint, last_start_ts timestamp_ntz, last_station_id bigint, "
            "trip_count bigint, total_minutes double"
        )
        return Table(self.spark, f"{self.folder}/bike_state", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_trip = F.max(F.struct("start_ts", "trip_duration", "end_station_id"))
        position_cols = (
            latest_trip["start_ts"].alias("last_start_ts"),
            latest_trip["end_station_id"].alias("last_station_id"),
        )
        return (
            clean_trips(stream_df, self.rules)
            .groupBy("bike_id")
            .agg(*position_cols, trip_count(), total_minutes())
        )


class StationList(_RunningAggregate):
    """Tracks first- and last-seen dates for every station in the stream, including renamed and relocated ones."""

    key = STATION_KEY

    @property
    def table(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/station_list",
            f"{STATION_SCHEMA}, first_date date, last_date date",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            explode_trip_ends(clean_trips(stream_df, self.rules), "start_date")
            .groupBy(*STATION_KEY)
            .agg(*date_span())
        )
