"""Storage for a load's output: six marts partitioned by year, plus the station list across all years."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart import folders
from tripmart.operators.mart_checks import CONTROL_TOTALS_SCHEMA, validate
from tripmart.operators.marts import stations_final
from tripmart.schemas import STATION_SCHEMA, STATION_KEY
from tripmart.sinks.table import FileFormat, Table
from tripmart.workspace import run_concurrently

_USAGE_METRICS_SCHEMA = "trip_count bigint, total_minutes double"

# Key columns and measures of each yearly mart. All of them also have a `batch_year` partition column.
YEARLY_MARTS = {
    "trips_daily": ("start_date date", _USAGE_METRICS_SCHEMA),
    "trips_hourly": ("start_date date, start_hour int", _USAGE_METRICS_SCHEMA),
    "rider_demographics": (
        "start_date date, gender string, age_bracket string, user_type string",
        "trip_count bigint",
    ),
    "stations_by_year": (STATION_SCHEMA,),
    "start_station_daily_geo": (
        "start_date date, start_station_id bigint, start_lat double, start_lon double",
        "trip_count bigint",
    ),
    "start_station_daily": (
        "start_date date, start_station_id bigint",
        "trip_count bigint",
    ),
    "bike_summary": (
        "bike_id bigint",
        f"first_date date, last_date date, {_USAGE_METRICS_SCHEMA}",
    ),
}
FINAL_STATIONS_MART = "stations_final"

MART_KEYS = {
    mart: [column.split()[0] for column in key.split(",")]
    for mart, (key, *_) in YEARLY_MARTS.items()
}
MART_KEYS[FINAL_STATIONS_MART] = list(STATION_KEY)

# Marts whose row count is bounded by the calendar. The others grow with the number of stations, bikes or rider codes.
_CALENDAR_MARTS = ("trips_daily", "trips_hourly")


class MartStore:
    """Reads and writes marts under a root folder, with one subfolder per mart and rows sorted by key."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = "csv"
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.control_totals = Table(
            spark,
            f"{folder}/control_totals",
            CONTROL_TOTALS_SCHEMA,
            file_format,
            "batch_year",
        )

    def table(self, mart: str) -> Table:
        """Return the `Table` backing a mart."""
        path = f"{self.folder}/{mart}"
        if mart == FINAL_STATIONS_MART:
            return Table(
                self.spark, path, STATION_SCHEMA, self.file_format, sort_by=STATION_KEY
            )
        schema = ", ".join(("batch_year int", *YEARLY_MARTS[mart]))
        return Table(
            self.spark,
            path,
            schema,
            self.file_format,
            "batch_year",
            MART_KEYS[mart],
            mart in _CALENDAR_MARTS,
        )

    def read(self, mart: str) -> DataFrame:
        """Read a mart, returning an empty DataFrame if it has never been written."""
        return self.table(mart).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read all existing marts, keyed by name."""
        existing_marts = folders.list_names(self.spark, self.folder)
        return {
            mart: self.read(mart)
            for mart in (*YEARLY_MARTS, FINAL_STATIONS_MART)
            if mart in existing_marts
        }

    def counts_by_station_id(self) -> bool:
        """Return whether stored departures are aggregated by station ID, without coordinates."""
        existing_marts = folders.list_names(self.spark, self.folder)
        return (
            "start_station_daily" in existing_marts
            and "start_station_daily_geo" not in existing_marts
        )

    def validate(self) -> DataFrame:
        """Run `mart_checks.validate` on the seven marts a load writes, treating missing marts as empty."""
        unused_mart = (
            "start_station_daily_geo"
            if self.counts_by_station_id()
            else "start_station_daily"
        )
        expected_marts = {
            mart: self.read(mart) for mart in MART_KEYS if mart != unused_mart
        }
        return validate(
            expected_marts | self.read_all(), MART_KEYS, self.control_totals.read()
        )

    def replace_years(
        self,
        marts: Mapping[str, DataFrame],
        years: Sequence[int],
        *,
        then_rebuild_stations: bool = False,
    ) -> None:
        """Overwrite only the `years` partitions of each given mart, clearing those that receive no rows."""

        def overwrite_mart(name: str) -> None:
            self.table(name).replace(marts[name], years)
            if then_rebuild_stations and name == "stations_by_year":
                self.rebuild_station_list()

        run_concurrently(self.spark, [partial(overwrite_mart, name) for name in marts])

    def rebuild_station_list(self) -> None:
        """Rebuild the final station list from all partitions of `stations_by_year`."""
        self.table(FINAL_STATIONS_MART).replace(
            stations_final(self.read("stations_by_year"))
        )
