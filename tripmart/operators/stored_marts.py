"""Audit the CSV marts written by legacy loaders and parse them into typed rows.

The `lines` argument is always the output of `read_mart_lines`.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import read_iso_date
from tripmart.functions.values import is_missing, present, read_double, read_integer
from tripmart.operators.profiling import infer_types
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.sources.mart_files import MART_FILE_KEY, get_field_by_name, has_column

_PARSERS_BY_TYPE: dict[str, Callable[[Column], Column]] = {
    "date": read_iso_date,
    "bigint": read_integer,
    "double": read_double,
    "string": present,
}


@dataclass(frozen=True)
class StoredColumn:
    """Mapping from a legacy mart's CSV header to the migrated column name and type."""

    header: str
    name: str
    data_type: str
    reader: Callable[[Column], Column] | None = None
    optional: bool = False

    def text(self) -> Column:
        """Return the raw text column added by `parse_mart_lines`; null if the source file lacks this column."""
        return F.col(f"{self.name}_text")

    def value(self) -> Column:
        """Return the typed value; null if the column is absent or its text is missing or unparseable."""
        return (self.reader or _PARSERS_BY_TYPE[self.data_type])(self.text()).alias(
            self.name
        )


@dataclass(frozen=True)
class StoredMart:
    """Definition of a legacy mart. The first column is its key."""

    file_name: str
    table_name: str
    columns: tuple[StoredColumn, ...]

    @property
    def key(self) -> StoredColumn:
        return self.columns[0]

    @property
    def schema(self) -> str:
        """The DDL schema of the migrated table."""
        return ", ".join(
            (
                "run_id bigint",
                *(f"{column.name} {column.data_type}" for column in self.columns),
            )
        )


def _parse_hour(text: Column) -> Column:
    """Parse an hour stored as the first two characters of the time, where `9:05` was truncated to `9:`."""
    return read_integer(F.regexp_replace(text, r":\z", ""), "int")


def _parse_cell_count(text: Column) -> Column:
    """Parse a count from the rider mart, which stored zero counts as blanks."""
    return F.when(text.isNotNull() & is_missing(text), 0).otherwise(read_integer(text))


_DATE = StoredColumn("startdate", "start_date", "date")
_COUNT = StoredColumn("count", "trip_count", "bigint")
_MINUTES = StoredColumn("sum", "total_minutes", "double")

DAILY = StoredMart("mart_trips_daily.csv", "trips_daily", (_DATE, _COUNT, _MINUTES))
HOURLY = StoredMart(
    "mart_trips_hourly.csv",
    "trips_hourly",
    (
        _DATE,
        StoredColumn("starthour", "start_hour", "int", _parse_hour),
        _COUNT,
        _MINUTES,
    ),
)
RIDERS = StoredMart(
    "mart_customers.csv",
    "rider_demographics",
    (
        _DATE,
        StoredColumn("gender", "gender", "string"),
        StoredColumn("age bracket", "age_bracket", "string"),
        StoredColumn("usertype", "user_type", "string"),
        StoredColumn("count", "trip_count", "bigint", _parse_cell_count),
    ),
)
STATIONS = StoredMart(
    "mart_distinct_stations.csv",
    "stations_by_year",
    (
        StoredColumn("station id", "station_id", "bigint"),
        StoredColumn("station latitude", "station_lat", "double", optional=True),
        StoredColumn("station longitude", "station_lon", "double", optional=True),
        StoredColumn("station name", "station_name", "string", optional=True),
    ),
)
STATION_DAYS = StoredMart(
    "mart_start_stations.csv",
    "start_station_daily_geo",
    (
        _DATE,
        StoredColumn("start station id", "start_station_id", "bigint"),
        StoredColumn("start station latitude", "start_lat", "double", optional=True),
        StoredColumn("start station longitude", "start_lon", "double", optional=True),
        _COUNT,
    ),
)
BIKES = StoredMart(
    "mart_bikes.csv",
    "bike_summary",
    (
        StoredColumn("bikeid", "bike_id", "bigint"),
        StoredColumn("min", "first_date", "date"),
        StoredColumn("max", "last_date", "date"),
        _COUNT,
        _MINUTES,
    ),
)
STORED_MARTS = (DAILY, HOURLY, RIDERS, STATIONS, STATION_DAYS, BIKES)

# Marts with trip counts, keyed by the name of their total column in `reconcile_runs`.
TRIP_TOTAL_MARTS = {
    "daily_trips": DAILY,
    "hourly_trips": HOURLY,
    "station_trips": STATION_DAYS,
    "bike_trips": BIKES,
    "rider_trips": RIDERS,
}


def _is_mart_file(mart: StoredMart) -> Column:
    return F.col("file_name") == mart.file_name


def file_status() -> Column:
    """Classify a file as `empty` (no header), `keyless` (no key column) or `ok`."""
    key_header = F.coalesce(
        *(F.when(_is_mart_file(mart), mart.key.header) for mart in STORED_MARTS),
        F.lit(_DATE.header),
    )
    return (
        F.when(F.col("header").isNull(), "empty")
        .when(has_column(key_header), "ok")
        .otherwise("keyless")
    )


def count_rows(lines: DataFrame) -> DataFrame:
    """Return each file's `row_count`, null without a header. Unlike `audit_files`, this shuffles no data rows."""
    row_count = F.when(F.count("header") > 0, F.count_if("is_row"))
    return lines.groupBy(*MART_FILE_KEY).agg(row_count.alias("row_count"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's status and its counts of columns, rows, ragged lines and duplicate rows."""
    column_count = F.coalesce(F.array_size("header"), F.lit(0)).alias("column_count")
    is_row, copies = F.col("is_row"), F.col("copies")
    return (
        lines.groupBy(
            *MART_FILE_KEY,
            file_status().alias("status"),
            column_count,
            "is_row",
            "fields",
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(*MART_FILE_KEY, "status", "column_count")
        .agg(
            F.sum(F.when(is_row, copies).otherwise(0)).alias("row_count"),
            F.sum(F.when(~is_row, copies).otherwise(0)).alias("ragged_count"),
            F.sum(F.when(is_row, copies - 1).otherwise(0)).alias("repeated_count"),
        )
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Report the inferred type and the counts of present and missing values for each column of each file."""
    cells = lines.select(
        *MART_FILE_KEY,
        "is_row",
        "fields",
        F.posexplode("header").alias("index", "column_name"),
    )
    cells = cells.withColumns(
        {
            "position": F.col("index") + 1,
            "value": F.when(F.col("is_row"), F.get("fields", "index")),
        }
    )
    group_cols = [*MART_FILE_KEY, "position", "column_name"]
    missing_count = (F.col("text_count") - F.col("present_count")).alias(
        "missing_count"
    )
    return infer_types(cells, group_cols).select(
        *group_cols, "inferred_type", "present_count", missing_count
    )


def reconcile_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the trip total per mart for each `run_id` in `runs`, and whether the totals are consistent.

    The rider total may be lower because that mart excludes riders without an age bracket. A total is null if
    the run lacks that mart or the mart has no count column.
    """
    trip_count = F.coalesce(
        F.when(F.col("is_row"), read_integer(get_field_by_name(_COUNT.header))),
        F.lit(0),
    )
    totals = (
        with_optimizer_barrier(
            lines.filter(has_column(_COUNT.header)).select(
                *MART_FILE_KEY, trip_count.alias("trips")
            )
        )
        .groupBy("run_id")
        .agg(
            *(
                F.try_sum(F.when(_is_mart_file(mart), F.col("trips"))).alias(name)
                for name, mart in TRIP_TOTAL_MARTS.items()
            )
        )
    )
    daily_total, *other_totals, rider_total = (F.col(name) for name in TRIP_TOTAL_MARTS)
    is_consistent = reduce(
        operator.and_,
        (total == daily_total for total in other_totals),
        rider_total <= daily_total,
    )
    run_ids = runs.select("run_id").distinct()
    return run_ids.join(totals, "run_id", "left").withColumn(
        "consistent", F.coalesce(is_consistent, F.lit(False))
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each file, comparing fields as text. Duplicates across runs are retained."""
    return lines.filter(F.col("is_row").isNotNull()).distinct()


def parse_mart_lines(lines: DataFrame, mart: StoredMart) -> DataFrame:
    """Filter to the lines of `mart` and add each of its columns as both raw text and a typed value."""
    text_cols = {
        f"{column.name}_text": get_field_by_name(column.header)
        for column in mart.columns
    }
    parsed = (
        lines.filter(_is_mart_file(mart))
        .withColumns(text_cols)
        .select("*", *(column.value() for column in mart.columns))
    )
    return with_optimizer_barrier(parsed, [column.name for column in mart.columns])


def validate_mart_lines(lines: DataFrame, mart: StoredMart) -> DataFrame:
    """Apply `parse_mart_lines` and add a rejection `reason`, which is null for lines that can be migrated."""
    reason = F.when(~F.col("is_row"), "ragged line").when(
        ~has_column(mart.key.header), "no key column"
    )
    for column in mart.columns:
        is_null = F.col(column.name).isNull()
        is_text_missing = is_missing(column.text())
        reason = reason.when(is_null & ~is_text_missing, f"unreadable {column.header}")
        if not column.optional:
            reason = reason.when(is_null, f"missing {column.header}")
    return parse_mart_lines(lines, mart).withColumn("reason", reason)
