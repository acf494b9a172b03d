"""Master tables with one row per station or bike, maintained by upserting each year's load.

Each row stores a per-year breakdown alongside its totals. Merging a year replaces that year's entry, so years
can be loaded in any order and reloaded without double counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.stations import station_merge_aggregates
from tripmart.operators.stored_marts import (
    BIKES,
    file_status,
    validate_mart_lines,
    deduplicate_lines,
)
from tripmart.sinks.table import Table
from tripmart.sinks.updates import update
from tripmart.sources.mart_files import MART_FILE_KEY, read_mart_lines

# Sentinel batch year for bike history from legacy loaders. It cannot collide with a real year folder.
LEGACY_BATCH_YEAR = -(2**31)


class _MasterTable:
    """A table with one row per `key`, whose `value_schema` columns are rolled up from yearly values by `agg_exprs`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        value_schema: str,
        agg_exprs: Sequence[Column],
    ) -> None:
        self.table = Table(
            spark,
            path,
            f"{key} bigint, {value_schema}, years array<struct<batch_year int, {value_schema}>>",
        )
        self._key = key
        self._totals = agg_exprs

    def merge(self, yearly_updates: DataFrame, years: Sequence[int]) -> None:
        """Upsert `yearly_updates`, replacing all existing entries for `years` and recomputing the totals."""
        yearly_cols = self.table.struct["years"].dataType.elementType.names
        is_target_year = F.col("batch_year").isin(list(years))

        def upsert(existing: DataFrame) -> DataFrame:
            other_years = existing.select(self._key, F.inline("years")).filter(
                ~is_target_year
            )
            return (
                other_years.unionByName(
                    yearly_updates.filter(is_target_year).select(*other_years.columns)
                )
                .groupBy(self._key)
                .agg(
                    *self._totals,
                    F.sort_array(F.collect_list(F.struct(*yearly_cols))).alias("years"),
                )
            )

        update(self.table, upsert)


class StationMaster(_MasterTable):
    """Current name and coordinates per station id, merged from `get_latest_stations(trips, "batch_year")`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        value_schema = (
            "station_name string, station_lat double, station_lon double, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz, sighting_count bigint"
        )
        super().__init__(
            spark,
            f"{folder}/station_master",
            "station_id",
            value_schema,
            station_merge_aggregates(),
        )

    def read(self) -> DataFrame:
        """Return one row per station id, so facts can use the id as their only join key."""
        return self.table.read().drop("years")


class BikeHistory(_MasterTable):
    """Lifetime usage per bike across legacy marts and new loads, merged from `bike_summary`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        agg_exprs = (
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.try_sum("trip_count").alias("trip_count"),
            F.sum("total_minutes").alias("total_minutes"),
        )
        value_schema = (
            "first_date date, last_date date, trip_count bigint, total_minutes double"
        )
        super().__init__(
            spark, f"{folder}/bike_lifetime", "bike_id", value_schema, agg_exprs
        )
        self.keyless_files = Table(
            spark, f"{folder}/bike_files_without_key", "run_id bigint, file_name string"
        )

    def merge_stored_marts(self, mart_files: DataFrame) -> None:
        """Merge the valid rows of all legacy bike marts, and record files without bike ids in `keyless_files`."""
        lines = read_mart_lines(mart_files, BIKES.file_name)
        valid_rows = validate_mart_lines(deduplicate_lines(lines), BIKES).filter(
            F.col("reason").isNull()
        )
        bike_totals = valid_rows.groupBy("bike_id").agg(*self._totals)
        self.merge(
            bike_totals.withColumn("batch_year", F.lit(LEGACY_BATCH_YEAR)),
            [LEGACY_BATCH_YEAR],
        )
        self.keyless_files.replace(
            lines.filter(file_status() != "ok").select(*MART_FILE_KEY).distinct()
        )

    def read(self) -> DataFrame:
        """Return one row per bike, with `found_in` giving its source: legacy marts (`stored`), `new` loads or `both`."""
        has_legacy_history = F.array_contains("years.batch_year", LEGACY_BATCH_YEAR)
        found_in = (
            F.when(~has_legacy_history, "new")
            .when(F.size("years") == 1, "stored")
            .otherwise("both")
        )
        return self.table.read().withColumn("found_in", found_in).drop("years")
