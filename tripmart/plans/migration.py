"""Migrate legacy CSV marts, and export marts in the legacy layout for existing dashboards."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.csv_text import CSV_DIALECT
from tripmart.operators.marts import stations_final
from tripmart.operators.ordering import with_row_number
from tripmart.operators.stored_marts import (
    RIDERS,
    STATION_DAYS,
    STATIONS,
    STORED_MARTS,
    StoredMart,
    validate_mart_lines,
    parse_mart_lines,
    deduplicate_lines,
)
from tripmart.schemas import STATION_KEY
from tripmart.sinks.sorted_export import export_sorted
from tripmart.sinks.table import Table
from tripmart.sources.mart_files import read_mart_lines
from tripmart.workspace import Workspace, run_concurrently

QUARANTINE = "quarantine"
_QUARANTINE_SCHEMA = "run_id bigint, file_name string, reason string, header array<string>, fields array<string>"


def migrate_marts(mart_files: DataFrame, folder: str) -> dict[str, Table]:
    """Write one typed Parquet table per legacy mart under `folder`, and return the tables keyed by name.

    Duplicate rows appended by reruns are removed. Invalid rows go to the `quarantine` table with their run id,
    file name and rejection reason. All tables are overwritten.
    """
    spark = mart_files.sparkSession
    tables = {
        mart.table_name: Table(spark, f"{folder}/{mart.table_name}", mart.schema)
        for mart in STORED_MARTS
    }
    tables[QUARANTINE] = Table(spark, f"{folder}/{QUARANTINE}", _QUARANTINE_SCHEMA)
    is_valid = F.col("reason").isNull()
    with Workspace(spark, "migration") as workspace:
        lines = read_mart_lines(mart_files, *(mart.file_name for mart in STORED_MARTS))
        lines = workspace.save(deduplicate_lines(lines), partition_by="file_name")
        validated = {
            mart.table_name: validate_mart_lines(lines, mart) for mart in STORED_MARTS
        }
        outputs = {name: df.filter(is_valid) for name, df in validated.items()}
        outputs[QUARANTINE] = reduce(
            DataFrame.union,
            (
                df.filter(~is_valid).select(*lines.columns, "reason")
                for df in validated.values()
            ),
        )
        run_concurrently(
            spark, [partial(tables[name].replace, df) for name, df in outputs.items()]
        )
    return tables


def finalize_stations(mart_files: DataFrame, folder: str) -> Table:
    """Merge the yearly station lists of all runs into one sorted CSV table, `<folder>/stations_final`.

    Unparseable values become null and their rows are retained, so no station is silently dropped.
    """
    station_rows = read_mart_lines(mart_files, STATIONS.file_name).filter("is_row")
    return export_sorted(
        stations_final(parse_mart_lines(station_rows, STATIONS)),
        folder,
        "stations_final",
        STATION_KEY,
    )


def export_in_stored_layout(marts: Mapping[str, DataFrame], folder: str) -> None:
    """Export marts under `folder` with the legacy file names and headers, overwriting any previous export.

    As in the legacy layout, rows are ordered by year with no year column, and the rider mart starts with an unnamed
    index column. However, each mart is a folder of sorted CSV part files, so no single task writes a whole mart.
    Dashboards keep their fields and formulas, but must read the folder instead of a single file.
    """
    layouts = {mart.table_name: mart for mart in STORED_MARTS}
    layouts["start_station_daily"] = replace(
        STATION_DAYS, file_name="mart_start_station_ids.csv"
    )
    layouts["stations_final"] = replace(
        STATIONS, file_name="distinct_stations_final.csv"
    )

    def export_mart(layout: StoredMart, df: DataFrame) -> None:
        columns = [
            F.col(column.name).alias(column.header)
            for column in layout.columns
            if column.name in df.columns
        ]
        sort_cols = df.columns
        if layout is RIDERS:
            df = with_row_number(df, sort_cols, within=["batch_year"])
            columns.insert(0, (F.col("position") - 1).alias(""))
        writer = (
            df.orderBy(*sort_cols)
            .select(*columns)
            .write.options(**CSV_DIALECT, emptyValue="")
        )
        writer.csv(f"{folder}/{layout.file_name}", mode="overwrite", header=True)

    for name, df in marts.items():
        export_mart(layouts[name], df)
