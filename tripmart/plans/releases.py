"""Publish mart releases to flat folders and compute row-level diffs between them."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.values import present
from tripmart.sinks.mart_store import MART_KEYS, YEARLY_MARTS
from tripmart.sinks.table import Table
from tripmart.sources.mart_files import (
    MART_PATTERN,
    get_field_by_name,
    has_column,
    read_mart_folder,
    read_mart_lines,
)
from tripmart.workspace import Workspace, run_concurrently

_INVENTORY_SCHEMA = "release string, file_name string, mart string, row_count bigint, ragged_count bigint, problem string"
_CHANGES_SCHEMA = "mart string, batch_year int, change string, key string, old_values string, new_values string"
_SUMMARY_SCHEMA = (
    "mart string, batch_year int, added_rows bigint, removed_rows bigint, changed_rows bigint, same_rows bigint, "
    "trip_change bigint, seconds_change bigint"
)
_RELEASES = ("old", "new")
_CHANGE_TYPES = ("added", "removed", "changed", "same")

# Column types for each mart. Durations are compared in seconds, regardless of the stored unit.
_COLUMN_TYPES_BY_MART = {
    mart: dict(
        map(
            str.split,
            ", ".join(ddl_parts)
            .replace("total_minutes double", "total_seconds bigint")
            .split(","),
        )
    )
    for mart, ddl_parts in YEARLY_MARTS.items()
}


@dataclass(frozen=True)
class ReleaseDiff:
    """Output tables of a release diff.

    Attributes:
        inventory: Every mart found, with its row count or the `problem` that excluded it from the diff.
        changes: Every added, removed and changed row, with its key and its old and new values as JSON.
        summary: Row counts by change type, plus trip and duration (seconds) deltas, per mart and year.
    """

    inventory: Table
    changes: Table
    summary: Table


def publish_release(marts: Mapping[str, DataFrame], folder: str) -> None:
    """Write all years of each mart to the CSV table `<folder>/mart_<name>.csv`."""
    spark = next(iter(marts.values())).sparkSession
    tables = {
        name: Table(spark, f"{folder}/mart_{name}.csv", df.schema, "csv")
        for name, df in marts.items()
    }
    run_concurrently(
        spark, [partial(table.replace, marts[name]) for name, table in tables.items()]
    )


def diff_releases(
    spark: SparkSession,
    old_folder: str,
    new_folder: str,
    out_folder: str,
    pattern: str = MART_PATTERN,
) -> ReleaseDiff:
    """Compare the yearly marts in two flat folders by key and write the diff to `out_folder`.

    `pattern` selects the files, and the file name suffix identifies the mart. Either release may store minutes or
    seconds. A duplicate key counts as changed unless its row count and aggregates match in both releases.
    """
    diff = ReleaseDiff(
        Table(spark, f"{out_folder}/inventory", _INVENTORY_SCHEMA, "csv"),
        Table(spark, f"{out_folder}/changes", _CHANGES_SCHEMA),
        Table(spark, f"{out_folder}/summary", _SUMMARY_SCHEMA, "csv"),
    )
    with Workspace(spark, "releases") as workspace:

        def read_release(release: str, folder: str) -> DataFrame:
            release_df = read_mart_lines(
                read_mart_folder(spark, folder, pattern, workspace)
            )
            return release_df.withColumn("release", F.lit(release))

        old_df, new_df = run_concurrently(
            spark,
            [
                partial(read_release, "old", old_folder),
                partial(read_release, "new", new_folder),
            ],
        )
        lines_df = _with_mart_and_problem(old_df.union(new_df))
        count_exprs = (
            F.count_if("is_row").alias("row_count"),
            F.count_if(~F.col("is_row")).alias("ragged_count"),
        )
        diff.inventory.replace(
            lines_df.groupBy("release", "file_name", "mart", "problem").agg(
                *count_exprs
            )
        )
        diff_df = workspace.save(
            _diff_rows_by_key(lines_df.filter(F.col("is_row") & F.isnull("problem")))
        )
        diff.changes.replace(diff_df.filter(F.col("change") != "same"))
        diff.summary.replace(_summarize_changes(diff_df))
    return diff


def _case_by_mart(exprs_by_mart: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("mart") == mart, expr) for mart, expr in exprs_by_mart.items())
    )


def _with_mart_and_problem(lines_df: DataFrame) -> DataFrame:
    def in_header(name: str) -> Column:
        return (
            has_column(name) | has_column("total_minutes")
            if name == "total_seconds"
            else has_column(name)
        )

    mart = F.nullif(
        F.regexp_extract(
            "file_name", rf"({'|'.join(_COLUMN_TYPES_BY_MART)})\.csv\z", 1
        ),
        F.lit(""),
    )
    schema_checks = {
        name: reduce(operator.and_, map(in_header, ["batch_year", *columns]))
        for name, columns in _COLUMN_TYPES_BY_MART.items()
    }
    problem = (
        F.when(F.isnull("header"), "empty")
        .when(F.isnull("mart"), "not a yearly mart")
        .when(~_case_by_mart(schema_checks), "lacks a column")
    )
    return lines_df.withColumn("mart", mart).withColumn("problem", problem)


def _diff_rows_by_key(df: DataFrame) -> DataFrame:
    """Return the old values, new values and `change` type per mart, year and key, using one shuffle and no join."""
    column_types = {"batch_year": "int"} | {
        name: dtype
        for columns in _COLUMN_TYPES_BY_MART.values()
        for name, dtype in columns.items()
    }
    typed_columns = {
        name: present(get_field_by_name(name)).try_cast(dtype)
        for name, dtype in column_types.items()
    }
    seconds_from_minutes = F.rint(
        get_field_by_name("total_minutes").try_cast("double") * 60
    ).try_cast("bigint")
    typed_columns["total_seconds"] = F.coalesce(
        typed_columns["total_seconds"], seconds_from_minutes
    )
    measures = {
        mart: [name for name in columns if name not in MART_KEYS[mart]]
        for mart, columns in _COLUMN_TYPES_BY_MART.items()
    }
    key_json = _case_by_mart(
        {mart: F.to_json(F.struct(*MART_KEYS[mart])) for mart in _COLUMN_TYPES_BY_MART}
    )
    values_json = _case_by_mart(
        {
            mart: F.to_json(F.struct(*names)) if names else F.lit("{}")
            for mart, names in measures.items()
        }
    )

    metrics = {
        "values": (F.max, values_json),
        "rows": (F.count, F.lit(1)),
        "trips": (F.try_sum, F.col("trip_count")),
        "seconds": (F.try_sum, F.col("total_seconds")),
    }
    agg_exprs = (
        agg_func(F.when(F.col("release") == release, value)).alias(f"{release}_{name}")
        for release in _RELEASES
        for name, (agg_func, value) in metrics.items()
    )
    is_unchanged = reduce(
        operator.and_, (F.equal_null(f"old_{name}", f"new_{name}") for name in metrics)
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(is_unchanged, "same")
    )
    diff_df = (
        df.withColumns(typed_columns)
        .groupBy("mart", "batch_year", key_json.alias("key"))
        .agg(*agg_exprs)
    )
    return diff_df.withColumn("change", change_type.otherwise("changed"))


def _summarize_changes(diff_df: DataFrame) -> DataFrame:
    def compute_delta(metric: str, column: str) -> Column:
        old_total, new_total = (
            F.try_sum(F.coalesce(f"{release}_{metric}", F.lit(0)))
            for release in _RELEASES
        )
        mart_has_column = F.col("mart").isin(
            [
                mart
                for mart, columns in _COLUMN_TYPES_BY_MART.items()
                if column in columns
            ]
        )
        return F.when(mart_has_column, F.try_subtract(new_total, old_total))

    return diff_df.groupBy("mart", "batch_year").agg(
        *(
            F.count_if(F.col("change") == change_type).alias(f"{change_type}_rows")
            for change_type in _CHANGE_TYPES
        ),
        compute_delta("trips", "trip_count").alias("trip_change"),
        compute_delta("seconds", "total_seconds").alias("seconds_change"),
    )
