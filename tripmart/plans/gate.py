"""Validated reload: overwrite a year only if the landing folder covers every month already in its marts."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules, finalize_trips
from tripmart.operators.marts import trips_daily
from tripmart.plans.load import ingest_trip_files, store_marts
from tripmart.sinks.mart_store import MartStore
from tripmart.sinks.table import Table
from tripmart.sources.landing import (
    NAME_PATTERN,
    lineage_columns,
    read_landing_folder,
    select_trip_files,
)
from tripmart.sources.literal import create_literal_df
from tripmart.workspace import Workspace

_VERDICT_SCHEMA = (
    "batch_year int, path_count bigint, file_count bigint, stored_trips bigint, new_trips bigint, "
    "lost_months int, verdict string"
)
_UNUSED_PATH_SCHEMA = "batch_year int, path string, reason string"
REPLACED = "replaced"


@dataclass(frozen=True)
class ReloadValidationReport:
    """Report tables for the latest reload: the validation result per year, and skipped or unreadable paths."""

    verdicts: Table
    unused_paths: Table


def reload_folder(
    spark: SparkSession,
    raw_folder: str,
    mart_folder: str,
    years: Iterable[int],
    name_pattern: str = NAME_PATTERN,
    rules: CleaningRules = DEFAULT_RULES,
) -> ReloadValidationReport:
    """Reload CSV marts from a landing folder via `reload_files`. `rules.date_formats` lists extra date formats."""
    years = list(years)
    landing = read_landing_folder(spark, raw_folder, years)
    return reload_files(
        landing, MartStore(spark, mart_folder), years, name_pattern, rules
    )


def reload_files(
    landing: DataFrame,
    store: MartStore,
    years: Iterable[int],
    name_pattern: str = NAME_PATTERN,
    rules: CleaningRules = DEFAULT_RULES,
) -> ReloadValidationReport:
    """Validate each of `years`, write the report next to the marts, and only then overwrite the years that passed.

    A year is left unchanged if its folder is missing (`no_folder`), contains no trip files (`no_match`), yields no
    clean trips (`no_trips`), or has no trips for a month of that year that is already loaded (`loses_months`).
    """
    spark, years = store.spark, sorted(set(years))
    report = ReloadValidationReport(
        Table(spark, f"{store.folder}/reload_verdicts", _VERDICT_SCHEMA, "csv"),
        Table(spark, f"{store.folder}/reload_unused_paths", _UNUSED_PATH_SCHEMA, "csv"),
    )
    files = select_trip_files(landing, years, name_pattern)
    paths = landing.filter(F.col("path").rlike(r"\Araw/\d{4}/")).withColumns(
        lineage_columns()
    )
    paths = paths.filter(F.col("batch_year").isin(years)).select("batch_year", "path")
    with Workspace(spark, "reload") as workspace:
        lines, parsed = ingest_trip_files(files, workspace, rules)
        new_daily = trips_daily(finalize_trips(parsed, rules))
        report.verdicts.replace(
            _compute_reload_verdicts(
                years, paths, files, store.table("trips_daily").read(years), new_daily
            )
        )
        skipped_paths = paths.join(files, "path", "left_anti").withColumn(
            "reason", F.lit("not a trip file")
        )
        unreadable_paths = lines.select(
            "batch_year", "path", F.col("error").alias("reason")
        ).dropna()
        report.unused_paths.replace(skipped_paths.unionByName(unreadable_paths))

        if valid_years := [
            row.batch_year
            for row in report.verdicts.read().collect()
            if row.verdict == REPLACED
        ]:
            accepted_trips = parsed.filter(F.col("batch_year").isin(valid_years))
            store_marts(
                accepted_trips,
                store,
                valid_years,
                rules,
                by_station_id=store.counts_by_station_id(),
            )
    return report


def _compute_reload_verdicts(
    years: list[int],
    paths: DataFrame,
    files: DataFrame,
    existing_daily: DataFrame,
    new_daily: DataFrame,
) -> DataFrame:
    month_in_batch_year = F.when(
        F.year("start_date") == F.col("batch_year"), F.month("start_date")
    ).alias("month")
    metrics = create_literal_df(
        paths.sparkSession, [(year,) for year in years], "batch_year int"
    )
    for df in (
        paths.select("batch_year", F.lit(1).alias("path_count")),
        files.select("batch_year", F.lit(1).alias("file_count")),
        existing_daily.select(
            "batch_year", month_in_batch_year, F.col("trip_count").alias("stored_trips")
        ),
        new_daily.select(
            "batch_year", month_in_batch_year, F.col("trip_count").alias("new_trips")
        ),
    ):
        metrics = metrics.unionByName(df, allowMissingColumns=True)

    metric_cols = ("path_count", "file_count", "stored_trips", "new_trips")
    agg_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols]
    is_month_lost = (
        F.isnotnull("month") & (F.col("stored_trips") > 0) & (F.col("new_trips") == 0)
    )
    verdict = (
        F.when(F.col("path_count") == 0, "no_folder")
        .when(F.col("file_count") == 0, "no_match")
        .when(F.col("new_trips") == 0, "no_trips")
        .when(F.col("lost_months") > 0, "loses_months")
        .otherwise(REPLACED)
    )
    monthly = metrics.groupBy("batch_year", "month").agg(*agg_exprs)
    yearly = monthly.groupBy("batch_year").agg(
        *agg_exprs, F.count_if(is_month_lost).alias("lost_months")
    )
    return yearly.withColumn("verdict", verdict)
