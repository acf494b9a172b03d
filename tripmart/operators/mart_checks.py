"""Summarize marts and validate them against control totals before publishing."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import total_minutes, trip_count
from tripmart.operators.marts import sum_total_minutes
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.operators.tally import sum_preaggregated_minutes, sum_preaggregated_trips

CONTROL_TOTALS_SCHEMA = (
    "batch_year int, trip_count bigint, total_minutes double, unbracketed_count bigint"
)

_METRIC_TYPES = {"batch_year": "int", "trip_count": "bigint", "total_minutes": "double"}


def _select_mart_metrics(mart: str, rows: DataFrame, *others: str) -> DataFrame:
    """Select the mart name, the metric columns and `others`. Metrics that the mart lacks are null."""
    if "total_seconds" in rows.columns:
        rows = rows.withColumn("total_minutes", F.col("total_seconds") / 60)
    metrics = (
        name if name in rows.columns else f"NULL::{dtype} AS {name}"
        for name, dtype in _METRIC_TYPES.items()
    )
    return rows.selectExpr(f"'{mart}' AS mart", *metrics, *others)


def summarize_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, trip count and total minutes per mart and year."""
    return (
        reduce(DataFrame.union, starmap(_select_mart_metrics, marts.items()))
        .groupBy("mart", "batch_year")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("trip_count").alias("trip_count"),
            sum_total_minutes(),
        )
    )


def control_totals(trips: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Compute yearly totals for reconciling the marts: clean trips, minutes and trips without an age bracket.

    With `tallied`, `trips` holds rows pre-aggregated by rider demographics instead of individual trips.
    """
    metrics = (
        (sum_preaggregated_trips(), sum_preaggregated_minutes())
        if tallied
        else (trip_count(), total_minutes())
    )
    unbracketed_count = F.when(
        F.isnull("age_bracket"), F.col("trip_count") if tallied else 1
    ).otherwise(0)
    return trips.groupBy("batch_year").agg(
        *metrics, F.sum(unbracketed_count).alias("unbracketed_count")
    )


def validate(
    marts: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    totals: DataFrame,
) -> DataFrame:
    """Report row counts, duplicate keys, rows with nulls and differences from `control_totals` per mart and year.

    A mart passes (`is_sound`) if it is non-empty and has no duplicate keys, nulls or differences. Trips without an
    age bracket are excluded from the rider mart's expected count. Every mart must cover every year found in
    `totals` or in another mart. A year without control totals has expected totals of zero.
    """

    def select_check_columns(mart: str, rows: DataFrame) -> DataFrame:
        has_null = reduce(operator.or_, map(F.isnull, rows.columns))
        rows = rows.withColumns(
            {"key": F.to_json(F.struct(*primary_keys[mart])), "has_null": has_null}
        )
        return _select_mart_metrics(mart, rows, "key", "has_null")

    def build_expected_totals(mart: str, rows: DataFrame) -> Column:
        num_trips = F.col("trip_count") - (
            F.col("unbracketed_count") if "age_bracket" in rows.columns else 0
        )
        metrics = {
            "batch_year": F.col("batch_year"),
            "trip_count": num_trips,
            "total_minutes": F.col("total_minutes"),
        }
        mart_metrics = (
            F.when(F.lit(name in rows.columns), metric).alias(name)
            for name, metric in metrics.items()
        )
        return F.struct(F.lit(mart).alias("mart"), *mart_metrics)

    count_columns = ["row_count", "repeated_keys", "rows_with_nulls"]
    actual = with_optimizer_barrier(
        reduce(DataFrame.union, starmap(select_check_columns, marts.items()))
        .groupBy("mart", "batch_year")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("key")).alias("repeated_keys"),
            F.count_if("has_null").alias("rows_with_nulls"),
            F.sum("trip_count").alias("found_trips"),
            sum_total_minutes().alias("found_minutes"),
        )
    )
    yearly_totals = totals.unionByName(
        actual.select("batch_year").dropna(), allowMissingColumns=True
    ).fillna(0)
    expected = yearly_totals.select(
        F.inline(F.array(*starmap(build_expected_totals, marts.items())))
    )
    actual_columns = [*count_columns, "found_trips", "found_minutes"]
    missing_trips = F.col("trip_count") - F.col("found_trips")
    missing_minutes = F.col("total_minutes") - F.col("found_minutes")
    failure_conditions = [
        F.col("row_count") == 0,
        F.col("repeated_keys") + F.col("rows_with_nulls") > 0,
        missing_trips != 0,
        F.abs(missing_minutes) > 1e-12 * F.abs("total_minutes"),
    ]
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy("mart", "batch_year")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*actual_columns, "trip_count", "total_minutes")
            )
        )
        .fillna(0, actual_columns)
        .select(
            "mart",
            "batch_year",
            *count_columns,
            missing_trips.alias("missing_trips"),
            missing_minutes.alias("missing_minutes"),
            (~F.greatest(*failure_conditions)).alias("is_sound"),
        )
    )
