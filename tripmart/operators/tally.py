"""Single-pass pre-aggregation of parsed trips, shared by all tables that group by time or rider segment.

The result has one row per hour and one per day and rider segment, so its size is bounded by the date range and
the cardinality of the rider attributes. Operators called with `tallied=True` roll up these rows instead of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import (
    summed_seconds,
    to_minutes,
    total_seconds,
    trip_count,
)
from tripmart.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    with_derived_columns,
)


def preaggregate_trips(
    parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES, *, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trips and seconds by hour and, in `by_rider` rows, by day, gender, age bracket and user type.

    Rows that fail cleaning are aggregated separately with a null date, because the rider grid needs their codes.
    The `by` columns are extra grouping keys, so filtering on them selects the same trips here as in `parsed`.
    """
    enriched = with_derived_columns(
        parsed.withColumn("start_ts", F.when(F.col("is_clean"), F.col("start_ts"))),
        rules,
    )
    day_cols = [*by, "batch_year", "is_clean", "start_date"]
    rider_cols = ["gender", "age_bracket", "user_type"]
    return enriched.groupingSets(
        [[*day_cols, "start_hour"], [*day_cols, *rider_cols]],
        *day_cols,
        "start_hour",
        *rider_cols
    ).agg(
        (F.grouping("start_hour") == 1).alias("by_rider"),
        trip_count(),
        summed_seconds().alias("summed_seconds"),
        total_seconds(),
    )


def hours(preaggregated: DataFrame) -> DataFrame:
    """Return the hourly aggregates of clean trips."""
    return preaggregated.filter("is_clean AND NOT by_rider")


def get_rider_aggregates(preaggregated: DataFrame) -> DataFrame:
    """Return the aggregates of clean trips by day and rider segment."""
    return preaggregated.filter("is_clean AND by_rider")


def sum_preaggregated_trips() -> Column:
    """Sum `trip_count` over pre-aggregated rows."""
    return F.sum("trip_count").alias("trip_count")


def sum_preaggregated_minutes() -> Column:
    """Compute `total_minutes` over pre-aggregated rows."""
    return to_minutes(F.sum("summed_seconds")).alias("total_minutes")


def sum_preaggregated_seconds() -> Column:
    """Sum `total_seconds` over pre-aggregated rows; null if the total or any partial sum overflows."""
    return F.when(
        F.every(F.isnotnull("total_seconds")), F.try_sum("total_seconds")
    ).alias("total_seconds")
