"""Aggregate expressions shared by most marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_count() -> Column:
    """Count the trips in each group, including duplicates."""
    return F.count("*").alias("trip_count")


def summed_seconds() -> Column:
    """Sum `trip_duration` for each group as a double.

    Doubles add integers exactly up to 2**53, so the sum does not depend on row order.
    Unlike a bigint sum, it cannot overflow on extreme durations.
    """
    return F.sum(F.col("trip_duration").cast("double"))


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes without rounding."""
    return seconds / 60.0


def total_minutes() -> Column:
    """Return each group's total trip duration in minutes, summing the seconds before dividing."""
    return to_minutes(summed_seconds()).alias("total_minutes")


def total_seconds() -> Column:
    """Return each group's total trip duration in whole seconds, or null on overflow."""
    return F.try_sum("trip_duration").alias("total_seconds")
