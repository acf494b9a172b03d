"""Feature expressions shared across models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.clock import is_weekend
from tripmart.functions.geo import trip_distance_m

# Clean trip columns required by these features.
TRIP_INPUTS = (
    "start_date",
    "start_hour",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
)

# Inclusive hour range for each part of the day. Night is the omitted reference category.
_DAY_PARTS = {
    "early": (4, 6),
    "morning": (7, 9),
    "midday": (10, 15),
    "rush": (16, 18),
    "evening": (19, 20),
}


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def route_features() -> dict[str, Column]:
    """Return trip distance features, plus indicators for round trips and missing coordinates."""
    km = trip_distance_m() / 1000
    log_km = F.when(km > 0, F.log(F.least(km, F.lit(50)) + 0.1))
    return {
        "log_km": log_km,
        "log_km_squared": log_km**2,
        "same_place": km == 0,
        "off_map": km.isNull(),
    }


def time_of_week_features() -> dict[str, Column]:
    """Return weekend and time-of-day indicators for the trip's start time."""
    day_parts = {
        name: F.col("start_hour").between(*hours) for name, hours in _DAY_PARTS.items()
    }
    return {"weekend": is_weekend(F.col("start_date")), **day_parts}


def time_of_year_features(date: Column) -> dict[str, Column]:
    """Return a cyclical (sine and cosine) encoding of the day of the year."""
    angle = F.dayofyear(date) * (2 * math.pi / 365.25)
    return {"year_sin": F.sin(angle), "year_cos": F.cos(angle)}


def log_duration() -> Column:
    """Return the log of the duration, first clamped between 30 seconds and 4 hours so outliers do not skew a fit."""
    return F.log(clamp(F.col("trip_duration"), 30, 4 * 3600))


def is_customer() -> Column:
    """Return true for casual riders, ignoring case and surrounding spaces in `user_type`."""
    return F.lower(F.trim("user_type")) == "customer"
