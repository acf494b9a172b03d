"""Coordinate and distance expressions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def round_coordinate(degrees: Column) -> Column:
    """Round to three decimals (about 100 metres): multiply by 1000, round half to even, then divide by 1000.

    `round` and `bround` use the decimal representation and break some ties differently. Adding zero
    normalizes -0.0 to 0.0 so that equal coordinates also hash and print identically.
    """
    return F.rint(degrees * 1000.0) / 1000.0 + 0.0


def is_null_island(lat: Column, lon: Column) -> Column:
    """Return whether the coordinates are exactly (0, 0), the placeholder feeds use for a missing location."""
    return (lat == 0) & (lon == 0)


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether the coordinates are in range and are not the (0, 0) placeholder."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~is_null_island(lat, lon)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    )


def trip_distance_m() -> Column:
    """Return the distance in metres between a cleaned trip's start and end, or null if either is (0, 0)."""
    start = (F.col("start_lat"), F.col("start_lon"))
    end = (F.col("end_lat"), F.col("end_lon"))
    return F.when(
        ~is_null_island(*start) & ~is_null_island(*end), distance_m(*start, *end)
    )


def cartesian_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, avoiding discontinuities at the poles and the antimeridian."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    )
