"""Cleaning of raw trip text into the typed, complete trips that every mart is built on.

Cleaning has two stages. `parse_trips` parses each field, applying defaults where allowed and returning null for
other missing or malformed values. `finalize_trips` drops rows with null fields and derives dates and ages. Defaults
are applied before numbers are parsed, so malformed values never become station 0 or an unknown birth year.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import read_clock
from tripmart.functions.geo import round_coordinate
from tripmart.functions.measures import to_minutes
from tripmart.functions.riders import BIRTH_SENTINEL, age_bracket, rider_age
from tripmart.functions.values import (
    is_missing,
    present,
    read_double,
    read_integer,
    year_month,
)
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.schemas import TRIP_FIELDS, UNKNOWN_STATION_ID

# Maps each raw field name to its column name after parsing.
TYPED_NAMES = {
    field: "start_ts" if field == "start_time" else field for field in TRIP_FIELDS
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options for a load.

    Attributes:
        as_of_year: The reference year for computing ages.
        drop_unknown_destinations: Drop trips with a missing end station id instead of assigning them to
            station 0.
        unknown_birth_year: The placeholder for unknown birth years. Defaults to `as_of_year`, which gives
            those riders age 0 and a separate age bracket.
        date_formats: Spark datetime patterns for formats other than `2014-09-01` and `9/1/2014`.
    """

    as_of_year: int = 2020
    drop_unknown_destinations: bool = False
    unknown_birth_year: int | None = None
    date_formats: tuple[str, ...] = ()


DEFAULT_RULES = CleaningRules()


def is_birth_year_unknown(raw_value: Column) -> Column:
    """Return true if the birth year is missing or equals the export's null sentinel."""
    return is_missing(raw_value) | (raw_value == BIRTH_SENTINEL)


def parse_field(
    field: str, raw_value: Column, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Parse a raw field into its typed value. A null result marks the row as invalid."""
    match field:
        case "start_time":
            return read_clock(raw_value, rules.date_formats)
        case "trip_duration" | "bike_id":
            return read_integer(raw_value)
        case "end_station_id" if rules.drop_unknown_destinations:
            return read_integer(raw_value)
        case "start_station_id" | "end_station_id":
            return F.when(is_missing(raw_value), UNKNOWN_STATION_ID).otherwise(
                read_integer(raw_value)
            )
        case "start_lat" | "start_lon" | "end_lat" | "end_lon":
            return round_coordinate(read_double(raw_value))
        case "birth_year":
            default_year = (
                rules.as_of_year
                if rules.unknown_birth_year is None
                else rules.unknown_birth_year
            )
            return F.when(is_birth_year_unknown(raw_value), default_year).otherwise(
                read_integer(raw_value, "int")
            )
        case _:
            return present(raw_value)


@cache
def _typed_fields(rules: CleaningRules) -> tuple[Column, ...]:
    return tuple(
        parse_field(field, F.col(field), rules).alias(name)
        for field, name in TYPED_NAMES.items()
    )


@cache
def _derived_columns(rules: CleaningRules) -> Mapping[str, Column]:
    age = rider_age(F.col("birth_year"), rules.as_of_year)
    return {
        "year_month": year_month(F.col("source_file")),
        "start_date": F.col("start_ts").cast("date"),
        "start_hour": F.hour("start_ts"),
        "trip_minutes": to_minutes(F.col("trip_duration")),
        "rider_age": age,
        "age_bracket": age_bracket(age),
    }


def parse_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, *, keep_text: bool = False
) -> DataFrame:
    """Parse the trip fields of every raw row and add an `is_clean` flag. Other columns pass through.

    With `keep_text`, the original field values are preserved in a `text` struct.
    """
    passthrough_columns = [name for name in raw.columns if name not in TRIP_FIELDS]
    text_columns = [F.struct(*TRIP_FIELDS).alias("text")] if keep_text else []
    is_clean = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in TYPED_NAMES.values())
    )
    parsed = raw.select(*_typed_fields(rules), *passthrough_columns, *text_columns)
    return with_optimizer_barrier(parsed, list(TYPED_NAMES.values())).withColumn(
        "is_clean", is_clean
    )


def with_derived_columns(
    parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the source file month, start date and hour, duration in minutes, rider age and age bracket."""
    return parsed.withColumns(dict(_derived_columns(rules)))


def finalize_trips(
    parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter the output of `parse_trips` to clean rows and add the derived columns."""
    trips = parsed.filter("is_clean").selectExpr(
        *TYPED_NAMES.values(), "source_file", "batch_year"
    )
    return with_derived_columns(trips, rules)


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Convert raw batch or streaming text into typed, complete trips, without deduplicating or shuffling."""
    return finalize_trips(parse_trips(raw, rules), rules)


def rejected_trips(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows with their original values, their first `bad_field` and the rejection `reason`.

    `parsed` must come from `parse_trips` with `keep_text=True`.
    """
    field_errors = (
        F.when(
            F.col(name).isNull(),
            F.struct(F.lit(field).alias("field"), F.col(f"text.{field}").alias("text")),
        )
        for field, name in TYPED_NAMES.items()
    )
    return (
        parsed.filter(~F.col("is_clean"))
        .withColumn("fault", F.coalesce(*field_errors))
        .select(
            "text.*",
            "source_file",
            "batch_year",
            F.col("fault.field").alias("bad_field"),
            F.when(is_missing(F.col("fault.text")), "missing")
            .otherwise("unreadable")
            .alias("reason"),
        )
    )
