"""Trip data quality reports by field and by file, for raising issues with the publisher."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    to_month_index,
    date_to_year_month,
    read_clock,
    to_seconds,
)
from tripmart.functions.measures import trip_count
from tripmart.functions.riders import BIRTH_SENTINEL
from tripmart.functions.values import is_missing
from tripmart.operators.cleaning import is_birth_year_unknown, parse_field
from tripmart.operators.profiling import count_per_column
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.schemas import FILE_KEY, TRIP_FIELDS, TRIP_KEY


def count_field_errors(raw_trips: DataFrame) -> DataFrame:
    """Count missing and unparseable values per year and raw field."""

    def build_error_conditions(field: str) -> dict[str, Column]:
        raw_value = F.col(field)
        missing = (
            is_birth_year_unknown(raw_value)
            if field == "birth_year"
            else is_missing(raw_value)
        )
        return {
            "missing_count": missing,
            "unreadable_count": ~missing & parse_field(field, raw_value).isNull(),
        }

    return count_per_column(
        raw_trips,
        {field: build_error_conditions(field) for field in TRIP_FIELDS},
        ["batch_year"],
    )


def build_cleaning_report(parsed_trips: DataFrame) -> DataFrame:
    """Count raw, clean and dropped rows per file, and the clean rows that needed each correction.

    As with `audit_timestamps`, `parsed_trips` must have been parsed with `keep_text`.
    """
    is_clean = F.col("is_clean")
    return parsed_trips.groupBy(*FILE_KEY).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(~is_clean).alias("dropped_rows"),
        F.count_if(is_clean & is_missing(F.col("text.start_station_id"))).alias(
            "start_ids_filled"
        ),
        F.count_if(is_clean & is_missing(F.col("text.end_station_id"))).alias(
            "end_ids_filled"
        ),
        F.count_if(is_clean & (F.col("text.birth_year") == BIRTH_SENTINEL)).alias(
            "birth_sentinels"
        ),
        F.count_if(is_clean & is_missing(F.col("text.birth_year"))).alias(
            "births_filled"
        ),
    )


def duration_mismatch_seconds() -> Column:
    """Return abs(duration - (stop - start)) in seconds, or null if the stop time is missing or unparseable."""
    elapsed_seconds = to_seconds(read_clock(F.col("stop_time"))) - to_seconds(
        F.col("start_ts")
    )
    return F.abs(F.col("trip_duration").cast("decimal(20, 0)") - elapsed_seconds)


def audit_timestamps(parsed_trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count each file's clean trips with month-first timestamps, unparseable stop times or duration mismatches."""
    trips = parsed_trips.filter("is_clean").select(
        *FILE_KEY,
        F.col("text.start_time").contains("/").alias("month_first"),
        duration_mismatch_seconds().alias("gap"),
    )
    mismatch_seconds = F.col("gap")
    return (
        with_optimizer_barrier(trips)
        .groupBy(*FILE_KEY)
        .agg(
            trip_count(),
            F.count_if("month_first").alias("month_first_count"),
            F.count_if(mismatch_seconds.isNull()).alias("bad_stop_count"),
            F.count_if(mismatch_seconds > tolerance_seconds).alias("mismatch_count"),
            F.max(mismatch_seconds).try_cast("bigint").alias("max_gap_seconds"),
        )
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return each duplicated trip with its occurrence count, file count and first source file."""
    return (
        trips.groupBy(*TRIP_KEY, *FILE_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("copies").alias("copy_count"),
            F.count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
        )
        .filter(F.col("copy_count") > 1)
    )


def count_late_arriving_trips(trips: DataFrame) -> DataFrame:
    """Count each file's trips that fall outside the month in its name, with how many months late they arrived."""
    trip_month = F.col("trip_month")
    months_late = to_month_index(F.col("year_month")) - to_month_index(trip_month)
    counts = trips.groupBy(
        *FILE_KEY,
        "year_month",
        date_to_year_month(F.col("start_date")).alias("trip_month"),
    ).agg(trip_count())
    return (
        with_optimizer_barrier(counts)
        .filter(months_late != 0)
        .select(
            *FILE_KEY,
            trip_month,
            months_late.alias("months_late"),
            "trip_count",
            (F.floor(trip_month / 100) != F.col("batch_year")).alias("other_year"),
        )
    )
