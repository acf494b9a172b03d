"""Queries on the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import file_checks
from tripmart.plans.staging import stage_files, staged_months, with_year_month
from tripmart.queries.inputs import LOAD_YEARS, TRIP_FILE_PATTERN, read_trip_files
from tripmart.queries.shared_sql import YEAR_MONTH
from tripmart.schemas import FILE_KEY
from tripmart.sources.landing import select_trip_files
from tripmart.sources.tables import read_table
from tripmart.sources.trip_files import (
    file_report,
    to_raw_trips,
    read_lines,
    read_plain_lines,
    read_zipped_lines,
)
from tripmart.workspace import generate_temp_path


def scan_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trip files in the year partitions of a full load, with their size and path-derived metadata."""
    size_bytes = F.length("content").cast("bigint").alias("size_bytes")
    return read_trip_files(spark, data_dir).select(
        "path", *FILE_KEY, "year_month", "is_archive", size_bytes
    )


SCAN_YEAR_PARTITIONS_SQL = rf"""
SELECT path, split_part(path, '/', 2)::INT AS batch_year, split_part(path, '/', 3) AS source_file,
       {YEAR_MONTH} AS year_month, path LIKE '%.zip' AS is_archive, octet_length(content) AS size_bytes
FROM trip_files WHERE regexp_full_match(path, 'raw/(201[3-9]|2020)/[^/]*trips[^/]*\.(csv|zip)')
"""


def scan_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uncompressed CSV trip files as string columns, skipping unreadable files."""
    return to_raw_trips(read_plain_lines(read_trip_files(spark, data_dir)))


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read zipped trip files as string columns, skipping unreadable files."""
    return to_raw_trips(read_zipped_lines(read_trip_files(spark, data_dir)))


def scan_skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip file's read status, with its row and ragged line counts or the failure reason."""
    return file_report(read_lines(read_trip_files(spark, data_dir), check_first=False))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per trip file before cleaning, reporting 0 for empty or unreadable files."""
    lines_df = read_lines(read_trip_files(spark, data_dir), check_first=False)
    return file_report(lines_df, by=FILE_KEY).select(*FILE_KEY, "row_count")


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zipped and uncompressed trip files, tagging rows with their source file, batch year and file month."""
    return with_year_month(to_raw_trips(read_lines(read_trip_files(spark, data_dir))))


def union_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all trip files as one table, and count its files, rows and distinct rows per month."""
    landing_df = read_table(spark, data_dir, "trip_files")
    return staged_months(
        stage_files(
            landing_df,
            generate_temp_path(spark, "staging"),
            LOAD_YEARS,
            TRIP_FILE_PATTERN,
        ).read()
    )


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the landing folder contains usable data for each month."""
    files_df = read_trip_files(spark, data_dir)
    return file_checks.month_coverage(files_df, file_checks.inspect_files(files_df))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip files with duplicate content across all year partitions, including samples."""
    files_df = select_trip_files(
        read_table(spark, data_dir, "trip_files"), None, TRIP_FILE_PATTERN
    )
    return file_checks.duplicate_files(
        file_checks.inspect_files(files_df, with_digest=True)
    )


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct trip file headers with the number of columns that are not in their expected position."""
    return file_checks.header_variants(
        file_checks.inspect_files(read_trip_files(spark, data_dir))
    )
