"""Trip file discovery in the landing folder, which is laid out as `raw/<year>/<name>` and may hold unrelated files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import folders
from tripmart.functions.values import year_month
from tripmart.sources.listing import (
    MAX_FILE_AGE,
    BINARY_FILE_SCHEMA,
    select_file_metadata,
    list_files,
    relative_path,
)

# Sentinel year whose folder holds sample files for dry runs. It is loaded only on request.
SAMPLE_YEAR = 9999

# Regex that identifies a trip file by matching anywhere in its name.
NAME_PATTERN = "trips|tripdata"

_TRIP_PATH_PATTERN = r"\Araw/\d{4}/[^/]*\.(?:csv|zip)\z"


def lineage_columns() -> dict[str, Column]:
    """Return expressions that derive `source_file` and `batch_year` from a trip file's `path`."""
    return {
        "source_file": F.substring_index("path", "/", -1),
        "batch_year": F.substring("path", 5, 4).try_cast("int"),
    }


def select_trip_files(
    landing_df: DataFrame, years: Iterable[int] | None, name_pattern: str = NAME_PATTERN
) -> DataFrame:
    """Select CSV and ZIP files matching `name_pattern` directly inside the folders for `years` (None for all)."""
    file_name = F.col("source_file")
    files_df = landing_df.filter(F.col("path").rlike(_TRIP_PATH_PATTERN)).withColumns(
        lineage_columns()
    )
    if years is not None:
        years = sorted(years)
        files_df = files_df.filter(F.col("batch_year").isin(years))
        if years:
            # Redundant, but unlike the other filters, a path range can be pushed down to skip Parquet row groups.
            files_df = files_df.filter(
                F.col("path").between(f"raw/{years[0]:04d}/", f"raw/{years[-1]:04d}0")
            )
    return files_df.filter(file_name.rlike(name_pattern)).withColumns(
        {"year_month": year_month(file_name), "is_archive": file_name.endswith(".zip")}
    )


class NoTripFilesError(ValueError):
    """Raised when a year has no trip files, so loading it would clear its partition."""


def require_trip_files(
    landing_df: DataFrame, name_pattern: str, stored_years: Iterable[int]
) -> None:
    """Raise `NoTripFilesError` if any year in `landing_df` or `stored_years` has no trip files.

    A wrong pattern or an unmounted folder is a far more likely cause than a year without trips.
    """
    folder_years_df = landing_df.withColumns(lineage_columns()).select(
        "batch_year", F.lit(False).alias("has_trips")
    )
    trip_years_df = select_trip_files(landing_df, None, name_pattern).select(
        "batch_year", F.lit(True)
    )
    has_trips_by_year = dict(
        folder_years_df.union(trip_years_df)
        .groupBy("batch_year")
        .agg(F.bool_or("has_trips"))
        .collect()
    )
    if missing_years := sorted(
        year
        for year in {*has_trips_by_year, *stored_years}
        if not has_trips_by_year.get(year)
    ):
        raise NoTripFilesError(
            f"no CSV or ZIP file whose name fits '{name_pattern}' in the folders of {missing_years}"
        )


def read_landing_folder(
    spark: SparkSession, raw_folder: str, years: Iterable[int]
) -> DataFrame:
    """List the files in the year folders under `raw_folder`, with `path` and `modified_at` as in a landing table.

    Each row has a `location` that readers stream the file from, instead of its content. Only the requested
    years are listed, and missing year folders are skipped.
    """
    if not folders.exists(spark, raw_folder):
        raise FileNotFoundError(f"there is no landing folder at {raw_folder}")
    year_folders = [f"{raw_folder}/{year:04d}" for year in sorted(set(years))]
    files_df = list_files(
        spark, [folder for folder in year_folders if folders.exists(spark, folder)]
    )
    return _to_landing_rows(files_df, raw_folder)


def stream_landing_folder(
    spark: SparkSession, raw_folder: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream metadata for new files in all year folders, covering about `batch_bytes` of files per micro-batch."""
    scan_df = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter="*.{csv,zip}",
            maxBytesPerTrigger=batch_bytes,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(f"{raw_folder}/{'[0-9]' * 4}")
    )
    return _to_landing_rows(select_file_metadata(scan_df), raw_folder)


def _to_landing_rows(files_df: DataFrame, raw_folder: str) -> DataFrame:
    rel_path = relative_path(files_df.sparkSession, raw_folder)
    return files_df.withColumns(
        {
            "path": F.concat(F.lit("raw/"), rel_path),
            "modified_at": F.timestamp_millis("modified_ms").cast("timestamp_ntz"),
            "root": F.concat(
                F.lit(f"{raw_folder}/"), F.substring_index(rel_path, "/", 1)
            ),
        }
    )
