"""Readers for the Parquet tables in a data folder, each stored as a file or folder named `<name>.parquet`."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tripmart import folders
from tripmart.schemas import LANDING_FILES_SCHEMA, RAW_TRIPS_SCHEMA
from tripmart.sources.listing import MAX_FILE_AGE

SCHEMAS = {
    "trips": RAW_TRIPS_SCHEMA,
    "trip_reissues": StructType(
        [*RAW_TRIPS_SCHEMA, StructField("delivered_at", TimestampNTZType())]
    ),
    "trip_files": LANDING_FILES_SCHEMA,
    "mart_files": "run_id bigint, file_name string, content string",
    "calendar_days": "cal_date date, season string, holiday_name string",
    "gender_labels": "gender string, gender_label string",
    "station_stock": "station_id bigint, stock_date date, zone_id bigint, lat double, lon double, docks int, bikes int",
    "trip_incidents": (
        "case_id bigint, bike_id bigint, start_ts timestamp_ntz, kind string, status string, reported_at timestamp_ntz"
    ),
}

# Below this row count, processing in a single task is cheaper than a shuffle.
_REPARTITION_ROW_THRESHOLD = 100_000
_MIN_FILES_FOR_PARALLELISM = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_unsplittable(df: DataFrame, partition_key: str) -> DataFrame:
    """Hash-partition a Parquet table on `partition_key` across all cores if a large row group would cause skew.

    Spark cannot split a row group, and single-node tools often write only one or two. Tables with enough files
    or row groups, which includes all large tables, are returned unchanged.
    """
    spark = df.sparkSession
    files = folders.get_input_files(df, _MIN_FILES_FOR_PARALLELISM)
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= min(parallelism, _MIN_FILES_FOR_PARALLELISM):
        return df
    row_group_sizes = [
        size for file in files for size in folders.row_group_sizes(spark, unquote(file))
    ]
    is_skewed = max(row_group_sizes, default=0) > max(
        _REPARTITION_ROW_THRESHOLD, 3 * sum(row_group_sizes) / parallelism
    )
    return df.repartition(parallelism, partition_key) if is_skewed else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream a table's new Parquet files in micro-batches of about `batch_bytes`."""
    # The file source accepts only folders and globs, so use a glob to match single-file tables too.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(path_glob)
