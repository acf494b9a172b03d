"""Column lists and schemas for the tables shared between jobs."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Trip file columns in file order. They are mapped by position, regardless of header names.
TRIP_FIELDS = (
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lon",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
)

# Staged trips: all trip fields as strings, plus the source file name and the year from its directory.
RAW_TRIPS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*TRIP_FIELDS, "source_file")]
    + [StructField("batch_year", IntegerType())]
)

# Landing directory contents, one row per file.
LANDING_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

# A file is uniquely identified by its year directory and file name.
FILE_KEY = ("batch_year", "source_file")

# Trips have no ID, so these columns form the natural key: clean rows that match on all of them are duplicates.
TRIP_KEY = (
    "bike_id",
    "start_ts",
    "trip_duration",
    "start_station_id",
    "end_station_id",
)
TRIP_KEY_SCHEMA = "bike_id bigint, start_ts timestamp_ntz, trip_duration bigint, start_station_id bigint, end_station_id bigint"

# Stations can be moved, renamed and renumbered, so the composite key needs all four columns.
STATION_KEY = ("station_id", "station_lat", "station_lon", "station_name")
STATION_SCHEMA = (
    "station_id bigint, station_lat double, station_lon double, station_name string"
)

# Sentinel value used when a trip's station ID is missing.
UNKNOWN_STATION_ID = 0
