"""Builders for test trips and trip files. All values, valid or malformed, are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips
from tripmart.schemas import LANDING_FILES_SCHEMA, RAW_TRIPS_SCHEMA, TRIP_FIELDS
from tripmart.sources.literal import create_literal_df

_VALID_TRIP = {
    "trip_duration": "690",
    "start_time": "2019-06-01 08:15:00",
    "stop_time": "2019-06-01 08:26:30",
    "start_station_id": "72",
    "start_station_name": "Mill Lane",
    "start_lat": "40.7672",
    "start_lon": "-73.9939",
    "end_station_id": "79",
    "end_station_name": "Harbour Gate",
    "end_lat": "40.7191",
    "end_lon": "-74.0067",
    "bike_id": "10001",
    "user_type": "Subscriber",
    "birth_year": "1983",
    "gender": "1",
    "source_file": "201906-trips.csv",
}


def make_trip(batch_year: int = 2019, **overrides) -> dict:
    """Build a raw trip from valid defaults and the given field overrides."""
    assert overrides.keys() <= _VALID_TRIP.keys()
    raw_values = {
        name: None if value is None else str(value) for name, value in overrides.items()
    }
    return {**_VALID_TRIP, **raw_values, "batch_year": batch_year}


def make_raw_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark,
        [tuple(row[name] for name in RAW_TRIPS_SCHEMA.names) for row in trips],
        RAW_TRIPS_SCHEMA,
    )


def make_clean_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return clean_trips(make_raw_df(spark, trips))


def make_landing_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    return create_literal_df(
        spark,
        [(path, None, content) for path, content in files.items()],
        LANDING_FILES_SCHEMA,
    )


def make_csv(trips: Iterable[dict], **csv_options) -> bytes:
    """Serialize trips to CSV bytes with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **csv_options})
    writer.writerow(name.replace("_", " ").title() for name in TRIP_FIELDS)
    writer.writerows([row[name] for name in TRIP_FIELDS] for row in trips)
    return buffer.getvalue().encode()


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def with_bad_checksum(data: bytes) -> bytes:
    """Build a ZIP archive whose CSV reads normally until the CRC check fails at the end of the file."""
    return make_zip({"trips.csv": data}, zipfile.ZIP_STORED).replace(
        data, data[:-2] + b"7\n"
    )
