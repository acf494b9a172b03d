"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.queries.inputs import LOAD_YEARS, TRIP_FILE_PATTERN
from tripmart.queries.shared_sql import (
    STATION_COLUMNS,
    TRIP_KEY_COLUMNS,
    USAGE_AGGREGATES,
    WITH_CLEAN,
    WITH_ENDS,
    WITH_RIDES,
)
from tripmart.sources.tables import stream_table
from tripmart.streaming.aggregates import BikeState, HourlyRidership, StationList
from tripmart.streaming.base import StreamingJob
from tripmart.streaming.files import FileIngest
from tripmart.streaming.peaks import StationPeaks
from tripmart.streaming.sessions import BikeSessions
from tripmart.streaming.unique import TripDeduplicator
from tripmart.workspace import generate_temp_path


def _run_stream_job(
    job_class: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(spark, generate_temp_path(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "trips")
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily mart incrementally as trip files arrive."""
    job = FileIngest(
        spark,
        generate_temp_path(spark, "stream"),
        LOAD_YEARS,
        name_pattern=TRIP_FILE_PATTERN,
    )
    return job.catch_up(stream_table(spark, data_dir, "trip_files"))


def stream_hourly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership from the trip stream by hour and user type."""
    return _run_stream_job(HourlyRidership, spark, data_dir)


STREAM_HOURLY_RIDERSHIP_SQL = f"""{WITH_CLEAN}
SELECT date_trunc('hour', start_ts) AS hour_start, user_type, {USAGE_AGGREGATES} FROM clean GROUP BY ALL
"""


def stream_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream on the trip key."""
    return _run_stream_job(TripDeduplicator, spark, data_dir)


STREAM_UNIQUE_TRIPS_SQL = f"{WITH_CLEAN} SELECT DISTINCT {TRIP_KEY_COLUMNS} FROM clean"


def stream_bike_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bike's last known station and cumulative usage."""
    return _run_stream_job(BikeState, spark, data_dir)


STREAM_BIKE_STATE_SQL = f"""{WITH_CLEAN}
SELECT bike_id, max(start_ts) AS last_start_ts,
       last(end_station_id ORDER BY start_ts, trip_duration, end_station_id) AS last_station_id, {USAGE_AGGREGATES}
FROM clean GROUP BY ALL
"""


def stream_station_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-hour sliding window with the most departures for each station and year."""
    return _run_stream_job(StationPeaks, spark, data_dir)


STREAM_STATION_PEAKS_SQL = f"""{WITH_CLEAN},
windows AS (
    SELECT start_station_id,
           time_bucket(INTERVAL 15 MINUTE, start_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM clean WHERE start_station_id <> 0
)
SELECT start_station_id, year(window_start)::INT AS window_year, window_start, count(*) AS peak_trips
FROM windows GROUP BY start_station_id, window_start
QUALIFY row_number() OVER (PARTITION BY start_station_id, window_year ORDER BY peak_trips DESC, window_start) = 1
"""


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bike's trips into sessions separated by an inactivity gap."""
    return _run_stream_job(BikeSessions, spark, data_dir)


STREAM_BIKE_SESSIONS_SQL = f"""{WITH_RIDES},
marked AS (
    SELECT *, start_ts > INTERVAL 1800 SECOND + max(end_ts) OVER (
        PARTITION BY bike_id ORDER BY {TRIP_KEY_COLUMNS} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM rides
)
SELECT bike_id, min(start_ts) AS session_start, max(end_ts) AS session_end, count(*) AS ride_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike_id ORDER BY {TRIP_KEY_COLUMNS}) AS session_number FROM marked)
GROUP BY bike_id, session_number
"""


def stream_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stations across all years, with their first and last trip dates."""
    return _run_stream_job(StationList, spark, data_dir)


STREAM_STATION_LIST_SQL = f"""{WITH_ENDS}
SELECT {STATION_COLUMNS}, min(start_date) AS first_date, max(start_date) AS last_date FROM ends GROUP BY ALL
"""
