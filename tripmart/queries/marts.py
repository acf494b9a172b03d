"""Mart queries computed directly from the staged trips."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import marts
from tripmart.operators.ordering import with_row_number
from tripmart.queries.inputs import read_clean, read_raw
from tripmart.queries.shared_sql import (
    AGE_BRACKET_LABELS,
    STATION_COLUMNS,
    USAGE_AGGREGATES,
    WITH_CLEAN,
    WITH_ENDS,
    missing,
)
from tripmart.schemas import STATION_KEY
from tripmart.sources.tables import read_table

_DATE_SPAN = "min(start_date) AS first_date, max(start_date) AS last_date"


def trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and total minutes by day."""
    return marts.trips_daily(read_clean(spark, data_dir))


TRIPS_DAILY_SQL = f"{WITH_CLEAN} SELECT batch_year, start_date, {USAGE_AGGREGATES} FROM clean GROUP BY ALL"


def trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and total minutes by day and start hour."""
    return marts.trips_hourly(read_clean(spark, data_dir))


TRIPS_HOURLY_SQL = f"{WITH_CLEAN} SELECT batch_year, start_date, start_hour, {USAGE_AGGREGATES} FROM clean GROUP BY ALL"


def rider_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day, gender, age bracket and user type, including combinations with no trips."""
    return marts.rider_demographics(
        read_clean(spark, data_dir), read_raw(spark, data_dir)
    )


RIDER_GRID_CTE = f"""
rider_grid AS (
    SELECT batch_year, start_date, gender, age_bracket, user_type, count(bike_id) AS trip_count
    FROM (SELECT batch_year, start_date, unnest({AGE_BRACKET_LABELS}) AS age_bracket FROM clean GROUP BY batch_year, start_date)
    JOIN (SELECT DISTINCT batch_year, gender FROM trips WHERE NOT {missing("gender")}) USING (batch_year)
    JOIN (SELECT DISTINCT batch_year, user_type FROM trips WHERE NOT {missing("user_type")}) USING (batch_year)
    LEFT JOIN clean USING (batch_year, start_date, gender, age_bracket, user_type)
    GROUP BY ALL
)"""
RIDER_DEMOGRAPHICS_SQL = f"{WITH_CLEAN}, {RIDER_GRID_CTE} SELECT * FROM rider_grid"


def gender_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly rider demographics joined with gender labels from master data."""
    demographics_df = marts.rider_demographics(
        read_clean(spark, data_dir), read_raw(spark, data_dir), period=()
    )
    return marts.with_gender_labels(
        demographics_df, read_table(spark, data_dir, "gender_labels")
    )


GENDER_DIMENSION_SQL = f"""{WITH_CLEAN}, {RIDER_GRID_CTE}
SELECT batch_year, gender, gender_label, age_bracket, user_type, sum(trip_count)::BIGINT AS trip_count
FROM rider_grid LEFT JOIN gender_labels USING (gender) GROUP BY ALL
"""


def start_station_daily_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by day, station ID and coordinates."""
    return marts.start_station_daily_geo(read_clean(spark, data_dir))


START_STATION_DAILY_GEO_SQL = f"""{WITH_CLEAN}
SELECT batch_year, start_date, start_station_id, start_lat, start_lon, count(*) AS trip_count FROM clean GROUP BY ALL
"""


def start_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by day and station ID."""
    return marts.start_station_daily(read_clean(spark, data_dir))


START_STATION_DAILY_SQL = f"""{WITH_CLEAN}
SELECT batch_year, start_date, start_station_id, count(*) AS trip_count FROM clean GROUP BY ALL
"""


def project_station_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each clean trip into start and end rows with the shared station schema."""
    return marts.explode_trip_ends(
        read_clean(spark, data_dir), "batch_year", "start_ts"
    )


PROJECT_STATION_COLUMNS_SQL = (
    f"{WITH_ENDS} SELECT batch_year, start_ts, side, {STATION_COLUMNS} FROM ends"
)


def start_stations_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start stations for each year."""
    return marts.get_distinct_stations(read_clean(spark, data_dir), "start")


START_STATIONS_DISTINCT_SQL = f"{WITH_ENDS} SELECT DISTINCT batch_year, {STATION_COLUMNS} FROM ends WHERE side = 'start'"


def end_stations_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct end stations for each year."""
    return marts.get_distinct_stations(read_clean(spark, data_dir), "end")


END_STATIONS_DISTINCT_SQL = f"{WITH_ENDS} SELECT DISTINCT batch_year, {STATION_COLUMNS} FROM ends WHERE side = 'end'"


def stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of start and end stations for each year."""
    return marts.stations_by_year(read_clean(spark, data_dir))


STATIONS_BY_YEAR_SQL = (
    f"{WITH_ENDS} SELECT DISTINCT batch_year, {STATION_COLUMNS} FROM ends"
)


def sort_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stations across all years, sorted by ID, coordinates and name."""
    return marts.stations_final(
        marts.explode_trip_ends(read_clean(spark, data_dir))
    ).orderBy(*STATION_KEY)


SORT_STATIONS_SQL = (
    f"{WITH_ENDS} SELECT DISTINCT {STATION_COLUMNS} FROM ends ORDER BY ALL"
)


def stations_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stations across all years, with row numbers ordered by station key."""
    return with_row_number(
        marts.stations_final(marts.explode_trip_ends(read_clean(spark, data_dir))),
        STATION_KEY,
    )


STATIONS_FINAL_SQL = f"SELECT row_number() OVER (ORDER BY {STATION_COLUMNS}) AS position, * FROM ({SORT_STATIONS_SQL})"


def bike_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and total minutes by bike and year."""
    return marts.aggregate_bike_usage(read_clean(spark, data_dir))


BIKE_USAGE_SQL = f"{WITH_CLEAN} SELECT batch_year, bike_id, {USAGE_AGGREGATES} FROM clean GROUP BY ALL"


def bike_service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trip dates by bike and year."""
    return marts.compute_bike_service_span(read_clean(spark, data_dir))


BIKE_SERVICE_SPAN_SQL = (
    f"{WITH_CLEAN} SELECT batch_year, bike_id, {_DATE_SPAN} FROM clean GROUP BY ALL"
)


def bike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trip dates, trip count and total minutes by bike and year."""
    return marts.bike_summary(read_clean(spark, data_dir))


BIKE_SUMMARY_SQL = f"SELECT * FROM ({BIKE_SERVICE_SPAN_SQL}) JOIN ({BIKE_USAGE_SQL}) USING (batch_year, bike_id)"


def bike_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the yearly bike summaries into one lifetime row per bike."""
    return marts.bike_lifetime(bike_summary(spark, data_dir))


BIKE_LIFETIME_SQL = f"""{WITH_CLEAN}
SELECT bike_id, {_DATE_SPAN}, count(DISTINCT batch_year)::INT AS year_count, {USAGE_AGGREGATES} FROM clean GROUP BY ALL
"""
