"""Queries for clean trips and for inspecting how each cleaning step transforms its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import read_date, split_timestamp
from tripmart.functions.geo import round_coordinate
from tripmart.functions.measures import trip_count
from tripmart.functions.riders import BIRTH_SENTINEL
from tripmart.functions.values import is_missing, read_double, read_integer
from tripmart.operators import cleaning
from tripmart.operators.profiling import count_raw_values
from tripmart.plans.staging import with_year_month
from tripmart.queries import shared_sql as sql
from tripmart.queries.inputs import read_clean, read_for_parsing, read_parsed, read_raw
from tripmart.queries.shared_sql import WITH_CLEAN
from tripmart.schemas import FILE_KEY

_STATION_ID_COLUMNS = ("start_station_id", "end_station_id")
_INTEGER_COLUMNS = ("trip_duration", *_STATION_ID_COLUMNS, "bike_id", "birth_year")
_COORDINATE_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
_START_TIME_PARTS = r"regexp_extract_all(start_time, '\S+')"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, complete trips with derived date, hour, minutes and age bracket columns."""
    return read_clean(spark, data_dir)


CLEAN_TRIPS_SQL = f"{WITH_CLEAN} SELECT * FROM clean"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed columns of rows with no nulls after defaults are applied."""
    return (
        read_parsed(spark, data_dir)
        .filter("is_clean")
        .select(*cleaning.TYPED_NAMES.values())
    )


DROP_INCOMPLETE_ROWS_SQL = f"""{WITH_CLEAN}
SELECT * EXCLUDE (source_file, batch_year, raw, is_clean) FROM parsed WHERE is_clean
"""


def drop_missing_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips, dropping those with a missing end station ID instead of defaulting it to 0."""
    rules = cleaning.CleaningRules(drop_unknown_destinations=True)
    return cleaning.clean_trips(read_for_parsing(spark, data_dir), rules)


DROP_MISSING_END_STATION_SQL = f"""
WITH known AS (SELECT * FROM trips WHERE NOT {sql.missing("end_station_id")}), {sql.cleaning("known")}
SELECT * FROM clean
"""


def fill_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw station ID and flag missing values filled with the default."""
    raw_value = F.col("value")
    return count_raw_values(read_raw(spark, data_dir), _STATION_ID_COLUMNS).withColumns(
        {
            "station_id": cleaning.parse_field("start_station_id", raw_value),
            "is_filled": is_missing(raw_value),
        }
    )


FILL_STATION_IDS_SQL = f"""
SELECT *, {sql.station_id("value")} AS station_id, {sql.missing("value")} AS is_filled
FROM {sql.spellings(_STATION_ID_COLUMNS)}
"""


def cast_lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value of the integer columns into `number`, e.g. `72.9` becomes 72."""
    return count_raw_values(read_raw(spark, data_dir), _INTEGER_COLUMNS).withColumn(
        "number", read_integer(F.col("value"))
    )


CAST_LENIENT_INT_SQL = f"SELECT *, {sql.parse_integer('value')} AS number FROM {sql.spellings(_INTEGER_COLUMNS)}"


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw coordinate into `degrees`."""
    return count_raw_values(read_raw(spark, data_dir), _COORDINATE_COLUMNS).withColumn(
        "degrees", read_double(F.col("value"))
    )


CAST_COORDINATES_SQL = f"SELECT *, {sql.number('value')} AS degrees FROM {sql.spellings(_COORDINATE_COLUMNS)}"


def round_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each distinct raw coordinate to the three decimal places used in mart grouping keys."""
    return cast_coordinates(spark, data_dir).withColumn(
        "rounded", round_coordinate(F.col("degrees"))
    )


ROUND_COORDINATES_SQL = (
    f"SELECT *, {sql.coordinate('value')} AS rounded FROM ({CAST_COORDINATES_SQL})"
)


def _read_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    value_counts_df = count_raw_values(read_raw(spark, data_dir), ["birth_year"]).drop(
        "column_name"
    )
    return value_counts_df.withColumn(
        "birth_year", cleaning.parse_field("birth_year", F.col("value"))
    )


_BIRTH_YEARS_SUBQUERY = f"""(
    SELECT value, value_count, {sql.birth_year("value")} AS birth_year FROM {sql.spellings(["birth_year"])}
)"""


def replace_birth_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw birth year and flag the export's null sentinel."""
    return _read_birth_years(spark, data_dir).withColumn(
        "is_sentinel", F.col("value").eqNullSafe(BIRTH_SENTINEL)
    )


REPLACE_BIRTH_SENTINEL_SQL = rf"SELECT *, value IS NOT DISTINCT FROM '\N' AS is_sentinel FROM {_BIRTH_YEARS_SUBQUERY}"


def fill_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw birth year and flag missing values filled with the default."""
    return _read_birth_years(spark, data_dir).withColumn(
        "is_filled", is_missing(F.col("value"))
    )


FILL_BIRTH_YEAR_SQL = (
    f"SELECT *, {sql.missing('value')} AS is_filled FROM {_BIRTH_YEARS_SUBQUERY}"
)


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips by duration, given in both seconds and minutes."""
    return (
        read_clean(spark, data_dir)
        .groupBy("trip_duration", "trip_minutes")
        .agg(trip_count())
    )


DURATION_MINUTES_SQL = f"""{WITH_CLEAN}
SELECT trip_duration, trip_minutes, count(*) AS trip_count FROM clean GROUP BY ALL
"""


def file_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per staged file and extract the month from the file name."""
    return with_year_month(
        read_raw(spark, data_dir)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("row_count"))
    )


FILE_YEAR_MONTH_SQL = f"""
SELECT batch_year, source_file, count(*) AS row_count, {sql.YEAR_MONTH} AS year_month FROM trips GROUP BY ALL
"""


def split_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw start time into date and time strings."""
    date_text, time_text = split_timestamp(F.col("start_time"))
    return read_raw(spark, data_dir).select(
        "start_time", date_text.alias("begin_date"), time_text.alias("begin_time")
    )


SPLIT_START_TIME_SQL = f"SELECT start_time, {_START_TIME_PARTS}[1] AS begin_date, {_START_TIME_PARTS}[2] AS begin_time FROM trips"


def parse_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw start date string and parse it using any supported date format."""
    date_counts_df = (
        split_start_time(spark, data_dir)
        .groupBy("begin_date")
        .agg(F.count("*").alias("row_count"))
    )
    return date_counts_df.withColumn("start_date", read_date(F.col("begin_date")))


PARSE_START_DATE_SQL = f"""
SELECT begin_date, count(*) AS row_count, ({sql.parse_timestamp("begin_date || ' 0:00'")})::DATE AS start_date
FROM ({SPLIT_START_TIME_SQL}) GROUP BY begin_date
"""


def start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips by raw hour prefix (e.g. `9:` or `09`) and parsed start hour."""
    hour_text = F.substring(split_timestamp(F.col("text.start_time"))[1], 1, 2).alias(
        "hour_text"
    )
    trips_df = read_parsed(spark, data_dir).filter("is_clean")
    return trips_df.groupBy(hour_text, F.hour("start_ts").alias("start_hour")).agg(
        trip_count()
    )


START_HOUR_SQL = f"""{WITH_CLEAN}
SELECT left({_START_TIME_PARTS}[2], 2) AS hour_text, hour(start_ts)::INT AS start_hour, count(*) AS trip_count
FROM (SELECT raw.start_time, start_ts FROM parsed WHERE is_clean) GROUP BY ALL
"""


def rider_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips by birth year and derived rider age."""
    return (
        read_clean(spark, data_dir).groupBy("birth_year", "rider_age").agg(trip_count())
    )


RIDER_AGE_SQL = f"{WITH_CLEAN} SELECT birth_year, rider_age, count(*) AS trip_count FROM clean GROUP BY ALL"


def age_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips by rider age and age bracket."""
    return (
        read_clean(spark, data_dir)
        .groupBy("rider_age", "age_bracket")
        .agg(trip_count())
    )


AGE_BRACKET_SQL = f"{WITH_CLEAN} SELECT rider_age, age_bracket, count(*) AS trip_count FROM clean GROUP BY ALL"
