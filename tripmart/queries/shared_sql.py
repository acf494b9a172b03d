"""Shared SQL fragments for the DuckDB reference queries.

Each `*_SQL` constant in this package defines the expected result of a Spark query and is written for
readability rather than scale. The tests run both and compare the results. Spark jobs never use this SQL.
"""

from collections.abc import Sequence

from tripmart.functions.values import MISSING_TOKENS

_MISSING_TOKEN_LITERALS = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_TIME_OF_DAY_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"

TRIP_KEY_COLUMNS = "bike_id, start_ts, trip_duration, start_station_id, end_station_id"
STATION_COLUMNS = "station_id, station_lat, station_lon, station_name"
USAGE_AGGREGATES = "count(*) AS trip_count, sum(trip_duration) / 60 AS total_minutes"
AGE_BRACKET_LABELS = "['(-1, 1]', '(1, 18]', '(18, 25]', '(25, 45]', '(45, 65]', '(65, 100]', '(100, 1000]']"


def missing(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` is null or a missing-value token."""
    return f"coalesce({expr} IN ({_MISSING_TOKEN_LITERALS}), true)"


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces `expr` with null if it is a missing-value token."""
    return f"CASE WHEN NOT {missing(expr)} THEN {expr} END"


def number(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses `expr` as an integer, truncating toward zero."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+\.?\d* *')
        THEN TRY_CAST(regexp_extract({expr}, '-?\d+') AS {data_type})
        ELSE TRY_CAST(trunc({number(expr)}) AS {data_type}) END"""


def is_integer_text(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` is a bigint string with no decimal point or exponent."""
    return rf"(regexp_full_match({expr}, ' *[+-]?\d+ *') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


def coordinate(expr: str) -> str:
    """Return SQL that parses `expr` as degrees rounded to three decimal places."""
    return f"round_even(({number(expr)}) * 1000, 0) / 1000"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as a timezone-naive timestamp, truncated to seconds."""
    formats = (
        "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']"
    )
    return rf"""CASE WHEN regexp_full_match({expr}, ' *(\d{{4}}-\d\d?-\d\d?|\d\d?/\d\d?/\d{{4}})\s+{_TIME_OF_DAY_PATTERN} *')
        AND NOT regexp_matches({expr}, '0000-|/0000')
        THEN try_strptime(regexp_replace(split_part(trim({expr}), '.', 1), '\s+', ' '), {formats}) END"""


def station_id(expr: str) -> str:
    """Return SQL that parses `expr` as a station ID, defaulting to 0 if it is missing."""
    return f"CASE WHEN {missing(expr)} THEN 0 ELSE {parse_integer(expr)} END"


def birth_year(expr: str) -> str:
    """Return SQL that parses `expr` as a birth year, defaulting to 2020 if it is unknown."""
    return rf"CASE WHEN {missing(expr)} OR {expr} = '\N' THEN 2020 ELSE {parse_integer(expr, 'INT')} END"


def unpivot_columns(columns: Sequence[str]) -> str:
    """Return a subquery that unpivots `columns` of the raw trips into `batch_year`, `column_name` and `value`."""
    selects = (
        f"SELECT batch_year, '{name}' AS column_name, {name} AS value FROM trips"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def spellings(columns: Sequence[str]) -> str:
    """Return a subquery with the raw value counts for each of `columns`."""
    return f"(SELECT column_name, value, count(*) AS value_count FROM {unpivot_columns(columns)} GROUP BY ALL)"


def distance_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance in metres between two points."""
    return f"""2 * 6371000 * asin(sqrt(least(1, greatest(0, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


YEAR_MONTH = r"CASE WHEN regexp_matches(source_file, '^\d{6}') THEN left(source_file, 6)::INT END"

AGE_BRACKET = """CASE
    WHEN rider_age BETWEEN 0 AND 1 THEN '(-1, 1]'
    WHEN rider_age BETWEEN 2 AND 18 THEN '(1, 18]'
    WHEN rider_age BETWEEN 19 AND 25 THEN '(18, 25]'
    WHEN rider_age BETWEEN 26 AND 45 THEN '(25, 45]'
    WHEN rider_age BETWEEN 46 AND 65 THEN '(45, 65]'
    WHEN rider_age BETWEEN 66 AND 100 THEN '(65, 100]'
    WHEN rider_age BETWEEN 101 AND 1000 THEN '(100, 1000]' END"""


def cleaning(source: str, prefix: str = "") -> str:
    """Build the `typed`, `parsed` and `clean` CTEs over the raw trips in `source`.

    `parsed` contains every row, with a `raw` struct and an `is_clean` flag; `clean` contains only valid trips.
    """
    return f"""
{prefix}typed AS (
    SELECT {parse_integer("trip_duration")} AS trip_duration, {parse_timestamp("start_time")} AS start_ts,
           {null_if_missing("stop_time")} AS stop_time,
           {station_id("start_station_id")} AS start_station_id,
           {null_if_missing("start_station_name")} AS start_station_name,
           {coordinate("start_lat")} AS start_lat, {coordinate("start_lon")} AS start_lon,
           {station_id("end_station_id")} AS end_station_id,
           {null_if_missing("end_station_name")} AS end_station_name,
           {coordinate("end_lat")} AS end_lat, {coordinate("end_lon")} AS end_lon,
           {parse_integer("bike_id")} AS bike_id, {null_if_missing("user_type")} AS user_type,
           {birth_year("birth_year")} AS birth_year,
           {null_if_missing("gender")} AS gender, source_file, batch_year, raw
    FROM {source} raw
),
{prefix}parsed AS (
    SELECT *, (trip_duration IS NOT NULL AND start_ts IS NOT NULL AND stop_time IS NOT NULL
        AND start_station_id IS NOT NULL AND start_station_name IS NOT NULL AND start_lat IS NOT NULL
        AND start_lon IS NOT NULL AND end_station_id IS NOT NULL AND end_station_name IS NOT NULL
        AND end_lat IS NOT NULL AND end_lon IS NOT NULL AND bike_id IS NOT NULL AND user_type IS NOT NULL
        AND birth_year IS NOT NULL AND gender IS NOT NULL) AS is_clean
    FROM {prefix}typed
),
{prefix}clean AS (
    SELECT * EXCLUDE (raw, is_clean), {YEAR_MONTH} AS year_month, start_ts::DATE AS start_date,
           hour(start_ts)::INT AS start_hour, trip_duration / 60 AS trip_minutes,
           TRY_CAST(2020 - birth_year::BIGINT AS INT) AS rider_age, {AGE_BRACKET} AS age_bracket
    FROM {prefix}parsed WHERE is_clean
)"""


WITH_CLEAN = f"WITH {cleaning('trips')}"

# `ends` has two rows per clean trip: one for the start station and one for the end station.
WITH_ENDS = f"""{WITH_CLEAN},
ends AS (
    SELECT batch_year, start_ts, start_date, 'start' AS side, start_station_id AS station_id,
           start_lat AS station_lat, start_lon AS station_lon, start_station_name AS station_name FROM clean
    UNION ALL
    SELECT batch_year, start_ts, start_date, 'end', end_station_id, end_lat, end_lon, end_station_name FROM clean
)"""

# `rides` contains the trips with a positive duration, deduplicated on the trip key.
WITH_RIDES = f"""{WITH_CLEAN},
rides AS (
    SELECT DISTINCT {TRIP_KEY_COLUMNS}, start_ts + to_seconds(trip_duration) AS end_ts FROM clean WHERE trip_duration > 0
)"""
