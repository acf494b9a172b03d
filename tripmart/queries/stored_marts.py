"""Queries on the CSV marts written by legacy loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import stored_marts
from tripmart.operators.marts import bike_summary
from tripmart.plans.load import collect_batch_years
from tripmart.plans.masters import BikeHistory
from tripmart.plans.migration import finalize_stations, migrate_marts
from tripmart.queries.inputs import read_clean, read_raw
from tripmart.queries.shared_sql import (
    STATION_COLUMNS,
    WITH_CLEAN,
    parse_integer,
    is_integer_text,
    missing,
    number,
    null_if_missing,
)
from tripmart.sinks.sorted_export import read_with_position
from tripmart.sources.mart_files import read_mart_lines
from tripmart.sources.tables import read_table
from tripmart.workspace import generate_temp_path

# `files`: each file's `header`. `lines`: data lines split into `fields`. `mart_rows`: lines with the header's field count.
_MART_CTES = r"""
records AS (
    SELECT run_id, file_name, [
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> ''
    ] AS records
    FROM mart_files WHERE starts_with(file_name, 'mart_')
),
files AS (SELECT run_id, file_name, records[1] AS header FROM records),
lines AS (SELECT run_id, file_name, records[1] AS header, unnest(records[2:]) AS fields FROM records),
mart_rows AS (SELECT * FROM lines WHERE len(fields) = len(header))
"""


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _date(name: str) -> str:
    expr = _field(name)
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d *') AND NOT contains({expr}, '0000')
        THEN TRY_CAST({expr} AS DATE) END"""


def audit_mart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored mart file's validation status and its well-formed, malformed and duplicate row counts."""
    return stored_marts.audit_files(
        read_mart_lines(read_table(spark, data_dir, "mart_files"))
    )


AUDIT_MART_FILES_SQL = f"""WITH {_MART_CTES}
SELECT run_id, file_name,
       CASE WHEN files.header IS NULL THEN 'empty'
            WHEN list_contains(files.header, CASE file_name WHEN 'mart_bikes.csv' THEN 'bikeid'
                WHEN 'mart_distinct_stations.csv' THEN 'station id' ELSE 'startdate' END) THEN 'ok'
            ELSE 'keyless' END AS status,
       coalesce(len(files.header), 0)::INT AS column_count,
       count(*) FILTER (len(fields) = len(files.header)) AS row_count,
       count(*) FILTER (len(fields) <> len(files.header)) AS ragged_count,
       row_count - count(DISTINCT fields) FILTER (len(fields) = len(files.header)) AS repeated_count
FROM files LEFT JOIN lines USING (run_id, file_name) GROUP BY run_id, file_name, files.header
"""


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored mart file, or null if the file has no header."""
    return stored_marts.count_rows(
        read_mart_lines(read_table(spark, data_dir, "mart_files"))
    )


MART_ROW_COUNTS_SQL = f"""
SELECT run_id, file_name, CASE WHEN status <> 'empty' THEN row_count END AS row_count FROM ({AUDIT_MART_FILES_SQL})
"""


def scan_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each stored mart file: inferred type and counts of present and missing values."""
    return stored_marts.profile_columns(
        read_mart_lines(read_table(spark, data_dir, "mart_files"))
    )


SCAN_MART_CSV_SQL = f"""WITH {_MART_CTES},
named AS (SELECT run_id, file_name, generate_subscripts(header, 1) AS place, unnest(header) AS column_name FROM files),
counted AS (
    SELECT run_id, file_name, place, column_name, count(fields) AS row_count,
           count(*) FILTER (NOT {missing("fields[place]")}) AS present_count,
           count(*) FILTER ({is_integer_text("fields[place]")}) AS integers, count({number("fields[place]")}) AS numbers
    FROM named LEFT JOIN mart_rows USING (run_id, file_name) GROUP BY ALL
)
SELECT run_id, file_name, place::INT AS position, column_name,
       CASE present_count WHEN 0 THEN NULL WHEN integers THEN 'long' WHEN numbers THEN 'double' ELSE 'string' END
           AS inferred_type,
       present_count, row_count - present_count AS missing_count
FROM counted
"""


def reconcile_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that trip totals are consistent across the marts of each stored run."""
    files_df = read_table(spark, data_dir, "mart_files")
    file_names = (mart.file_name for mart in stored_marts.TRIP_TOTAL_MARTS.values())
    return stored_marts.reconcile_runs(read_mart_lines(files_df, *file_names), files_df)


RECONCILE_STORED_MARTS_SQL = f"""WITH {_MART_CTES},
counts AS (SELECT run_id, file_name, sum({parse_integer(_field("count"))})::BIGINT AS trips FROM mart_rows GROUP BY ALL),
totals AS (
    SELECT run_id, file_name, coalesce(trips, 0) AS trips
    FROM files LEFT JOIN counts USING (run_id, file_name) WHERE list_contains(header, 'count')
)
SELECT run_id, max(trips) FILTER (file_name = 'mart_trips_daily.csv') AS daily_trips,
       max(trips) FILTER (file_name = 'mart_trips_hourly.csv') AS hourly_trips,
       max(trips) FILTER (file_name = 'mart_start_stations.csv') AS station_trips,
       max(trips) FILTER (file_name = 'mart_bikes.csv') AS bike_trips,
       max(trips) FILTER (file_name = 'mart_customers.csv') AS rider_trips,
       coalesce(daily_trips = hourly_trips AND daily_trips = station_trips AND daily_trips = bike_trips
           AND rider_trips <= daily_trips, false) AS consistent
FROM (SELECT DISTINCT run_id FROM mart_files) LEFT JOIN totals USING (run_id) GROUP BY run_id
"""


def finalize_stored_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, deduplicate and sort the stored yearly station lists, and return the result with row numbers."""
    files_df = read_table(spark, data_dir, "mart_files")
    export = finalize_stations(files_df, generate_temp_path(spark, "export"))
    return read_with_position(export).select("position", *export.struct.names)


FINALIZE_STORED_STATIONS_SQL = f"""WITH {_MART_CTES},
stations AS (
    SELECT DISTINCT {parse_integer(_field("station id"))} AS station_id, {number(_field("station latitude"))} AS station_lat,
           {number(_field("station longitude"))} AS station_lon, {null_if_missing(_field("station name"))} AS station_name
    FROM mart_rows WHERE file_name = 'mart_distinct_stations.csv'
)
SELECT row_number() OVER (ORDER BY station_id NULLS FIRST, station_lat NULLS FIRST, station_lon NULLS FIRST,
                          station_name NULLS FIRST) AS position, {STATION_COLUMNS}
FROM stations
"""


def migrate_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored marts to typed tables and return the hourly mart aggregated across all runs."""
    tables = migrate_marts(
        read_table(spark, data_dir, "mart_files"), generate_temp_path(spark, "migrated")
    )
    agg_exprs = (
        F.try_sum(name).alias(name) for name in ("trip_count", "total_minutes")
    )
    return (
        tables[stored_marts.HOURLY.table_name]
        .read()
        .groupBy("start_date", "start_hour")
        .agg(*agg_exprs)
    )


MIGRATE_STORED_MARTS_SQL = f"""WITH {_MART_CTES},
hours AS (
    SELECT {_date("startdate")} AS start_date,
           {parse_integer(f"regexp_replace({_field('starthour')}, ':$', '')", "INT")} AS start_hour,
           {parse_integer(_field("count"))} AS trips, {number(_field("sum"))} AS minutes
    FROM (SELECT DISTINCT * FROM mart_rows WHERE file_name = 'mart_trips_hourly.csv')
)
SELECT start_date, start_hour, sum(trips)::BIGINT AS trip_count, sum(minutes) AS total_minutes
FROM hours WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""


def merge_bike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bike lifetime table from the stored marts, merge in the staged trips and return the result."""
    history = BikeHistory(spark, generate_temp_path(spark, "masters"))
    history.merge_stored_marts(read_table(spark, data_dir, "mart_files"))
    history.merge(
        bike_summary(read_clean(spark, data_dir)),
        collect_batch_years(read_raw(spark, data_dir)),
    )
    return history.read()


MERGE_BIKE_HISTORY_SQL = f"""{WITH_CLEAN}, {_MART_CTES},
stored_rows AS (
    SELECT {parse_integer(_field("bikeid"))} AS bike_id, {_date("min")} AS first_date, {_date("max")} AS last_date,
           {parse_integer(_field("count"))} AS trips, {number(_field("sum"))} AS minutes, 'stored' AS origin
    FROM (SELECT DISTINCT * FROM mart_rows WHERE file_name = 'mart_bikes.csv')
)
SELECT bike_id, min(first_date) AS first_date, max(last_date) AS last_date, sum(trips)::BIGINT AS trip_count,
       sum(minutes) AS total_minutes, if(count(DISTINCT origin) = 2, 'both', min(origin)) AS found_in
FROM (SELECT * FROM stored_rows WHERE COLUMNS(*) IS NOT NULL
      UNION ALL SELECT bike_id, start_date, start_date, 1, trip_minutes, 'new' FROM clean)
GROUP BY bike_id
"""
