"""Queries on station traffic, master data and proximity."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import stations
from tripmart.plans.load import collect_batch_years
from tripmart.plans.masters import StationMaster
from tripmart.queries.inputs import read_clean
from tripmart.queries.shared_sql import (
    STATION_COLUMNS,
    WITH_CLEAN,
    WITH_ENDS,
    distance_metres,
)
from tripmart.workspace import Workspace, materialize, generate_temp_path


def station_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly departures and arrivals per station and classify it as origin, destination or both."""
    return stations.classify_station_roles(read_clean(spark, data_dir))


STATION_ROLES_SQL = f"""{WITH_ENDS}
SELECT batch_year, {STATION_COLUMNS}, count(*) FILTER (side = 'start') AS departures,
       count(*) FILTER (side = 'end') AS arrivals,
       CASE WHEN arrivals = 0 THEN 'origin' WHEN departures = 0 THEN 'destination' ELSE 'both' END AS role
FROM ends GROUP BY batch_year, {STATION_COLUMNS}
"""


def station_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten stations per year, ranked separately by departures and arrivals."""
    return stations.rank_stations(read_clean(spark, data_dir))


STATION_RANKINGS_SQL = f"""{WITH_ENDS},
counted AS (
    SELECT trip_year, side, station_id, first(station_name ORDER BY trips DESC, station_name) AS station_name,
           sum(trips)::BIGINT AS trip_count
    FROM (SELECT year(start_date)::INT AS trip_year, side, station_id, station_name, count(*) AS trips
          FROM ends WHERE station_id <> 0 GROUP BY ALL)
    GROUP BY trip_year, side, station_id
)
SELECT trip_year, side, ranking,
       row_number() OVER (PARTITION BY trip_year, side, ranking ORDER BY sign * trip_count, station_id)::INT
           AS position,
       station_id, station_name, trip_count
FROM (SELECT *, unnest(['top', 'bottom']) AS ranking, unnest([-1, 1]) AS sign FROM counted) QUALIFY position <= 10
"""


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, with each route's rank and reverse-direction trip count."""
    return stations.build_route_matrix(read_clean(spark, data_dir))


ROUTE_MATRIX_SQL = f"""{WITH_CLEAN},
routes AS (
    SELECT start_station_id, end_station_id, count(*) AS trip_count, avg(trip_duration) / 60 AS mean_minutes,
           count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS origin_share,
           row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id)::INT AS origin_rank
    FROM clean WHERE start_station_id <> 0 AND end_station_id <> 0 GROUP BY start_station_id, end_station_id
)
SELECT routes.*, coalesce(back.trip_count, 0) AS return_count
FROM routes LEFT JOIN routes back
     ON back.start_station_id = routes.end_station_id AND back.end_station_id = routes.start_station_id
"""


def station_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departures per station with rolling 7-day and 28-day totals."""
    return stations.compute_station_rolling_demand(read_clean(spark, data_dir))


STATION_ROLLING_DEMAND_SQL = f"""{WITH_CLEAN}
SELECT *, (sum(trip_count) OVER (in_time RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS trips_7d,
       (sum(trip_count) OVER (in_time RANGE INTERVAL 27 DAY PRECEDING))::BIGINT AS trips_28d
FROM (SELECT start_station_id, start_date, count(*) AS trip_count FROM clean GROUP BY ALL)
WINDOW in_time AS (PARTITION BY start_station_id ORDER BY start_date)
"""


def station_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stations into a new master table one year at a time and return the table."""
    master = StationMaster(spark, generate_temp_path(spark, "masters"))
    with Workspace(spark, "stations") as workspace:
        yearly_stations_df = workspace.save(
            stations.get_latest_stations(read_clean(spark, data_dir), "batch_year")
        )
        for year in collect_batch_years(yearly_stations_df):
            master.merge(yearly_stations_df, [year])
    return master.read()


STATION_MASTER_UPSERT_SQL = f"""{WITH_ENDS}
SELECT station_id, station_name, station_lat, station_lon, min(start_ts) OVER station AS first_seen,
       start_ts AS last_seen, count(*) OVER station AS sighting_count
FROM ends WHERE station_id <> 0
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (station ORDER BY start_ts DESC, station_name DESC, station_lat DESC, station_lon DESC) = 1
"""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and coordinates."""
    return stations.build_station_history(read_clean(spark, data_dir))


STATION_HISTORY_SQL = f"""{WITH_ENDS},
states AS (
    SELECT start_date, {STATION_COLUMNS}, (station_name, station_lat, station_lon) AS state
    FROM ends WHERE station_id <> 0 GROUP BY start_date, {STATION_COLUMNS}
    QUALIFY row_number() OVER (PARTITION BY station_id, start_date ORDER BY count(*) DESC, state) = 1
),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY start_date)
)
SELECT station_id, (row_number() OVER in_time)::INT AS version, station_name, station_lat, station_lon,
       start_date AS valid_from, lead(start_date) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY station_id ORDER BY start_date)
"""


def station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, retained and churned stations per year."""
    return stations.compute_station_churn(read_clean(spark, data_dir))


STATION_CHURN_SQL = f"""{WITH_ENDS},
active AS (SELECT DISTINCT year(start_date) AS active_year, station_id FROM ends WHERE station_id <> 0),
counted AS (
    SELECT trip_year, (SELECT count(*) FROM active WHERE active_year = trip_year) AS active_count,
           (SELECT count(*) FROM active WHERE active_year = trip_year - 1) AS active_before,
           (SELECT count(*) - count(DISTINCT station_id) FROM active
            WHERE active_year IN (trip_year - 1, trip_year)) AS kept_count
    FROM (SELECT unnest(generate_series(min(year(start_date)), max(year(start_date))))::INT AS trip_year FROM clean)
)
SELECT trip_year, active_count, kept_count, active_count - kept_count AS gained_count,
       active_before - kept_count AS lost_count
FROM counted
"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a station had no trips while the rest of the system was active."""
    return stations.detect_station_outages(read_clean(spark, data_dir))


STATION_OUTAGES_SQL = f"""{WITH_ENDS},
known AS (SELECT station_id AS id, start_date AS seen, count(*) AS trips FROM ends WHERE station_id <> 0 GROUP BY ALL),
totals AS (SELECT seen, sum(trips) AS trips FROM known GROUP BY ALL),
gaps AS (
    SELECT id AS station_id, seen + 1 AS silent_from,
           lead(seen) OVER (PARTITION BY id ORDER BY seen) - 1 AS silent_until
    FROM known QUALIFY coalesce(silent_from <= silent_until, true)
)
SELECT *, (SELECT sum(trips) FROM known WHERE id = station_id AND seen BETWEEN silent_from - 28 AND silent_from - 1)
          * (SELECT sum(trips) FROM totals WHERE seen BETWEEN silent_from AND coalesce(silent_until, seen))
          / (SELECT sum(trips) FROM totals WHERE seen BETWEEN silent_from - 28 AND silent_from - 1) AS expected_trips
FROM gaps WHERE expected_trips >= 15
"""


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs whose latest coordinates are within 500 metres of each other."""
    return stations.find_station_neighbours(
        materialize(
            stations.get_latest_stations(read_clean(spark, data_dir)), "stations"
        )
    )


STATION_NEIGHBOURS_SQL = f"""
WITH placed AS (
    SELECT station_id, station_lat AS lat, station_lon AS lon FROM ({STATION_MASTER_UPSERT_SQL})
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
)
SELECT a.station_id, b.station_id AS neighbour_id, {distance_metres("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_m
FROM placed a JOIN placed b ON a.station_id < b.station_id WHERE distance_m <= 500
"""
