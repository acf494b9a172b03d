"""Fleet queries covering bike movements, idle time, usage and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import fleet, rebalancing, rides, suspects
from tripmart.queries.inputs import read_clean, read_rides, read_stock
from tripmart.queries.shared_sql import (
    TRIP_KEY_COLUMNS,
    WITH_CLEAN,
    WITH_RIDES,
    distance_metres,
)
from tripmart.sources.tables import read_table

_WITH_IDLE_INTERVALS = f"""{WITH_RIDES},
pauses AS (
    SELECT bike_id, start_ts, lag(end_station_id) OVER in_order AS from_station_id, start_station_id AS to_station_id,
           date_diff('second', lag(end_ts) OVER in_order, start_ts) AS seconds
    FROM rides WINDOW in_order AS (PARTITION BY bike_id ORDER BY {TRIP_KEY_COLUMNS})
    QUALIFY seconds >= 0 AND from_station_id <> 0 AND to_station_id <> 0
)"""


def bike_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that start before an earlier ride on the same bike has ended."""
    return rides.find_overlapping_rides(read_rides(spark, data_dir))


BIKE_OVERLAPPING_RIDES_SQL = f"""{WITH_RIDES},
numbered AS (SELECT *, row_number() OVER (ORDER BY {TRIP_KEY_COLUMNS}) AS place FROM rides)
SELECT ride.* EXCLUDE (end_ts, place), count(*) AS overlap_count, max(earlier.end_ts) AS busy_until
FROM numbered ride JOIN numbered earlier
     ON earlier.bike_id = ride.bike_id AND earlier.place < ride.place AND earlier.end_ts > ride.start_ts
GROUP BY ALL
"""


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per day."""
    return rides.compute_peak_bikes_in_use(read_rides(spark, data_dir))


PEAK_BIKES_IN_USE_SQL = f"""{WITH_RIDES}
SELECT moment::DATE AS start_date, count(*) AS peak_rides, moment AS peak_ts
FROM (SELECT DISTINCT start_ts AS moment FROM rides) JOIN rides ON start_ts <= moment AND moment < end_ts
GROUP BY moment QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY peak_rides DESC, moment) = 1
"""


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departures and arrivals per station, with the bikes and free docks required at midnight."""
    return rides.compute_station_daily_balance(read_rides(spark, data_dir))


STATION_DAILY_BALANCE_SQL = f"""{WITH_RIDES},
events AS (
    SELECT start_station_id AS station_id, start_ts AS moment, -1 AS change FROM rides
    UNION ALL SELECT end_station_id, end_ts, 1 FROM rides
)
SELECT station_id, moment::DATE AS event_date, count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (SELECT *, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM events)
WHERE station_id <> 0 GROUP BY ALL
"""


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate time spent empty or full, and missed departures and returns, per station and day."""
    return rides.simulate_station_availability(
        read_rides(spark, data_dir), read_stock(spark, data_dir)
    )


STATION_AVAILABILITY_SQL = f"""{WITH_RIDES.replace("WITH", "WITH RECURSIVE", 1)},
events AS (
    SELECT start_station_id AS station_id, start_ts AS moment, -1 AS change FROM rides
    UNION ALL SELECT end_station_id, end_ts, 1 FROM rides
),
steps AS (
    SELECT station_id, moment::DATE AS stock_date, epoch(moment::TIME)::BIGINT AS second, sum(change)::BIGINT AS net,
           row_number() OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS step
    FROM events WHERE station_id <> 0 GROUP BY station_id, moment
),
replay(station_id, stock_date, docks, step, second, wanted) AS (
    SELECT station_id, stock_date, docks, 0::BIGINT, 0::BIGINT, least(bikes, docks)::BIGINT FROM station_stock
    WHERE COLUMNS(*) IS NOT NULL AND docks >= 0 AND bikes >= 0 AND abs(lat) <= 90 AND abs(lon) <= 180
    UNION ALL
    SELECT station_id, stock_date, docks, steps.step, steps.second, least(greatest(wanted, 0), docks) + net
    FROM replay JOIN steps USING (station_id, stock_date) WHERE steps.step = replay.step + 1
)
SELECT station_id, stock_date, sum(greatest(-wanted, 0))::BIGINT AS missed_departures,
       sum(greatest(wanted - docks, 0))::BIGINT AS missed_returns,
       sum(if(wanted <= 0 OR docks = 0, lasts, 0))::BIGINT AS empty_seconds,
       sum(if(wanted >= docks OR docks = 0, lasts, 0))::BIGINT AS full_seconds
FROM (SELECT *, lead(second, 1, 86400) OVER (PARTITION BY station_id, stock_date ORDER BY step) - second AS lasts
      FROM replay)
GROUP BY ALL
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations by the operator, per station pair and month."""
    return rides.count_bike_relocations(read_rides(spark, data_dir))


BIKE_RELOCATIONS_SQL = f"""{_WITH_IDLE_INTERVALS}
SELECT date_trunc('month', start_ts)::DATE AS month_start, from_station_id, to_station_id, count(*) AS move_count,
       count(DISTINCT bike_id) AS bike_count
FROM pauses WHERE from_station_id <> to_station_id GROUP BY ALL
"""


def bike_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bike idle time between consecutive rides, per station."""
    return rides.summarize_bike_idle_time(read_rides(spark, data_dir))


BIKE_IDLE_TIME_SQL = f"""{_WITH_IDLE_INTERVALS}
SELECT to_station_id AS station_id, count(*) AS wait_count,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM pauses WHERE from_station_id = to_station_id GROUP BY ALL
"""


def bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total distance and average speed of each bike."""
    return fleet.bike_mileage(read_clean(spark, data_dir))


BIKE_MILEAGE_SQL = f"""{WITH_CLEAN}
SELECT bike_id, count(*) AS trip_count, count(*) FILTER (measured) AS measured_count,
       coalesce(sum(km) FILTER (measured), 0) AS total_km,
       total_km / (sum(trip_duration) FILTER (measured) / 3600) AS mean_kmh
FROM (SELECT *, {distance_metres("start_lat", "start_lon", "end_lat", "end_lon")} / 1000 AS km,
             trip_duration > 0 AND (start_lat <> 0 OR start_lon <> 0) AND (end_lat <> 0 OR end_lon <> 0) AS measured
      FROM clean)
GROUP BY bike_id
"""


def fleet_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly bike retention, with cohorts defined by the year of each bike's first trip."""
    return fleet.fleet_cohorts(read_clean(spark, data_dir))


FLEET_COHORTS_SQL = f"""{WITH_CLEAN},
bikes AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM (SELECT bike_id, year(min(start_date))::INT AS cohort_year FROM clean GROUP BY ALL)
)
SELECT cohort_year, year(start_date)::INT AS trip_year, count(DISTINCT bike_id) AS active_bikes, count(*) AS trip_count,
       count(DISTINCT bike_id) / max(cohort_size) AS active_share
FROM clean JOIN bikes USING (bike_id) GROUP BY ALL
"""


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the stops of nightly van tours that move bikes from surplus stations to deficit stations."""
    balance_df = rides.compute_station_daily_balance(read_rides(spark, data_dir))
    return rebalancing.plan_tours(
        rebalancing.compute_nightly_surplus(balance_df, read_stock(spark, data_dir))
    )


def score_suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an anomaly score to each clean trip, with a reason for those flagged as suspect."""
    return suspects.score_suspect_trips(read_clean(spark, data_dir))


def suspect_score_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of the anomaly scores against staff-confirmed thefts, docking faults and test rides."""
    return suspects.compute_incident_recall(
        score_suspect_trips(spark, data_dir),
        read_table(spark, data_dir, "trip_incidents"),
    )
