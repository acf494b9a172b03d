"""Graph queries on the station network."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import network
from tripmart.operators.marts import stations_final, explode_trip_ends
from tripmart.queries.inputs import read_clean
from tripmart.queries.shared_sql import STATION_COLUMNS, WITH_CLEAN, WITH_ENDS

# Connected components, labelled by minimum node ID. `links` must have edges in both directions and a self-loop per node.
_COMPONENTS_SUBQUERY = """(
    WITH RECURSIVE reach AS (SELECT src, dst FROM links UNION SELECT reach.src, links.dst FROM reach
                             JOIN links ON links.src = reach.dst)
    SELECT src AS station_id, min(dst) AS component FROM reach GROUP BY ALL
)"""


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank on the trip graph."""
    return network.compute_station_pagerank(read_clean(spark, data_dir))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into the connected components of the trip graph."""
    return network.find_station_networks(read_clean(spark, data_dir))


STATION_NETWORKS_SQL = f"""{WITH_ENDS},
links AS (
    SELECT * FROM (SELECT start_station_id AS src, end_station_id AS dst FROM clean
                   UNION SELECT end_station_id, start_station_id FROM clean
                   UNION SELECT station_id, station_id FROM ends)
    WHERE src <> 0 AND dst <> 0
)
SELECT station_id, component AS network_id, count(*) OVER (PARTITION BY component) AS network_size FROM {_COMPONENTS_SUBQUERY}
"""


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service areas in which most trips are internal."""
    return network.detect_station_communities(read_clean(spark, data_dir))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times over observed routes from the busiest station to each reachable station."""
    return network.compute_travel_times_from_hub(read_clean(spark, data_dir))


TRAVEL_TIMES_FROM_HUB_SQL = f"""{WITH_CLEAN},
legs AS (
    SELECT start_station_id AS src, end_station_id AS dst, count(*) AS trips,
           list_sort(list(trip_duration))[(count(*) + 1) // 2] AS seconds
    FROM clean WHERE trip_duration > 0 AND src <> dst AND src <> 0 AND dst <> 0 GROUP BY ALL
)
SELECT * FROM (
    WITH RECURSIVE best (station_id, total_seconds, leg_count) USING KEY (station_id) AS (
        (SELECT src, 0::BIGINT, 0 FROM legs GROUP BY src ORDER BY sum(trips) DESC, src LIMIT 1)
        UNION ALL
        SELECT dst, min(best.total_seconds + seconds), min(best.leg_count) + 1
        FROM best JOIN legs ON src = best.station_id LEFT JOIN recurring.best known ON known.station_id = dst
        WHERE known.station_id IS NULL OR best.total_seconds + seconds < known.total_seconds GROUP BY dst
    )
    SELECT * FROM best
)
"""


def station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution to map station records to physical locations."""
    return network.resolve_station_identity(
        stations_final(explode_trip_ends(read_clean(spark, data_dir)))
    )


STATION_IDENTITY_SQL = f"""{WITH_ENDS},
stations AS (SELECT DISTINCT {STATION_COLUMNS} FROM ends WHERE station_id <> 0),
links AS (
    SELECT a.station_id AS src, b.station_id AS dst
    FROM stations a JOIN stations b USING (station_name, station_lat, station_lon)
)
SELECT {STATION_COLUMNS}, component AS place_id, count(*) OVER (PARTITION BY component) AS variant_count
FROM stations JOIN {_COMPONENTS_SUBQUERY} USING (station_id)
"""
