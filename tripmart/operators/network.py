"""Graph analytics with stations as nodes and trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.graph.communities import louvain_communities
from tripmart.graph.components import connected_components
from tripmart.graph.edges import symmetrize_edges
from tripmart.graph.pagerank import pagerank
from tripmart.graph.paths import shortest_paths
from tripmart.operators.quantiles import MEDIAN, compute_exact_quantiles
from tripmart.operators.stations import (
    STATION_STATE_COLUMNS,
    filter_known_station_trips,
    is_known_station,
)
from tripmart.schemas import STATION_KEY
from tripmart.workspace import materialize


def _get_trip_edges(trips: DataFrame) -> DataFrame:
    """Return trips between known stations as edges from `src` to `dst`, excluding self-loops."""
    edges = filter_known_station_trips(trips).withColumnsRenamed(
        {"start_station_id": "src", "end_station_id": "dst"}
    )
    return edges.filter(F.col("src") != F.col("dst"))


def _build_weighted_edges(trips: DataFrame) -> DataFrame:
    return (
        _get_trip_edges(trips).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each station's PageRank score, with edges weighted by trip count."""
    return pagerank(_build_weighted_edges(trips)).toDF("station_id", "score")


def find_station_networks(trips: DataFrame) -> DataFrame:
    """Assign each station to its network, a connected component labeled by its smallest station id."""
    start, end = (
        F.when(is_known_station(name), F.col(name))
        for name in ("start_station_id", "end_station_id")
    )
    # A trip with one unknown endpoint becomes a self-loop, keeping the known station without linking it to another.
    edges = trips.select(
        F.coalesce(start, end).alias("src"), F.coalesce(end, start).alias("dst")
    ).dropna()
    return connected_components(edges).toDF("station_id", "network_id", "network_size")


def detect_station_communities(trips: DataFrame) -> DataFrame:
    """Return each station's trip count and Louvain community, a group of stations within which most trips stay."""
    edges = materialize(_build_weighted_edges(trips), "flows")
    degrees = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("trip_count"))
    )
    return degrees.join(louvain_communities(edges), "node").select(
        F.col("node").alias("station_id"),
        "trip_count",
        F.col("group").alias("community_id"),
    )


def compute_travel_times_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the station with the most departures, weighting edges by median trip duration."""
    valid_trips = _get_trip_edges(trips).filter(F.col("trip_duration") > 0)
    edges = materialize(
        compute_exact_quantiles(
            valid_trips, ["src", "dst"], "trip_duration", {"weight": MEDIAN}
        ),
        "legs",
    )
    departures = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("size").alias("departures")
    )
    hub = departures.orderBy(F.desc("departures"), "node").limit(1)
    return shortest_paths(edges.select("src", "dst", "weight"), hub).toDF(
        "station_id", "total_seconds", "leg_count"
    )


def resolve_station_identity(stations: DataFrame) -> DataFrame:
    """Assign each station record a canonical `place_id`, the smallest id its physical station ever had.

    Records match if they share an id (renamed or moved) or a name and coordinates (renumbered). Each id is
    linked only to the smallest id at its site, which connects them all without generating every pair.
    """
    stations = materialize(stations.filter(is_known_station()), "stations")
    site_min_ids = stations.groupBy(*STATION_STATE_COLUMNS).agg(
        F.min("station_id").alias("dst")
    )
    edges = stations.join(site_min_ids, list(STATION_STATE_COLUMNS)).withColumnRenamed(
        "station_id", "src"
    )
    place_ids = connected_components(edges).select(
        F.col("node").alias("station_id"), F.col("group").alias("place_id")
    )
    resolved_stations = stations.join(place_ids, "station_id")
    variant_counts = resolved_stations.groupBy("place_id").agg(
        F.count("*").alias("variant_count")
    )
    return resolved_stations.join(variant_counts, "place_id").select(
        *STATION_KEY, "place_id", "variant_count"
    )
