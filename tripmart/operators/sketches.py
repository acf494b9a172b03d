"""Estimates from bounded-size sketches, for metrics whose exact computation would shuffle every trip."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import trip_count
from tripmart.operators.quantiles import compute_exact_quantiles
from tripmart.operators.stations import filter_known_station_trips

FLEET_SKETCH_SCHEMA = (
    "start_station_id bigint, batch_year int, trip_count bigint, bikes binary"
)

# 2**13 HyperLogLog registers: about 4 kB per sketch, with a standard error of 1.2%.
_REGISTER_BITS = 13

_QUANTILES = {f"p{percent}_seconds": Fraction(percent, 100) for percent in (50, 90, 99)}

# Spark aggregates up to 128 sketches per task before falling back to sort-based aggregation.
_ROUTE_SHARDS = 100


def fleet_sketches(trips: DataFrame) -> DataFrame:
    """Count departures and build a HyperLogLog sketch of bike ids per station and year."""
    return trips.groupBy("start_station_id", "batch_year").agg(
        trip_count(), F.hll_sketch_agg("bike_id", _REGISTER_BITS).alias("bikes")
    )


def estimate_active_fleet(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes per station and year, per station, per year and overall; null marks a rollup."""
    return sketches.cube("start_station_id", "batch_year").agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bike_estimate"),
    )


def compute_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 trip durations per start station, plus an overall row with a null station id.

    Durations are whole seconds, so a histogram is exact and as compact as a sketch. Unlike a single sketch per
    group, the histogram for a busy station or for all trips can be merged across many tasks.
    """
    counts = trips.groupBy("start_station_id", "trip_duration").agg(trip_count())
    rollup_counts = counts.withColumn(
        "start_station_id", F.explode(F.array("start_station_id", F.lit(None)))
    )
    quantiles = compute_exact_quantiles(
        rollup_counts,
        ["start_station_id"],
        "trip_duration",
        _QUANTILES,
        weight="trip_count",
    )
    return quantiles.select(
        "start_station_id", F.col("size").alias("trip_count"), *_QUANTILES
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find routes with at least `min_share` of all trips, allowing false positives just below the threshold.

    Routes are hashed into shards with one frequent-items sketch each, so no single task merges them all. A sketch
    never undercounts a route that it reports. It overcounts by a few times the shard's infrequent-route trip count
    divided by the sketch size, which is about 5% of `min_share`.
    """
    start = F.col("start_station_id")
    end = F.col("end_station_id")
    max_items_tracked = math.ceil(0.75 / min_share)
    shards = (
        filter_known_station_trips(trips)
        .select(F.concat_ws(" ", start, end).alias("route"))
        .groupBy(F.pmod(F.xxhash64("route"), F.lit(_ROUTE_SHARDS)))
        .agg(
            trip_count(),
            F.expr(
                f"approx_top_k(route, {max_items_tracked}, {max_items_tracked})"
            ).alias("routes"),
        )
    )
    station_ids = F.split("item", " ").cast("array<bigint>")
    return (
        shards.agg(
            F.sum("trip_count").alias("total_trips"),
            F.flatten(F.collect_list("routes")).alias("routes"),
        )
        .select("total_trips", F.inline("routes"))
        .filter(F.col("count") / F.col("total_trips") >= min_share)
        .select(
            station_ids[0].alias("start_station_id"),
            station_ids[1].alias("end_station_id"),
            F.col("count").alias("trip_estimate"),
            "total_trips",
        )
    )
