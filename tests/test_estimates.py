"""Tests for sketch-based estimates, checked against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support.compare import connect, collect_rows
from tripmart.operators import sketches
from tripmart.queries import estimates
from tripmart.queries.shared_sql import WITH_CLEAN


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(folder: str, query: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(f"{WITH_CLEAN} {query}").fetchall()


def test_active_fleet(spark, folder):
    keys = "start_station_id, batch_year"
    exact = query_duckdb(
        folder,
        f"SELECT {keys}, count(*), count(DISTINCT bike_id) FROM clean GROUP BY CUBE ({keys})",
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_active_fleet(spark, folder))
    }
    assert estimated == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05)) for row in exact
    }


def test_large_fleet_estimate_counts_each_bike_once_across_years(spark):
    trips = spark.range(300_000).selectExpr(
        "1L AS start_station_id", "int(id % 3) AS batch_year", "id div 3 AS bike_id"
    )
    for row in sketches.estimate_active_fleet(sketches.fleet_sketches(trips)).collect():
        assert row.bike_estimate == pytest.approx(100_000, rel=0.05)


def test_duration_quantiles(spark, folder):
    query = "SELECT start_station_id, list_sort(list(trip_duration)) FROM clean GROUP BY ROLLUP (start_station_id)"
    exact = dict(query_duckdb(folder, query))
    estimated = collect_rows(estimates.approx_duration_quantiles(spark, folder))
    assert {station: count for station, count, *_ in estimated} == {
        station: len(durations) for station, durations in exact.items()
    }
    for station, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in exact[station]
            assert bisect_left(exact[station], value) <= (quantile + 0.001) * count + 1
            assert bisect_right(exact[station], value) >= (quantile - 0.001) * count - 1


def test_busy_routes(spark, folder):
    query = "SELECT start_station_id AS a, end_station_id AS b, count(*) FROM clean"
    exact = query_duckdb(folder, f"{query} WHERE a <> 0 AND b <> 0 GROUP BY ALL")
    total = sum(trip_count for *_, trip_count in exact)
    assert set(collect_rows(estimates.approx_busy_routes(spark, folder))) == {
        (*route, total) for route in exact if 1000 * route[2] >= total
    }


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    start_station_id = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 999 == 1, -2)
        .otherwise(F.col("id"))
    )
    trips = spark.range(0, 1_500_000, 1, 2).withColumns(
        {"start_station_id": start_station_id, "end_station_id": F.lit(1)}
    )
    estimated = {
        row.start_station_id: row.trip_estimate
        for row in sketches.find_frequent_routes(trips).collect()
    }
    assert estimated == pytest.approx({-1: 500_000, -2: 1_502}, abs=150)
