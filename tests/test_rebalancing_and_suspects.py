"""Test the heuristic jobs: rebalancing tours must be feasible and injected anomalies must be flagged."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_clean_df, make_trip
from tripmart.operators.rebalancing import compute_nightly_surplus, plan_tours
from tripmart.operators.rides import get_distinct_rides, compute_station_daily_balance
from tripmart.operators.suspects import score_suspect_trips
from tripmart.queries import fleet
from tripmart.queries.inputs import read_clean, read_stock
from tripmart.schemas import TRIP_KEY
from tripmart.sources.literal import create_literal_df
from tripmart.sources.tables import SCHEMAS

SURPLUS_SCHEMA = "service_date date, station_id bigint, surplus bigint, station_lat double, station_lon double, zone_id bigint"
DAY = date(2019, 6, 2)


def compute_surplus(trips, stock):
    return compute_nightly_surplus(
        compute_station_daily_balance(get_distinct_rides(trips)), stock
    )


def assert_plan_feasible(plan, surplus, capacity: int) -> Counter:
    """Validate tours, station limits and unmet demand. Return net pickups by (service_date, station_id)."""
    net_pickups, rows = Counter(), plan.collect()
    stations = {(row.service_date, row.station_id): row for row in surplus.collect()}
    for _, tour in groupby(
        sorted(row for row in rows if row.tour_number), key=lambda stop: stop[:2]
    ):
        stops = list(tour)
        load_deltas = [
            stop.bike_count if stop.action == "pick up" else -stop.bike_count
            for stop in stops
        ]
        assert [stop.stop_number for stop in stops] == list(range(1, len(stops) + 1))
        assert [stop.load_after for stop in stops] == list(accumulate(load_deltas))
        assert all(
            0 <= stop.load_after <= capacity and stop.bike_count > 0 for stop in stops
        )
        assert stops[-1].load_after == 0
        assert (
            len(
                {stations[stop.service_date, stop.station_id].zone_id for stop in stops}
            )
            == 1
        )
        for stop, delta in zip(stops, load_deltas):
            net_pickups[stop.service_date, stop.station_id] += delta
    assert all(
        0 < bike_count / stations[key].surplus <= 1
        for key, bike_count in net_pickups.items()
    )
    unmet_demand = {
        (row.service_date, row.station_id): row.bike_count
        for row in rows
        if row.action == "left short"
    }
    assert unmet_demand == +Counter(
        {key: net_pickups[key] - station.surplus for key, station in stations.items()}
    )
    return net_pickups


def test_nightly_surplus_uses_stock_and_previous_week_demand(spark):
    start_times = (
        ["5/25/2019 8:00"] * 9
        + ["5/26/2019 8:00"] * 3
        + ["6/1/2019 8:00"]
        + ["6/2/2019 8:00"] * 6
    )
    trips = make_clean_df(
        spark,
        [
            make_trip(bike_id=bike_id, start_time=start)
            for bike_id, start in enumerate(start_times)
        ],
    )
    next_day = DAY + timedelta(1)
    stock_rows = [(72, DAY, 20, 1), (79, DAY, 20, 7), (72, next_day, 7, 1)]
    stock = create_literal_df(
        spark,
        [(*row[:2], 1, 40.7, -74.0, *row[2:]) for row in stock_rows],
        SCHEMAS["station_stock"],
    )
    surplus = compute_surplus(trips, stock).select(
        "service_date", "station_id", "surplus"
    )
    assert_same_rows(
        surplus, [(DAY, 72, 1 - (3 + 2)), (DAY, 79, 7 - 2), (next_day, 72, 1 - 7)]
    )


def test_nearby_stations_get_dedicated_tour_only_for_full_van_load(spark):
    stations = [
        (DAY, 1, 5, 40.701, -73.991, 1),
        (DAY, 2, -3, 40.702, -73.992, 1),
        (DAY, 3, -9, 40.802, -73.892, 1),
    ]
    plan = plan_tours(
        create_literal_df(spark, stations, SURPLUS_SCHEMA), van_capacity=3
    )
    assert_same_rows(
        plan.dropna().select(
            "tour_number", "stop_number", "station_id", "action", "bike_count"
        ),
        [
            (1, 1, 1, "pick up", 3),
            (1, 2, 2, "drop off", 3),
            (2, 1, 1, "pick up", 2),
            (2, 2, 3, "drop off", 2),
        ],
    )
    unmet_demand = [(None, 2, 3), (None, 3, 4)]
    pooled_plan = plan_tours(
        create_literal_df(spark, stations, SURPLUS_SCHEMA), van_capacity=20
    )
    assert_same_rows(
        pooled_plan.select("tour_number", "station_id", "bike_count"),
        [(1, 1, 5), (1, 3, 5), *unmet_demand],
    )


def test_plan_maximizes_bikes_moved_within_zone(spark, many_tasks):
    rng = random.Random(0)
    stations = [
        (
            DAY,
            station,
            rng.randint(-30, 25),
            rng.uniform(40.6, 40.8),
            rng.uniform(-74.1, -73.9),
            1,
        )
        for station in range(200)
    ]
    surplus = create_literal_df(spark, stations, SURPLUS_SCHEMA)
    net_pickups = assert_plan_feasible(
        plan_tours(surplus, van_capacity=12), surplus, 12
    )
    total_surplus, total_deficit = (
        sum(max(sign * station[2], 0) for station in stations) for sign in (1, -1)
    )
    assert sum((+net_pickups).values()) == min(total_surplus, total_deficit)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_rebalancing_plan_is_feasible(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    surplus = compute_surplus(read_clean(spark, data_dir), read_stock(spark, data_dir))
    assert assert_plan_feasible(fleet.rebalancing_plan(spark, data_dir), surplus, 20)


def test_only_injected_anomalies_are_flagged(spark):
    # Synthetic data: 300 normal trips in both directions between two stations, plus one trip per anomaly type.
    def make_ride(bike_id, duration_seconds, **overrides):
        stop_time = datetime(2019, 6, 1, 8, 15) + timedelta(seconds=duration_seconds)
        return make_trip(
            **{
                "bike_id": bike_id,
                "trip_duration": duration_seconds,
                "stop_time": stop_time,
                **overrides,
            }
        )

    rng = random.Random(0)
    return_route = {"start_station_id": 79, "end_station_id": 72}
    normal_trips = [
        make_ride(0, rng.randint(1300, 2600), **route)
        for route in [{}, return_route] * 150
    ]
    anomalies = {
        "kept_too_long": make_ride(1, 400_000),
        "too_fast": make_ride(2, 120),
        "impossible_duration": make_ride(3, -5),
        "docked_at_once": make_ride(
            4, 12, end_station_id=72, end_lat="40.7672", end_lon="-73.9939"
        ),
        "clock_mismatch": make_ride(5, 1800, stop_time="2019-06-01 11:00:00"),
        "left_the_network": make_ride(
            6, 1800, end_station_id=900, end_lat=0, end_lon=0
        ),
    }
    scored_df = score_suspect_trips(
        make_clean_df(spark, [*normal_trips, *anomalies.values()])
    )
    assert_same_rows(
        scored_df.filter("is_suspect").select("bike_id", "reason"),
        enumerate(anomalies, 1),
    )


@pytest.mark.parametrize(
    ("folder", "most_suspects"), [("data_dir", 0.03), ("awkward_dir", 1)]
)
def test_every_trip_gets_a_finite_score(spark, request, folder, most_suspects):
    data_dir = request.getfixturevalue(folder)
    scored_df = fleet.score_suspect_trips(spark, data_dir)
    assert_same_rows(
        scored_df.select(*TRIP_KEY), read_clean(spark, data_dir).select(*TRIP_KEY)
    )
    results = collect_rows(scored_df.select("suspect_score", "is_suspect"))
    assert all(0 <= score < 1e6 for score, _ in results)
    assert (
        0 < sum(is_suspect for _, is_suspect in results) <= most_suspects * len(results)
    )
