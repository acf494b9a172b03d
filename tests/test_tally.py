"""Tests that pre-aggregation produces the same marts as trip-level data and halves a load's trip scans."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import make_raw_df, make_trip
from tripmart.operators.cleaning import CleaningRules, finalize_trips, parse_trips
from tripmart.operators.mart_checks import control_totals
from tripmart.operators.tally import get_rider_aggregates, preaggregate_trips
from tripmart.plans.load import build_marts, store_marts
from tripmart.sinks.mart_store import MartStore
from tripmart.sinks.table import Table
from tripmart.workspace import materialize

# Synthetic data: duplicates, nulls, ages outside all brackets, codes on dropped rows and duration overflow.
EDGE_CASE_TRIPS = [
    *[make_trip(), make_trip(birth_year=3000), make_trip(None)] * 2,
    make_trip(start_time="6/1/2019 9:00", trip_duration=-5, birth_year=None),
    make_trip(gender=None, user_type="Visitor"),
    make_trip(gender=9, start_time="?"),
    make_trip(2017, bike_id=None),
    *[make_trip(2018, trip_duration=2**62)] * 2,
    make_trip(2018, start_time="6/1/2019 9:00"),
]


@pytest.mark.parametrize("trips", [EDGE_CASE_TRIPS, []], ids=["odd", "empty"])
def test_preaggregated_marts_and_totals_match_trip_level_results(spark, trips):
    rules = CleaningRules(as_of_year=2040)
    parsed_df = materialize(parse_trips(make_raw_df(spark, trips), rules), "parsed")
    preagg_df = materialize(preaggregate_trips(parsed_df, rules), "tally")
    duration_marts = ["trips_daily", "trips_hourly"]
    for in_seconds, mart_names in (
        (False, [*duration_marts, "rider_demographics"]),
        (True, duration_marts),
    ):
        actual, expected = (
            build_marts(parsed_df, rules, in_seconds=in_seconds, tally=df)
            for df in (preagg_df, None)
        )
        for name in mart_names:
            assert actual[name].dtypes == expected[name].dtypes
            assert_same_rows(actual[name], expected[name])
    assert_same_rows(
        control_totals(get_rider_aggregates(preagg_df), tallied=True),
        control_totals(finalize_trips(parsed_df, rules)),
    )


def test_only_station_and_bike_marts_scan_trip_level_data(spark, tmp_path, monkeypatch):
    parsed_df = materialize(parse_trips(make_raw_df(spark, [make_trip()])), "parsed")
    marts_scanning_trips = set()

    def record_trip_scan(table, df, partitions=None):
        if set(df.inputFiles()) & set(parsed_df.inputFiles()):
            marts_scanning_trips.add(table.path.rpartition("/")[2])

    monkeypatch.setattr(Table, "replace", record_trip_scan)
    store_marts(parsed_df, MartStore(spark, str(tmp_path)), [2019])
    assert marts_scanning_trips == {
        "stations_by_year",
        "start_station_daily_geo",
        "bike_summary",
    }
