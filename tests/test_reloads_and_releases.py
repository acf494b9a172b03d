"""Tests for the reload quality gate, release diffs and station repair, using hand-computed expected rows."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.datasets import write_files, write_tables
from tests.support.rows import make_zip, make_raw_df, make_csv, make_trip
from tripmart.operators.cleaning import CleaningRules, parse_trips
from tripmart.operators.deliveries import latest_deliveries, replace_files
from tripmart.plans.gate import reload_folder
from tripmart.plans.load import build_marts, load_trips
from tripmart.plans.releases import diff_releases, publish_release
from tripmart.queries import loads
from tripmart.sinks.mart_store import MartStore


def test_reload_replaces_only_years_with_no_missing_months(spark, tmp_path):
    def make_trip_in_month(month, year, **overrides):
        return make_trip(
            **{"batch_year": year, "start_time": f"{month}/1/{year} 8:00", **overrides}
        )

    stored_trips = [make_trip_in_month(6, year) for year in range(2015, 2020)]
    stored_trips += [
        make_trip_in_month(7, 2018),
        make_trip_in_month(12, 2018, batch_year=2019),
    ]
    store = MartStore(spark, f"{tmp_path}/out")
    load_trips(make_raw_df(spark, stored_trips), store, range(2015, 2020))
    dotted_date_trip = make_trip(start_time="2.6.2019 8:00", start_station_id=5)
    landing_files = {
        "raw/2016/rides.csv": make_csv([make_trip_in_month(6, 2016)]),
        "raw/2016/old/201606-trips.csv": make_csv([make_trip_in_month(6, 2016)]),
        "raw/2017/201706-trips.zip": b"made up for the test: no archive",
        "raw/2018/201806-trips.csv": make_csv(
            [make_trip_in_month(6, 2018), make_trip_in_month(7, 2017)]
        ),
        "raw/2019/201906-city-tripdata.zip": make_zip(
            {"a.csv": make_csv([dotted_date_trip] * 3)}
        ),
    }
    write_files(tmp_path, landing_files)
    rules = CleaningRules(date_formats=("d.M.yyyy",))
    report = reload_folder(
        spark, f"{tmp_path}/raw", store.folder, range(2015, 2020), rules=rules
    )
    assert_same_rows(
        report.verdicts.read(),
        [
            (2015, 0, 0, 1, 0, 1, "no_folder"),
            (2016, 2, 0, 1, 0, 1, "no_match"),
            (2017, 1, 1, 1, 0, 1, "no_trips"),
            (2018, 1, 1, 2, 2, 1, "loses_months"),
            (2019, 1, 1, 2, 3, 0, "replaced"),
        ],
    )
    assert {row.path for row in report.unused_paths.read().collect()} == set(
        list(landing_files)[:3]
    )
    trips_by_year_df = store.read("bike_summary").select("batch_year", "trip_count")
    assert_same_rows(
        trips_by_year_df, [(2015, 1), (2016, 1), (2017, 1), (2018, 2), (2019, 3)]
    )
    assert_same_rows(
        store.read("stations_final").select("station_id"), [(5,), (72,), (79,)]
    )


def test_release_diff_reports_row_changes_and_ignores_duration_units(spark, tmp_path):
    unchanged_trip = make_trip(2018, trip_duration=601, start_station_name=' "A", \\ ')
    old_trips = [unchanged_trip, make_trip(bike_id=1), make_trip(bike_id=2)]
    new_trips = [
        unchanged_trip,
        make_trip(bike_id=1, trip_duration=700),
        make_trip(bike_id=3, start_time="6/1/2019 9:00", end_station_id=80),
    ]
    for name, trips in {"old": old_trips, "new": [*new_trips, make_trip(2020)]}.items():
        marts = build_marts(
            parse_trips(make_raw_df(spark, trips)), in_seconds=name == "new"
        )
        publish_release(marts, f"{tmp_path}/{name}")
    write_files(
        tmp_path,
        {
            "old/mart_start_station_daily.csv": b"",
            "new/mart_notes.csv": b"a\n1\n",
            "new/x.csv": b"a",
        },
    )
    diff = diff_releases(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/diff"
    )

    summary = diff.summary.read().collect()
    assert {row[0]: row[2:] for row in summary if row.batch_year == 2019} == {
        "trips_daily": (0, 0, 1, 0, 0, 10),
        "trips_hourly": (1, 0, 1, 0, 0, 10),
        "rider_demographics": (0, 0, 0, 7, 0, None),
        "stations_by_year": (1, 0, 0, 2, None, None),
        "start_station_daily_geo": (0, 0, 0, 1, 0, None),
        "bike_summary": (1, 1, 1, 0, 0, 10),
    }
    assert [row[2:5] for row in summary if row.batch_year == 2018] == [(0, 0, 0)] * 6
    assert ("trips_daily", 2020, 1, 0, 0, 0, 1, 690) in summary
    (bike_change,) = (
        diff.changes.read()
        .filter("mart = 'bike_summary' AND change = 'changed'")
        .collect()
    )
    key, before, after = map(json.loads, bike_change[3:])
    assert (key, before["total_seconds"], after["total_seconds"]) == (
        {"bike_id": 1},
        690,
        700,
    )
    inventory = diff.inventory.read().collect()
    assert len(inventory) == 14
    assert {(row.file_name, row.problem) for row in inventory if row.problem} == {
        ("mart_start_station_daily.csv", "empty"),
        ("mart_notes.csv", "not a yearly mart"),
    }


def test_trips_shared_by_both_releases_are_parsed_once(spark, tmp_path, monkeypatch):
    july_fields = {"source_file": "201907-trips.csv", "start_time": "7/1/2019 8:00"}
    reissued_trip = {
        **make_trip(trip_duration=700, **july_fields),
        "delivered_at": datetime(2020, 1, 1),
    }
    folder = write_tables(
        tmp_path,
        trips=[make_trip(), make_trip(), make_trip(**july_fields)],
        trip_reissues=[reissued_trip],
    )
    parsed_counts = []

    def count_and_parse(raw_df):
        parsed_counts.append(raw_df.count())
        return parse_trips(raw_df)

    monkeypatch.setattr(loads, "parse_trips", count_and_parse)
    assert ("trips_daily", 2019, 0, 0, 1, 1, 0, 10) in loads.diff_mart_releases(
        spark, folder
    ).collect()
    assert sum(parsed_counts) == 4


def test_state_column_reconstructs_both_snapshots_with_duplicates_and_null_keys(spark):
    def make_delivery_df(delivered_at, *trips):
        return make_raw_df(spark, trips).withColumn(
            "delivered_at", F.lit(delivered_at).cast("timestamp_ntz")
        )

    null_key_trips = [make_trip(None), make_trip(source_file=None)]
    staged_df = make_raw_df(spark, [make_trip(), make_trip(2018), *null_key_trips] * 2)
    latest_df = make_delivery_df(
        "2020-01-02",
        make_trip(bike_id=2),
        make_trip(bike_id=2),
        make_trip(2021),
        *null_key_trips,
    )
    reissues_df = latest_df.union(
        make_delivery_df("2020-01-01", make_trip(bike_id=1))
    ).union(make_delivery_df(None, make_trip(2018)))
    deliveries_df = latest_deliveries(reissues_df)
    tagged_df = replace_files(staged_df, reissues_df, deliveries_df, keep_replaced=True)
    assert_same_rows(
        tagged_df.filter("state != 'delivered'").select(*staged_df.columns), staged_df
    )
    assert_same_rows(
        tagged_df.filter("state != 'replaced'").drop("state"),
        replace_files(staged_df, reissues_df, deliveries_df),
    )
