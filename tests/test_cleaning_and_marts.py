"""Tests for the cleaning rules and marts, using a few handwritten trips."""

from datetime import date

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_clean_df, make_raw_df, make_trip
from tripmart.operators import marts, profiling, rides
from tripmart.operators.cleaning import (
    CleaningRules,
    clean_trips,
    parse_trips,
    rejected_trips,
)
from tripmart.queries.marts import sort_stations

DAY = date(2019, 6, 1)


def test_fills_missing_optional_fields_and_rejects_invalid_rows(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_trip(
                bike_id=1,
                start_station_id="NULL",
                end_station_id=None,
                birth_year="\\N",
            ),
            make_trip(bike_id=2, start_station_id="72.9", birth_year=""),
            make_trip(bike_id=3, start_station_id="abc"),
            make_trip(bike_id=4, start_station_id=None, start_station_name=""),
            make_trip(bike_id=5, stop_time="NA", birth_year="?"),
            make_trip(bike_id=6, stop_time="anything"),
            make_trip(bike_id=7, end_station_id="\\N"),
        ],
    )
    clean_df = clean_trips(raw_df).select(
        "bike_id", "start_station_id", "end_station_id", "birth_year", "age_bracket"
    )
    assert_same_rows(
        clean_df,
        [
            (1, 0, 0, 2020, "(-1, 1]"),
            (2, 72, 79, 2020, "(-1, 1]"),
            (6, 72, 79, 1983, "(25, 45]"),
        ],
    )
    assert_same_rows(
        rejected_trips(parse_trips(raw_df, keep_text=True)).select(
            "bike_id", "bad_field", "reason"
        ),
        [
            ("3", "start_station_id", "unreadable"),
            ("4", "start_station_name", "missing"),
            ("5", "stop_time", "missing"),
            ("7", "end_station_id", "unreadable"),
        ],
    )


def test_missing_birth_year_gives_age_zero_for_any_as_of_year(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_trip(birth_year=None),
            make_trip(birth_year=2000),
            make_trip(birth_year=-(2**31)),
        ],
    )
    ages = clean_trips(raw_df, CleaningRules(as_of_year=2030)).select(
        "rider_age", "age_bracket"
    )
    assert_same_rows(ages, [(0, "(-1, 1]"), (30, "(25, 45]"), (None, None)])


def test_default_birth_year_and_extra_date_formats_are_configurable(spark):
    rules = CleaningRules(
        as_of_year=2030, unknown_birth_year=2020, date_formats=("d.M.yyyy",)
    )
    rows = [
        make_trip(start_time="1.6.2019 9:05", birth_year=None),
        make_trip(),
        make_trip(start_time="30.2.2019 9:05"),
    ]
    trips = clean_trips(make_raw_df(spark, rows), rules)
    assert_same_rows(
        trips.select("start_date", "start_hour", "rider_age"),
        [(DAY, 9, 10), (DAY, 8, 47)],
    )


def test_unknown_destinations_can_be_dropped(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_trip(end_station_id="NULL"),
            make_trip(end_station_id=0),
            make_trip(start_station_id=None),
        ],
    )
    clean_df = clean_trips(raw_df, CleaningRules(drop_unknown_destinations=True))
    assert_same_rows(
        clean_df.select("start_station_id", "end_station_id"), [(72, 0), (0, 79)]
    )


def test_date_in_two_batch_years_has_two_rows_unless_batches_are_merged(spark):
    trips = make_clean_df(
        spark,
        [
            make_trip(trip_duration=90),
            make_trip(trip_duration=90),
            make_trip(2020, trip_duration=-30),
        ],
    )
    assert_same_rows(
        marts.trips_daily(trips), [(2019, DAY, 2, 3.0), (2020, DAY, 1, -0.5)]
    )
    assert_same_rows(marts.trips_daily(trips, by_batch=False), [(DAY, 3, 2.5)])
    assert_same_rows(
        marts.bike_lifetime(marts.bike_summary(trips)), [(10001, DAY, DAY, 2, 3, 2.5)]
    )


def test_extreme_durations_do_not_overflow_sum(spark):
    trips = make_clean_df(spark, [make_trip(trip_duration=2**63 - 1)] * 2)
    assert_same_rows(marts.trips_daily(trips), [(2019, DAY, 2, 2**64 / 60)])


def test_extreme_duration_clamps_end_time_to_max_timestamp(spark):
    trips = make_clean_df(
        spark,
        [make_trip(trip_duration=2**63 - 1), make_trip(start_time="1/1/2200 0:00")],
    )
    overlaps = rides.find_overlapping_rides(rides.get_distinct_rides(trips))
    assert_same_rows(
        overlaps.selectExpr("overlap_count", "string(busy_until)"),
        [(1, "9999-12-31 23:59:59")],
    )


def test_padded_and_unpadded_hours_are_grouped_together(spark):
    trips = make_clean_df(
        spark,
        [
            make_trip(start_time="6/1/2019 9:05"),
            make_trip(start_time="2019-06-01 09:59:59.9"),
        ],
    )
    assert_same_rows(marts.trips_hourly(trips), [(2019, DAY, 9, 2, 23.0)])


def test_rider_demographics_includes_categories_of_dropped_rows_and_dates_of_uncounted_trips(
    spark,
):
    raw_df = make_raw_df(
        spark,
        [
            make_trip(),
            make_trip(gender=2, user_type="Customer", bike_id=None),
            make_trip(start_time="6/2/2019 8:00", birth_year=2021),
        ],
    )
    demographics = marts.rider_demographics(clean_trips(raw_df), raw_df)
    assert demographics.count() == 2 * 2 * 7 * 2
    assert_same_rows(
        demographics.filter(F.col("trip_count") != 0),
        [(2019, DAY, "1", "(25, 45]", "Subscriber", 1)],
    )


def test_stations_are_deduplicated_by_id_rounded_coordinates_and_exact_name(spark):
    trips = make_clean_df(
        spark,
        [
            make_trip(),
            make_trip(2020, start_lat="40.7671"),
            make_trip(start_station_name="Mill Lane "),
        ],
    )
    assert_same_rows(
        marts.stations_final(marts.stations_by_year(trips)),
        [
            (72, 40.767, -73.994, "Mill Lane"),
            (72, 40.767, -73.994, "Mill Lane "),
            (79, 40.719, -74.007, "Harbour Gate"),
        ],
    )


def test_sort_stations_returns_sorted_rows(spark, awkward_dir, many_tasks):
    stations = collect_rows(sort_stations(spark, awkward_dir))
    assert stations == sorted(stations)


def test_count_nulls_supports_any_schema(spark):
    df = make_raw_df(
        spark, [make_trip(gender=None), make_trip(), make_trip(2020)]
    ).select("batch_year", "gender", "bike_id")
    assert_same_rows(
        profiling.count_nulls(df),
        [("batch_year", 3, 0), ("gender", 3, 1), ("bike_id", 3, 0)],
    )
    nulls_by_year = profiling.count_nulls(df.drop("bike_id"), by=["batch_year"])
    assert_same_rows(nulls_by_year, [(2019, "gender", 2, 1), (2020, "gender", 1, 0)])
