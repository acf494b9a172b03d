"""Integration tests for batch jobs, including reruns, out-of-order loads and recovery after interruption."""

import csv
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import write_files
from tests.support.rows import make_zip, make_clean_df, make_raw_df, make_csv, make_trip
from tripmart.operators import sampling
from tripmart.operators.cleaning import CleaningRules, finalize_trips, parse_trips
from tripmart.operators.mart_checks import control_totals, validate
from tripmart.operators.marts import bike_summary, stations_final
from tripmart.operators.sampling import stratified_sample
from tripmart.operators.stations import get_latest_stations
from tripmart.operators.stored_marts import audit_files
from tripmart.plans.extract import check_station_keys, publish_extract
from tripmart.plans.load import build_marts, load_folder, load_trips, stage_parsed_trips
from tripmart.plans.masters import BikeHistory, StationMaster
from tripmart.plans.migration import export_in_stored_layout, migrate_marts
from tripmart.plans.resume import get_finished_years, load_unfinished_years
from tripmart.queries import loads
from tripmart.queries.inputs import read_clean, read_raw
from tripmart.sinks.mart_store import MART_KEYS, MartStore
from tripmart.sinks.table import Table
from tripmart.sources.mart_files import read_mart_folder, read_mart_lines
from tripmart.sources.tables import read_table
from tripmart.workspace import Workspace


def assert_stored_marts_match(store: MartStore, raw_df) -> None:
    """Assert that the stored marts match a full rebuild from `raw_df`."""
    expected = build_marts(parse_trips(raw_df))
    expected["stations_final"] = stations_final(expected["stations_by_year"])
    assert store.read_all().keys() == expected.keys()
    for name, expected_df in expected.items():
        assert_same_rows(store.read(name), expected_df)


def test_load_raises_on_missing_landing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_folder(spark, f"{tmp_path}/mistyped", f"{tmp_path}/out", [2019])


def test_load_reports_file_status_and_rerun_overwrites_only_requested_years(
    spark, tmp_path
):
    files = {
        "raw/2018/201812-trips.zip": make_zip(
            {"a.csv": make_csv([make_trip(start_station_id=5)])}
        ),
        "raw/2019/201906-trips.csv": make_csv(
            [make_trip(bike_id=100), make_trip(bike_id=9), make_trip(bike_id="?")]
        )
        + b"ragged\n",
        "raw/2019/201907-trips.zip": b"made up for the test: no archive",
    }
    write_files(tmp_path, files)
    raw_dir = f"{tmp_path}/raw"
    output_dir = f"{tmp_path}/out"
    first_run = load_folder(
        spark, raw_dir, output_dir, [2018, 2019], CleaningRules(as_of_year=2040)
    )
    assert_same_rows(
        first_run.file_report.drop("error"),
        [
            (2018, "201812-trips.zip", "ok", 1, 0, 0),
            (2019, "201906-trips.csv", "ok", 3, 1, 1),
            (2019, "201907-trips.zip", "unreadable", 0, 0, 0),
        ],
    )
    assert {
        row.age_bracket
        for row in first_run.marts["rider_demographics"].collect()
        if row.trip_count
    } == {"(45, 65]"}
    (bike_summary_file,) = tmp_path.glob("out/bike_summary/batch_year=2019/*.csv")
    assert [
        row[0] for row in csv.reader(bike_summary_file.read_text().splitlines())
    ] == ["bike_id", "9", "100"]

    write_files(tmp_path, {"raw/2019/201906-trips.csv": make_csv([])})
    second_run = load_folder(spark, raw_dir, output_dir, [2019])
    assert_same_rows(
        second_run.marts["trips_daily"], [(2018, date(2019, 6, 1), 1, 11.5)]
    )
    assert_same_rows(
        second_run.marts["stations_final"].select("station_id"), [(5,), (79,)]
    )


def test_marts_are_sorted_by_key_and_round_trip_through_stored_layout(
    spark, tmp_path, awkward_dir, many_tasks
):
    store = MartStore(spark, str(tmp_path))
    load_trips(read_raw(spark, awkward_dir), store, [2016])
    part_files = sorted(tmp_path.glob("bike_summary/batch_year=2016/*.csv"))
    bike_ids = [
        int(row["bike_id"])
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1 and bike_ids == sorted(bike_ids)

    export_in_stored_layout(store.read_all(), f"{tmp_path}/export")
    files = read_mart_folder(spark, f"{tmp_path}/export")
    assert [row.status for row in audit_files(read_mart_lines(files)).collect()] == [
        "ok"
    ] * 6
    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("export/mart_customers.csv/*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {
        ",startdate,gender,age bracket,usertype,count"
    }
    row_indices = [
        int(line.partition(",")[0]) for lines in lines_per_file for line in lines[1:]
    ]
    assert row_indices == list(range(len(row_indices)))
    migrated = migrate_marts(files, f"{tmp_path}/migrated")
    assert migrated.pop("quarantine").read().isEmpty()
    for name, table in migrated.items():
        assert_same_rows(
            table.read().drop("run_id"), store.read(name).drop("batch_year")
        )


def test_validation_reports_each_invalid_mart_and_year(spark):
    parsed_df = parse_trips(
        make_raw_df(
            spark, [make_trip(2018), make_trip(), make_trip(bike_id=2, birth_year=3000)]
        )
    )
    marts = build_marts(parsed_df)
    is_2018 = F.col("batch_year") == 2018
    marts["trips_hourly"] = (
        marts["trips_hourly"].filter(~is_2018).withColumn("total_minutes", F.lit(0.0))
    )
    marts["bike_summary"] = marts["bike_summary"].filter("bike_id != 2")
    marts["stations_by_year"] = marts["stations_by_year"].union(
        marts["stations_by_year"].filter(is_2018)
    )
    marts["trips_daily"] = marts["trips_daily"].withColumn(
        "total_minutes", F.when(is_2018, 11.5)
    )
    corrupted_count = F.when(is_2018, 0).otherwise(F.col("trip_count"))
    marts["rider_demographics"] = marts["rider_demographics"].withColumn(
        "trip_count", corrupted_count
    )
    assert_same_rows(
        validate(marts, MART_KEYS, control_totals(finalize_trips(parsed_df)))
        .filter("NOT is_sound")
        .drop("is_sound"),
        [
            ("trips_hourly", 2018, 0, 0, 0, 1, 11.5),
            ("trips_hourly", 2019, 1, 0, 0, 0, 23.0),
            ("bike_summary", 2019, 1, 0, 0, 1, 11.5),
            ("stations_by_year", 2018, 4, 2, 0, None, None),
            ("trips_daily", 2019, 1, 0, 1, 0, 23.0),
            ("rider_demographics", 2018, 7, 0, 0, 1, None),
        ],
    )


def test_validation_expects_all_seven_marts(spark, tmp_path):
    parsed_df = parse_trips(make_raw_df(spark, [make_trip()]))
    store = MartStore(spark, str(tmp_path))
    store.replace_years({"trips_daily": build_marts(parsed_df)["trips_daily"]}, [2019])
    store.control_totals.replace(control_totals(finalize_trips(parsed_df)), [2019])
    results = dict(store.validate().select("mart", "is_sound").collect())
    assert results == {
        mart: mart == "trips_daily"
        for mart in MART_KEYS
        if mart != "start_station_daily"
    }


def test_load_fails_on_nulls_after_cleaning(spark):
    parsed_df = parse_trips(make_raw_df(spark, [make_trip()])).withColumn(
        "gender", F.lit(None).cast("string")
    )
    with Workspace(spark, "test") as workspace, pytest.raises(
        ValueError, match="gender"
    ):
        stage_parsed_trips(parsed_df, workspace)


def test_sample_is_subset_of_input_with_exact_stratum_sizes(spark, data_dir):
    input_rows = Counter(collect_rows(read_raw(spark, data_dir)))
    sample = Counter(collect_rows(loads.make_sample_folder(spark, data_dir)))
    assert sample <= input_rows
    stratum_sizes = Counter(row[-2:] for row in input_rows.elements())
    assert Counter(row[-2:] for row in sample.elements()) == {
        file: math.ceil(n / 100) for file, n in stratum_sizes.items()
    }


def test_sample_is_deterministic_and_unbiased_for_duplicate_rows(spark, many_tasks):
    df = spark.range(300_000).select(
        F.lit(1).alias("file"), F.greatest("id", F.lit(99_999)).alias("row")
    )

    def collect_sample(input_df, seed):
        return sorted(
            value
            for _, value in stratified_sample(input_df, ["file"], 0.07, seed).collect()
        )

    sample = collect_sample(df, seed=1)
    assert len(sample) == 21_000
    assert list(
        Counter(value // 100_000 for value in sample).values()
    ) == pytest.approx([7_000] * 3, rel=0.05)
    assert (
        sample
        == collect_sample(df.repartition(3), seed=1)
        != collect_sample(df, seed=2)
    )


@pytest.mark.parametrize(
    ("share", "drawn"), [(1e-7, 1), (5e-324, 1), (0.07, 7), (0.0700001, 8), (1, 100)]
)
def test_sample_size_rounds_up_without_floating_point_error(spark, share, drawn):
    df = spark.range(300).withColumn("file", F.col("id") % 3)
    sample = stratified_sample(df, ["file"], share, seed=0)
    assert Counter(row.file for row in sample.collect()) == dict.fromkeys(
        range(3), drawn
    )


def test_full_row_shuffle_is_limited_to_small_multiple_of_sample_size(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def shortlist_spy(df, original_shortlist=sampling._shortlist):
        shuffled_row_counts.append(df.count())
        return original_shortlist(df)

    monkeypatch.setattr(sampling, "_shortlist", shortlist_spy)
    assert (
        stratified_sample(
            spark.range(200_000).withColumn("file", F.lit(1)), ["file"], 0.01, 0
        ).count()
        == 2_000
    )
    assert sum(shuffled_row_counts) < 11_000


def test_sample_is_unchanged_when_candidate_set_is_too_small(spark):
    df = spark.range(4_000).withColumn("file", F.col("id") % 20)
    assert_same_rows(
        *(
            stratified_sample(df, ["file"], 0.02, seed=3, margin=margin)
            for margin in (0, 8)
        )
    )


@pytest.mark.parametrize("failing_mart", ["bike_summary", "stations_final"])
def test_interrupted_load_resumes_without_reprocessing_finished_years(
    spark, tmp_path, monkeypatch, failing_mart
):
    raw_df = make_raw_df(
        spark, [make_trip(2018), make_trip(2019, start_station_id=5), make_trip(2019)]
    )
    store = MartStore(spark, str(tmp_path))

    def failing_replace(table, df, partitions=None, original_replace=Table.replace):
        if table.path.endswith(failing_mart) and 2018 not in (partitions or ()):
            raise InterruptedError
        original_replace(table, df, partitions)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", failing_replace)
        load_unfinished_years(raw_df, store, [2018, 2019])
    unfinished_years = [2019] if failing_mart == "bike_summary" else []
    assert get_finished_years(store) == {2018, 2019} - set(unfinished_years)
    assert load_unfinished_years(raw_df, store, [2018, 2019]) == unfinished_years
    assert_stored_marts_match(store, raw_df)


def test_extract_station_keys_are_stable_and_validated(spark, tmp_path, awkward_dir):
    trips = read_clean(spark, awkward_dir)
    master_data = [
        read_table(spark, awkward_dir, name)
        for name in ("calendar_days", "gender_labels")
    ]
    initial_stations = set(
        collect_rows(
            publish_extract(
                trips.filter("bike_id = 2"), *master_data, str(tmp_path)
            ).stations
        )
    )
    extract = publish_extract(trips, *master_data, str(tmp_path))
    assert initial_stations <= set(collect_rows(extract.stations))
    assert extract.facts.count() == trips.count()
    for invalid_stations in (
        extract.stations.union(extract.stations),
        extract.stations.filter("station_id != 1"),
    ):
        with pytest.raises(ValueError, match="station keys"):
            check_station_keys(extract.facts, invalid_stations)


def test_station_master_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir
):
    trips = read_clean(spark, awkward_dir)
    master = StationMaster(spark, str(tmp_path))
    for year in (2019, 2015, 2017, 2016, 2015):
        master.merge(get_latest_stations(trips, "batch_year"), [year])
    assert_same_rows(master.read(), get_latest_stations(trips))


def test_merging_corrected_year_replaces_its_previous_rows(
    spark, tmp_path, awkward_dir
):
    history = BikeHistory(spark, str(tmp_path))
    history.merge(
        bike_summary(
            make_clean_df(
                spark,
                [make_trip(bike_id=1), make_trip(bike_id=1), make_trip(bike_id=2)],
            )
        ),
        [2019],
    )
    history.merge_stored_marts(read_table(spark, awkward_dir, "mart_files"))
    history.merge(
        bike_summary(
            make_clean_df(spark, [make_trip(bike_id=1), make_trip(bike_id=3)])
        ),
        [2019],
    )
    assert_same_rows(
        history.read().select("bike_id", "trip_count", "found_in"),
        [(1, 2, "both"), (3, 1, "new"), (99, 1, "stored")],
    )
    assert_same_rows(history.keyless_files.read(), [(2, "mart_bikes.csv")])


def test_migration_keeps_valid_rows_and_quarantines_invalid_rows_with_reason(
    spark, tmp_path, awkward_dir
):
    tables = migrate_marts(read_table(spark, awkward_dir, "mart_files"), str(tmp_path))
    day = date(2011, 6, 22)
    assert_same_rows(
        tables["rider_demographics"].read(),
        [
            (1, day, "1", "(18, 25]", "Customer", 2),
            (1, day, "2", "(18, 25]", "Customer", 0),
        ],
    )
    assert_same_rows(
        tables["start_station_daily_geo"].read(), [(1, day, 72, None, None, 3)]
    )
    assert_same_rows(
        tables["quarantine"].read().select("run_id", "file_name", "reason"),
        [
            (1, "mart_trips_hourly.csv", "ragged line"),
            (1, "mart_trips_hourly.csv", "unreadable startdate"),
            (1, "mart_trips_hourly.csv", "unreadable startdate"),
            (1, "mart_bikes.csv", "missing bikeid"),
            (1, "mart_distinct_stations.csv", "missing station id"),
            (2, "mart_trips_daily.csv", "no key column"),
            (2, "mart_bikes.csv", "no key column"),
            (2, "mart_distinct_stations.csv", "missing station id"),
        ],
    )
