"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, connect
from tests.support.datasets import (
    edge_case_files,
    edge_case_tables,
    write_files,
    write_table,
)
from tests.support.rows import make_trip
from tripmart.operators.marts import trips_daily
from tripmart.plans.load import load_folder
from tripmart.queries import streams
from tripmart.sinks.table import Table
from tripmart.sources.landing import stream_landing_folder
from tripmart.sources.tables import stream_table
from tripmart.streaming.aggregates import BikeState, HourlyRidership, StationList
from tripmart.streaming.files import FileIngest
from tripmart.streaming.peaks import StationPeaks
from tripmart.streaming.sessions import BikeSessions
from tripmart.streaming.unique import TripDeduplicator

EXPECTED = {
    HourlyRidership: streams.STREAM_HOURLY_RIDERSHIP_SQL,
    TripDeduplicator: streams.STREAM_UNIQUE_TRIPS_SQL,
    BikeState: streams.STREAM_BIKE_STATE_SQL,
    StationPeaks: streams.STREAM_STATION_PEAKS_SQL,
    BikeSessions: streams.STREAM_BIKE_SESSIONS_SQL,
    StationList: streams.STREAM_STATION_LIST_SQL,
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends a trip file to the source table and returns its streaming DataFrame."""
    folder = tmp_path / "feed/trips.parquet"
    folder.mkdir(parents=True)

    def append_trips(trips):
        write_table(folder / f"{len(list(folder.iterdir()))}.parquet", "trips", trips)
        return stream_table(spark, str(folder.parent), "trips")

    return append_trips


def fail_before_commit(job, stream_df) -> None:
    """Fail the job after it stores a micro-batch so that Spark replays the batch on restart."""

    def store_then_fail(batch_df, batch_id, original_store=job.store):
        original_store(batch_df, batch_id)
        raise InterruptedError("stopped for the test")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("job", EXPECTED)
def test_stream_matches_batch_result_with_late_data_and_replay(
    spark, tmp_path, awkward_dir, arrive, job
):
    trips = edge_case_tables()["trips"]
    random.Random(0).shuffle(trips)
    job(spark, f"{tmp_path}/out").catch_up(arrive(trips[:150]))
    fail_before_commit(job(spark, f"{tmp_path}/out"), arrive(trips[150:-4]))
    result_df = job(spark, f"{tmp_path}/out").catch_up(arrive(trips[-4:]))
    with connect(awkward_dir) as conn:
        assert_same_rows(result_df, conn.sql(EXPECTED[job]).fetchall())


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            BikeSessions,
            (10001, datetime(2019, 6, 15, 8, 10), datetime(2019, 6, 15, 8, 31), 4),
        ),
        (StationPeaks, (72, 2019, datetime(2019, 6, 15, 7, 45), 5)),
    ],
)
def test_compaction_merges_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch, arrive, job, expected
):
    def append_rides(*minutes):
        return arrive(
            [
                make_trip(start_time=f"6/15/2019 8:{minute}", trip_duration=60)
                for minute in minutes
            ]
        )

    def truncate_then_fail(table, df, partitions, original_replace=Table.replace):
        original_replace(table, df.limit(0), partitions)
        raise InterruptedError("stopped for the test")

    def list_state_files():
        return set(tmp_path.glob("out/*/period=*/part-*"))

    output_dir = f"{tmp_path}/out"
    job(spark, output_dir).catch_up(append_rides(10, 11))
    fail_before_commit(job(spark, output_dir), append_rides(11, 20))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", truncate_then_fail)
        job(spark, output_dir).compact()
    job(spark, output_dir).catch_up(append_rides(30))

    uncompacted_files = list_state_files()
    job(spark, output_dir).compact()
    compacted_files = list_state_files()
    assert (
        len(compacted_files)
        == len(job(spark, output_dir).logs)
        < len(uncompacted_files)
    )
    job(spark, output_dir).compact()
    assert list_state_files() == compacted_files
    assert_same_rows(job(spark, output_dir).result(), [expected])


def test_late_ride_merges_sessions_across_month_boundary(spark, tmp_path, arrive):
    def make_ride(start_time):
        return make_trip(start_time=start_time, trip_duration=600)

    job = BikeSessions(spark, f"{tmp_path}/out")
    assert (
        job.catch_up(
            arrive(
                [
                    make_ride("5/31/2019 23:00"),
                    make_ride("6/1/2019 0:20"),
                    make_ride("6/1/2019 1:00:01"),
                ]
            )
        ).count()
        == 3
    )
    assert_same_rows(
        job.catch_up(arrive([make_ride("5/31/2019 23:40")])),
        [
            (10001, datetime(2019, 5, 31, 23), datetime(2019, 6, 1, 0, 30), 3),
            (10001, datetime(2019, 6, 1, 1, 0, 1), datetime(2019, 6, 1, 1, 10, 1), 1),
        ],
    )


def test_peak_hour_spans_months_from_separate_batches(spark, tmp_path, arrive):
    job = StationPeaks(spark, f"{tmp_path}/out")
    job.catch_up(arrive([make_trip(start_time="6/1/2019 0:14:59")]))
    result_df = job.catch_up(arrive([make_trip(start_time="5/31/2019 23:15")]))
    assert_same_rows(result_df, [(72, 2019, datetime(2019, 5, 31, 23, 15), 2)])


def test_late_trip_reads_only_its_state_cell_and_rewrites_no_files(
    spark, tmp_path, arrive
):
    def make_ride(bike_id, day, time="8:00"):
        return make_trip(bike_id=bike_id, start_time=f"6/{day}/2019 {time}")

    job = BikeSessions(spark, f"{tmp_path}/out")
    job.catch_up(
        arrive(
            [make_ride(bike_id, day) for bike_id in range(64) for day in range(1, 29)]
        )
    )
    files_before = set(tmp_path.glob("out/*/period=*/*"))
    assert job.catch_up(arrive([make_ride(7, 15, "8:30")])).count() == 64 * 28
    assert files_before < set(tmp_path.glob("out/*/period=*/*"))
    written_df = (
        job.sessions.read()
        .filter("batch_id = 1")
        .select("bike_id", "ride_count", "is_withdrawn")
    )
    assert_same_rows(written_df, [(7, 1, True), (7, 2, False)])
    scanned_rows = job.passed.read_cells(
        job.passed.read().filter("batch_id = 1")
    ).collect()
    assert {row.start_ts.day for row in scanned_rows} == {15} and len(scanned_rows) < 16


def test_late_ride_merges_into_session_started_months_earlier(spark, tmp_path, arrive):
    job = BikeSessions(spark, f"{tmp_path}/out")
    job.catch_up(
        arrive([make_trip(start_time="1/1/2019 0:00", trip_duration=200 * 86_400)])
    )
    assert_same_rows(
        job.catch_up(arrive([make_trip()])),
        [(10001, datetime(2019, 1, 1), datetime(2019, 7, 20), 2)],
    )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    files = list(edge_case_files().items())
    years = [2013, 2014]
    raw_dir = f"{tmp_path}/raw"

    def land_files(new_files):
        write_files(tmp_path, dict(new_files))
        return stream_landing_folder(spark, raw_dir)

    fail_before_commit(
        FileIngest(spark, f"{tmp_path}/out", years, raw_folder=raw_dir),
        land_files(files[1::2]),
    )
    job = FileIngest(spark, f"{tmp_path}/out", years, raw_folder=raw_dir)
    job.catch_up(land_files(files[::2]))
    daily_df = job.catch_up(land_files([("raw/2013/201312-trips.csv", b"")]))
    expected = load_folder(spark, raw_dir, f"{tmp_path}/unused", years, dry_run=True)
    assert_same_rows(daily_df, trips_daily(expected.trips))
    assert_same_rows(
        job.file_report.read().select(*expected.file_report.columns),
        expected.file_report,
    )
