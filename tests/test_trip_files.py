"""Tests that compare trip file queries against a brute-force reference reader."""

import csv
import random
from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows, connect
from tests.support.datasets import edge_case_files, write_tables
from tests.support.files import read_trip_files
from tests.support.rows import (
    make_zip,
    make_landing_df,
    make_csv,
    make_trip,
    with_bad_checksum,
)
from tripmart.operators.file_checks import header_variants, inspect_files
from tripmart.queries import files, loads, marts, streams
from tripmart.queries.inputs import LOAD_YEARS
from tripmart.queries.shared_sql import WITH_CLEAN
from tripmart.schemas import TRIP_FIELDS
from tripmart.sources import unpack
from tripmart.sources.landing import SAMPLE_YEAR, select_trip_files
from tripmart.sources.trip_files import file_report, read_lines
from tripmart.sources.unpack import BLOCK_BYTES, unpack_archives


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def loaded(folder):
    return [file for file in read_trip_files(folder) if file.year in LOAD_YEARS]


def run_sql_on_rows(sql: str, rows: list[dict], tmp_path) -> list[tuple]:
    """Stage `rows` as the trips table, run `sql` in DuckDB and return the result."""
    with connect(write_tables(tmp_path, trips=rows)) as conn:
        return conn.sql(sql).fetchall()


@pytest.mark.parametrize(
    ("query", "suffix"),
    [(files.scan_trip_csv, ".csv"), (files.scan_zipped_csv, ".zip")],
)
def test_scans_return_all_rows_unchanged(spark, folder, loaded, query, suffix):
    expected = [
        tuple(row.values())
        for file in loaded
        if file.name.endswith(suffix)
        for row in file.rows
    ]
    assert_same_rows(query(spark, folder), expected)


def test_rows_include_source_file_lineage(spark, folder, loaded):
    expected = [(*row.values(), file.month) for file in loaded for row in file.rows]
    assert_same_rows(files.source_file_lineage(spark, folder), expected)


def test_every_file_is_reported(spark, folder, loaded):
    report = [
        (*row[:-1], bool(row.error))
        for row in files.scan_skip_bad_files(spark, folder).collect()
    ]
    expected = [
        (
            file.path,
            "ok" if file.data else "unreadable",
            len(file.rows),
            file.ragged,
            not file.data,
        )
        for file in loaded
    ]
    assert_same_rows(report, expected)
    assert_same_rows(
        files.file_row_counts(spark, folder),
        [(file.year, file.name, len(file.rows)) for file in loaded],
    )


def test_union_monthly_files_counts_files_and_rows_per_month(spark, folder, loaded):
    rows_by_month = defaultdict(list)
    for file in loaded:
        rows_by_month[file.year, file.month] += file.rows

    def count_distinct(rows, *columns):
        return len({tuple(row[column] for column in columns) for row in rows})

    expected = [
        (
            *month,
            count_distinct(rows, "source_file"),
            len(rows),
            count_distinct(rows, *TRIP_FIELDS),
        )
        for month, rows in rows_by_month.items()
        if rows
    ]
    assert_same_rows(files.union_monthly_files(spark, folder), expected)


def test_month_coverage(spark, folder, loaded):
    valid_months = [
        file.month for file in loaded if file.month and 1 <= file.month % 100 <= 12
    ]
    expected = []
    for month in range(min(valid_months), max(valid_months) + 1):
        if 1 <= month % 100 <= 12:
            month_files = [file for file in loaded if file.month == month]
            row_count = sum(len(file.rows) for file in month_files)
            last_landed_at = max((file.landed for file in month_files), default=None)
            expected.append(
                (
                    month,
                    len(month_files),
                    sum(not file.data for file in month_files),
                    row_count,
                    last_landed_at,
                    row_count == 0,
                )
            )
    assert_same_rows(files.month_coverage(spark, folder), expected)


def test_duplicate_files(spark, folder):
    non_empty_files = [file for file in read_trip_files(folder) if file.rows]
    expected = [
        (file.path, min(duplicate_paths), len(duplicate_paths), len(file.rows))
        for file in non_empty_files
        if len(
            duplicate_paths := [
                other.path for other in non_empty_files if other.data == file.data
            ]
        )
        > 1
    ]
    assert expected
    assert_same_rows(files.duplicate_files(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "sql", "needs_destination"),
    [
        pytest.param(
            loads.load_all_marts,
            loads.RESUME_INTERRUPTED_LOAD_SQL,
            False,
            id="all marts",
        ),
        pytest.param(
            loads.load_marts_by_station_id,
            marts.START_STATION_DAILY_SQL,
            False,
            id="by station id",
        ),
        pytest.param(
            loads.load_marts_known_destinations,
            marts.TRIPS_HOURLY_SQL,
            True,
            id="known destinations",
        ),
        pytest.param(
            streams.stream_file_ingest, marts.TRIPS_DAILY_SQL, False, id="streamed"
        ),
    ],
)
def test_marts_loaded_from_files_match_reference_sql(
    spark, folder, loaded, tmp_path, query, sql, needs_destination
):
    rows = [
        row
        for file in loaded
        for row in file.rows
        if row["end_station_id"] or not needs_destination
    ]
    assert_same_rows(query(spark, folder), run_sql_on_rows(sql, rows, tmp_path))


def test_reload_gate_compares_stored_trips_with_incoming_files(
    spark, folder, loaded, tmp_path
):
    sql = f"""{WITH_CLEAN} SELECT batch_year, count(*), list(DISTINCT (year(start_date), month(start_date)))
              FROM clean GROUP BY ALL"""
    with connect(folder) as conn:
        results = (
            conn.sql(sql).fetchall(),
            run_sql_on_rows(
                sql, [row for file in loaded for row in file.rows], tmp_path
            ),
        )
    stored, incoming = (
        defaultdict(lambda: (0, []), {year: stats for year, *stats in result})
        for result in results
    )
    verdicts = sorted(loads.gate_yearly_reload(spark, folder).collect())
    assert [row.batch_year for row in verdicts] == list(LOAD_YEARS)
    for year, _, *metrics, verdict, final_trips in verdicts:
        missing_months = sum(
            month[0] == year and month not in incoming[year][1]
            for month in stored[year][1]
        )
        assert metrics == [
            sum(file.year == year for file in loaded),
            stored[year][0],
            incoming[year][0],
            missing_months,
        ]
        assert (verdict == "replaced") == (incoming[year][0] > 0 and not missing_months)
        assert final_trips == (incoming if verdict == "replaced" else stored)[year][0]


def test_dry_run_reads_only_the_sample_folder(spark, folder, tmp_path):
    sample_files = [
        file for file in read_trip_files(folder) if file.year == SAMPLE_YEAR
    ]
    rows = [row for file in sample_files for row in file.rows if row["end_station_id"]]
    sql = f"{WITH_CLEAN} SELECT batch_year, start_date, count(*), sum(trip_duration) FROM clean GROUP BY ALL"
    assert rows
    assert_same_rows(
        loads.dry_run_sample_folder(spark, folder), run_sql_on_rows(sql, rows, tmp_path)
    )


def test_header_variants_cover_all_readable_files(spark, folder, loaded):
    variants = files.header_variants(spark, folder).toPandas()
    assert variants.file_count.sum() == sum(bool(file.data) for file in loaded)
    assert variants.row_count.sum() == sum(len(file.rows) for file in loaded)
    assert not variants.unexpected_fields.any()


def test_header_variants_flag_swapped_extra_and_missing_fields(spark):
    standard_csv = make_csv([make_trip()])
    landing_files = {
        "raw/2019/1-trips.csv": standard_csv,
        "raw/2019/2-trips.csv": make_csv(
            [make_trip()], quoting=csv.QUOTE_ALL, lineterminator="\r\n"
        ),
        "raw/2019/3-trips.csv": standard_csv.replace(
            b"End Lat,End Lon", b"end station longitude,end station latitude"
        ),
        "raw/2019/4-trips.csv": standard_csv.replace(b"Gender", b"Gender,Fare"),
        "raw/2019/5-trips.csv": standard_csv.partition(b"\n")[2],
    }
    variants = (
        header_variants(inspect_files(make_landing_df(spark, landing_files)))
        .orderBy("first_path")
        .collect()
    )
    assert [(row.file_count, row.unexpected_fields) for row in variants] == [
        (2, 0),
        (1, 2),
        (1, 1),
        (1, 15),
    ]


def test_select_trip_files_filters_by_year_and_name_pattern(spark):
    landing_df = make_landing_df(spark, edge_case_files())
    selected_df = select_trip_files(landing_df, [2014, 2012], "^2012|Trips").select(
        "path"
    )
    assert_same_rows(
        selected_df, [("raw/2012/201201-trips.csv",), ("raw/2014/201401-Trips.csv",)]
    )
    assert select_trip_files(landing_df, []).isEmpty()


def test_large_file_is_parsed_in_parallel_or_skipped_entirely_if_corrupt(spark):
    row_count = 4 * BLOCK_BYTES // 500
    data = make_csv(
        make_trip(bike_id=bike_id, start_station_name="\u5e02" * 130)
        for bike_id in range(row_count)
    )
    landing_files = {
        "raw/2019/a-trips.zip": make_zip({"a.csv": data}),
        "raw/2019/b-trips.zip": with_bad_checksum(data),
    }
    lines_df = read_lines(make_landing_df(spark, landing_files))
    assert_same_rows(
        file_report(lines_df).drop("error"),
        [
            ("raw/2019/a-trips.zip", "ok", row_count, 0),
            ("raw/2019/b-trips.zip", "unreadable", 0, 0),
        ],
    )
    assert (
        lines_df.where("is_row").selectExpr("spark_partition_id()").distinct().count()
        > 1
    )


def test_corrupt_archives_never_raise_or_yield_incorrect_rows():
    # Deliberately corrupt each copy of the archive by overwriting one byte with a random value.
    data = make_csv([make_trip()] * 3)
    rng = random.Random(0)
    valid_zip = make_zip({"a.csv": data})
    corrupt_zips = [
        valid_zip[:offset] + rng.randbytes(1) + valid_zip[offset + 1 :]
        for offset in [*range(len(valid_zip))] * 8
    ]
    batch = pa.record_batch(
        {"path": ["a.zip"] * len(corrupt_zips), "content": corrupt_zips}
    )
    blocks = pa.Table.from_batches(unpack_archives([batch])).to_pylist()
    assert len(blocks) == len(corrupt_zips)
    assert {row["block"] for row in blocks if not row["error"]} == {
        data.decode().partition("\n")[2]
    }


@pytest.mark.parametrize(("held_blocks", "passes"), [(3, 1), (2, 2)])
def test_csv_is_decompressed_twice_only_when_it_exceeds_buffer(
    monkeypatch, held_blocks, passes
):
    monkeypatch.setattr(unpack, "_HELD_BLOCKS", held_blocks)
    lines = "line\n" * (BLOCK_BYTES // 2)
    data = f"header\n{lines}".encode()

    def unpack_to_table(content):
        return pa.Table.from_batches(
            unpack_archives(
                [pa.record_batch({"path": ["a.zip"], "content": [content]})]
            )
        )

    with patch.object(unpack, "_sheet_blocks", wraps=unpack._sheet_blocks) as unzip_spy:
        assert (
            "".join(unpack_to_table(make_zip({"a.csv": data}))["block"].to_pylist())
            == lines
        )
    assert unzip_spy.call_count == passes
    # This archive is deliberately corrupted.
    (error_row,) = unpack_to_table(with_bad_checksum(data)).to_pylist()
    assert error_row["error"] and not error_row["block"]
