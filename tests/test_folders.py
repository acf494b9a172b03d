"""Tests that reading files from disk matches reading them from a table, at any size. Corrupt files are synthetic."""

import io
import zipfile
from contextlib import contextmanager

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows
from tests.support.datasets import edge_case_files, edge_case_marts, write_files
from tests.support.rows import (
    make_zip,
    make_landing_df,
    make_csv,
    make_trip,
    with_bad_checksum,
)
from tripmart.operators.file_checks import (
    duplicate_files,
    header_variants,
    inspect_files,
)
from tripmart.operators.stored_marts import audit_files, profile_columns
from tripmart.plans.load import load_folder
from tripmart.sources import unpack
from tripmart.sources.landing import read_landing_folder, select_trip_files
from tripmart.sources.mart_files import read_mart_folder, read_mart_lines
from tripmart.sources.tables import read_table
from tripmart.sources.trip_files import to_raw_trips, read_lines
from tripmart.workspace import materialize


@contextmanager
def tiny_splits(spark):
    """Temporarily lower `maxPartitionBytes` so that small files are split across tasks like large ones."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_zip64(data: bytes) -> bytes:
    """Build an archive in ZIP64 format, normally used for archives larger than 4 GB."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 10)
        content = make_zip({"a.csv": data})
    assert b"PK\x06\x06" in content
    return content


def test_landing_folder_matches_file_table_and_zip_matches_csv(spark, tmp_path):
    base_csv = make_csv([make_trip()] * 20)
    csv_variants = {
        "swapped": base_csv.replace(b"End Lat,End Lon", b"End Lon,End Lat"),
        "return": base_csv.replace(b"Mill Lane", b'"Mill\rLane"'),
        "spaces": base_csv + b"   \n",
        "late-header": b"\n" * 2_000 + base_csv + base_csv,
        "cut-off": base_csv.replace(b"\n", b"\r\n")[:-1],
    }
    files = edge_case_files()
    for name, data in csv_variants.items():
        files |= {
            f"raw/2016/{name} #1%20-trips.csv": data,
            f"raw/2016/{name} #1%20-trips.zip": make_zip64(data),
        }
    write_files(tmp_path, files)
    years = [2013, 2014, 2015, 2016, 2017]
    landing_dfs = (
        read_landing_folder(spark, f"{tmp_path}/raw", years),
        make_landing_df(spark, files),
    )
    disk_files, table_files = (
        select_trip_files(landing_df, years) for landing_df in landing_dfs
    )
    with tiny_splits(spark):
        raw_dfs = [
            to_raw_trips(read_lines(trip_files))
            for trip_files in (disk_files, table_files)
        ]
        report_dfs = [
            inspect_files(trip_files, with_digest=True)
            for trip_files in (disk_files, table_files)
        ]
    assert_same_rows(*raw_dfs)
    report_dfs = [materialize(report, "report") for report in report_dfs]
    report_rows = [sorted(report.collect()) for report in report_dfs]
    assert report_rows[0] == report_rows[1]
    csv_and_zip_rows = [
        row[1:] for row in report_rows[0] if row.path.startswith("raw/2016")
    ]
    assert csv_and_zip_rows[::2] == csv_and_zip_rows[1::2]
    assert [row[3:5] for row in csv_and_zip_rows[::2]] == [
        (20, 0),
        (41, 0),
        (20, 0),
        (20, 1),
        (20, 0),
    ]
    for check in (duplicate_files, header_variants):
        assert_same_rows(*map(check, report_dfs))


def test_load_discards_rows_already_read_from_archive_with_bad_checksum(
    spark, tmp_path
):
    data = make_csv(
        make_trip(start_station_name="x" * 2_000)
        for _ in range(unpack.BLOCK_BYTES // 1_000)
    )
    write_files(
        tmp_path,
        {
            "raw/2019/a-trips.zip": with_bad_checksum(data),
            "raw/2019/b-trips.csv": make_csv([make_trip()]),
        },
    )
    result = load_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/out", [2019])
    assert result.marts["trips_daily"].first().trip_count == 1
    assert_same_rows(
        result.file_report.select("status", "row_count"), [("unreadable", 0), ("ok", 1)]
    )


def test_archive_is_unzipped_once_when_precheck_is_disabled(monkeypatch):
    batch = pa.record_batch(
        {"path": ["a.zip"], "content": [make_zip({"a.csv": make_csv([make_trip()])})]}
    )
    opened = []
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda _, member: opened.append(member) or io.BytesIO(b"header\n"),
    )
    assert (
        len(list(unpack.unpack_archives([batch], check_first=False)))
        == len(opened)
        == 1
    )


def test_storage_error_fails_task_instead_of_marking_file_unreadable(tmp_path):
    with pytest.raises(FileNotFoundError):
        list(
            unpack.unpack_archives(
                [
                    pa.record_batch(
                        {"path": ["a.zip"], "location": [f"file:{tmp_path}/a.zip"]}
                    )
                ]
            )
        )


def test_mart_folder_matches_file_table(spark, tmp_path, awkward_dir):
    write_files(
        tmp_path,
        {
            f"{run_id}/{name}": text.encode()
            for (run_id, name), text in edge_case_marts().items()
        },
    )
    sources = (
        read_mart_folder(spark, str(tmp_path)),
        read_table(spark, awkward_dir, "mart_files"),
    )
    for build_report in (audit_files, profile_columns):
        assert_same_rows(*(build_report(read_mart_lines(files)) for files in sources))


def test_large_mart_in_flat_folder_is_read_by_multiple_tasks(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "bi_daily.csv": b"startdate,count\n" + b"2011-06-22,1\n" * 1_000,
            "mart_other.csv": b"x\n",
        },
    )
    with tiny_splits(spark):
        audit = audit_files(
            read_mart_lines(read_mart_folder(spark, str(tmp_path), "^bi_"))
        )
    assert_same_rows(audit, [(0, "bi_daily.csv", "ok", 2, 1_000, 0, 999)])
