"""Tests for table sinks: lossless CSV round trips, partition overwrites and crash recovery for updates."""

import csv
import random
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tripmart import folders, workspace
from tripmart.sinks.partitioned import (
    MAX_CONCURRENT_WRITERS_KEY,
    without_partition_sort,
)
from tripmart.sinks.sorted_export import export_sorted, read_with_position
from tripmart.sinks.table import Table
from tripmart.sinks.updates import merge_aggregates, upsert
from tripmart.sources.literal import create_literal_df

COUNTS_SCHEMA = "year int, key string, total bigint"


@pytest.fixture
def counts(spark):
    return lambda *rows: create_literal_df(spark, rows, COUNTS_SCHEMA)


def list_files_recursively(folder) -> set:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [*" ,\"\\#'a\t\n\r", "\r\n", "e\u0301", "\U0001f6b2", "\ufeff", "\u2028"]
    names = [
        None,
        "\\N",
        "NULL",
        "x" * 10_000,
        *("".join(rng.choices(alphabet, k=n % 6 + 1)) for n in range(900)),
    ]
    rows = [
        (row_id, name, rng.uniform(-180, 180), name)
        for row_id, name in enumerate(names)
    ]
    table = Table(
        spark,
        f"{tmp_path}/table",
        "id bigint, middle string, degrees double, last string",
        "csv",
    )
    table.append(create_literal_df(spark, rows, table.schema))
    table.append(create_literal_df(spark, rows[:3], table.schema))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        rows + rows[:3], key=str
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_replace_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path, counts, file_format
):
    table = Table(
        spark, f"{tmp_path}/table", COUNTS_SCHEMA, file_format, partition_by="year"
    )
    assert table.read().isEmpty()
    table.replace(counts((1, "a", 1), (2, "a", 2), (3, "a", 3)))
    files_before = list_files_recursively(tmp_path / "table/year=1")
    table.replace(counts((2, "b", 20), (4, "a", 4)), [2, 3, 4, 5])
    assert_same_rows(table.read(), [(1, "a", 1), (2, "b", 20), (4, "a", 4)])
    assert list_files_recursively(tmp_path / "table/year=1") == files_before


def test_append_ignores_temporary_files_from_killed_write(spark, tmp_path, counts):
    table = Table(spark, f"{tmp_path}/table", COUNTS_SCHEMA)
    counts((1, "a", 1)).write.parquet(f"{table.path}/_temporary/0/task_0")
    table.append(counts((1, "a", 1)))
    assert_same_rows(table.read(), [(1, "a", 1)])


def test_append_keeps_all_rows_when_partitions_exceed_writer_limit(
    spark, tmp_path, counts
):
    rows = [(year, key, year) for key in "ab" for year in range(70)]
    table = Table(spark, f"{tmp_path}/table", COUNTS_SCHEMA, partition_by="year")
    table.append(counts(*rows).coalesce(1))
    assert_same_rows(table.read(), rows)


@pytest.mark.parametrize(("own", "during"), [(None, "48"), ("0", "48"), ("5", "5")])
def test_last_concurrent_write_restores_session_config_on_failure(spark, own, during):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_CONCURRENT_WRITERS_KEY, own)
    first_write = ExitStack()
    first_write.enter_context(without_partition_sort(session))
    with pytest.raises(InterruptedError), without_partition_sort(session):
        first_write.close()
        assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == during
        raise InterruptedError
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == own


def test_sorted_export_preserves_key_order_across_files(spark, tmp_path, many_tasks):
    ids = random.Random(0).sample(range(-50, 500), 300)
    df = create_literal_df(
        spark, [("x", row_id) for row_id in (*ids, None)], "note string, id bigint"
    ).repartition(4)
    export_sorted(df.limit(7), str(tmp_path), "export", ["id"])
    export = export_sorted(df, str(tmp_path), "export", ["id"])
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(tmp_path.glob("export/*.csv"))
    ]
    assert len(parts) > 1
    assert {tuple(part[0]) for part in parts} == {("id", "note")}
    assert [row[0] for part in parts for row in part[1:]] == [
        "",
        *map(str, sorted(ids)),
    ]
    assert_same_rows(
        read_with_position(export).select("position", "id"),
        enumerate([None, *sorted(ids)], 1),
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, counts):
    table = Table(spark, f"{tmp_path}/table", COUNTS_SCHEMA, partition_by="year")
    upsert(table, counts((1, "a", 1), (2, "b", 2), (2, "c", 3)), ["key"])
    files_before = list_files_recursively(tmp_path / "table/year=1")
    upsert(table, counts((2, "b", 20), (3, "d", 4)), ["key"])
    assert_same_rows(
        table.read(), [(1, "a", 1), (2, "b", 20), (2, "c", 3), (3, "d", 4)]
    )
    assert list_files_recursively(tmp_path / "table/year=1") == files_before
    assert not list_files_recursively(tmp_path / "_journal/table/staged")


@pytest.mark.parametrize(
    "stop_before", ["change.json", "ready", "applied/second", "published"]
)
def test_merge_aggregates_is_idempotent_at_every_failure_point(
    spark, tmp_path, counts, monkeypatch, stop_before
):
    table = Table(spark, f"{tmp_path}/table", COUNTS_SCHEMA, partition_by="year")

    def merge_counts(change_id, *rows):
        merge_aggregates(
            table,
            counts(*rows),
            ["year", "key"],
            [F.sum("total").alias("total")],
            change_id=change_id,
        )

    def write_or_fail(session, path, text="", original_write=folders.write_text):
        if path.endswith(stop_before):
            raise InterruptedError
        original_write(session, path, text)

    merge_counts("first", (1, "a", 1), (1, "b", 5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_text", write_or_fail)
        merge_counts("second", (1, "a", 10), (2, "a", 10))
    if stop_before == "applied/second":
        # Simulate a crash between deleting the old partition and moving the new one into place.
        table.replace(counts(), [1])
    merge_counts("second", (1, "a", 10), (2, "a", 10))
    merge_counts("third", (1, "a", 100))
    merge_counts("first", (1, "a", 1), (1, "b", 5))
    assert_same_rows(table.read(), [(1, "a", 111), (1, "b", 5), (2, "a", 10)])


def test_workspace_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = workspace.get_shared_dir(spark)
    assert shared_dir == spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    entries_before = folders.list_names(spark, shared_dir)
    with workspace.Workspace(spark, "test") as scratch:
        assert all(
            shared_dir in file for file in scratch.save(spark.range(3)).inputFiles()
        )
    assert folders.list_names(spark, shared_dir) == entries_before


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
