"""Tests for shard assignment, checked against a sequential consistent hashing reference implementation."""

from bisect import bisect_left
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    internal_columns_preserved,
    edge_case_rows,
    with_internal_columns,
)
from tests.support.compare import assert_same_rows
from tripmart.llm import sharding
from tripmart.llm.frames import draw
from tripmart.llm.sharding import assign_shards, write_shards


def make_docs(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def shard_row_counts(rows):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [len(slots[shard]) for shard in sorted(slots)]


def test_overflow_keys_move_to_next_shard_on_ring(spark, many_tasks):
    docs = make_docs(spark, 503)
    capacities = [101, 101, 101, 100, 100]
    nodes = spark.range(15).selectExpr(
        "int(id % 5) AS shard", "int(id div 5 + 1) AS replica"
    )
    ring = sorted(
        nodes.select(
            draw(F.lit(0), F.lit("node"), "shard", "replica"), "shard"
        ).collect()
    )
    hashes = (draw(F.lit(0), F.lit(salt), "doc_id") for salt in ("priority", "point"))
    pending = sorted(docs.select(*hashes, "doc_id").collect())
    loads = Counter()
    expected = []
    while pending:
        batch, pending = pending, []
        ring = [
            (position, shard)
            for position, shard in ring
            if loads[shard] < capacities[shard]
        ]
        for priority, point, doc_id in batch:
            _, shard = ring[bisect_left(ring, (point,)) % len(ring)]
            if loads[shard] < capacities[shard]:
                expected.append((doc_id, shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append((priority, point, doc_id))
    assert_same_rows(assign_shards(docs, 5, virtual_nodes=3), expected)


def test_adding_a_shard_moves_few_rows(spark):
    before, after = (
        assign_shards(make_docs(spark, 9_000), num_shards, slack=0.1).collect()
        for num_shards in (8, 9)
    )
    assert (
        max(shard_row_counts(before)) <= 1_238 and max(shard_row_counts(after)) <= 1_100
    )
    moved = [
        new.shard
        for old, new in zip(sorted(before), sorted(after))
        if old.shard != new.shard
    ]
    assert len(moved) < 1_400 and moved.count(8) > 0.8 * len(moved)


def test_hot_key_is_split_to_keep_shards_balanced(spark):
    docs = make_docs(spark, 900).withColumn(
        "host", F.when(F.col("doc_id") >= 600, F.col("doc_id"))
    )
    assert (
        shard_row_counts(assign_shards(docs, 3, key_column="host").collect())
        == [300] * 3
    )


def test_hot_key_spanning_many_shards_needs_few_passes(spark):
    docs = make_docs(spark, 6_000).withColumn(
        "host", F.when(F.col("doc_id") >= 3_000, F.col("doc_id"))
    )
    with patch.object(
        sharding, "_walk_clockwise", wraps=sharding._walk_clockwise
    ) as walk_spy:
        rows = assign_shards(docs, 40, key_column="host").collect()
    assert shard_row_counts(rows) == [150] * 40 and walk_spy.call_count <= 10


def test_duplicate_rows_are_spread_across_tasks_regardless_of_input_partitioning(
    spark, many_tasks
):
    def collect_sharded_rows(num_partitions):
        docs = spark.range(3_000, numPartitions=num_partitions).selectExpr(
            "if(id % 2 = 0, id, NULL) AS doc_id"
        )
        return (
            assign_shards(docs, 2).withColumn("task", F.spark_partition_id()).collect()
        )

    rows = collect_sharded_rows(7)
    duplicates_by_task = Counter(row.task for row in rows if row.doc_id is None)
    assert shard_row_counts(rows) == [1_500] * 2 and duplicates_by_task.total() == 1_500
    assert max(duplicates_by_task.values()) < 500
    assert Counter(row[:3] for row in rows) == Counter(
        row[:3] for row in collect_sharded_rows(2)
    )


def test_written_shards_contain_each_edge_case_row_once(odd_docs, no_docs, tmp_path):
    docs = with_internal_columns(odd_docs).withColumns(
        {"shard": F.lit("old"), "tags": F.create_map("key", "row")}
    )
    rows = write_shards(assign_shards(docs, 3), f"{tmp_path}/odd").collect()
    assert shard_row_counts(rows) == [6, 6, 5] and internal_columns_preserved(rows)
    assert_same_rows([row[:2] for row in rows], edge_case_rows())
    assert write_shards(assign_shards(no_docs, 3), f"{tmp_path}/none").collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)
