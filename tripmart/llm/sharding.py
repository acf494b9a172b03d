"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring, and a row is assigned to the first one clockwise from the hash
of its key. Rows beyond a shard's capacity overflow to the next shard clockwise with spare capacity. Loads are
therefore bounded for any key distribution, and changing the input or the shard count reassigns few other rows.
"""

import json
import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import Steps, draw, range_partition_id, shuffle_partitions
from tripmart.operators.ordering import with_preceding_aggregates

_RING_SIZE = 1 << 62
# Limit the node count because the ring is broadcast.
MAX_RING_NODES = 1 << 21
# Blocks are hash-partitioned across tasks, so each task needs several to balance the load.
_BLOCKS_PER_TASK = 8

_BLOCK_COLUMNS = (
    "shard int, block bigint, first_slot bigint, end_slot bigint, capacity bigint"
)


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    virtual_nodes: int = 128,
    slack: float = 0.0,
    seed: int = 0,
    id_column: str = "doc_id",
    key_column: str | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard, in pseudorandom order.

    A shard holds at most its even share of the rows times `1 + slack`, rounded up. With no slack, shard sizes
    differ by at most one row; adding slack reduces overflow. Rows are hashed onto the ring by `key_column`
    (default: the id), so rows with the same key are co-located unless their shard overflows. The id determines
    assignment priority. A key is salted per row if its overflow exceeds every shard's remaining capacity.

    Null keys and ids are treated as ordinary values, and duplicate rows get distinct slots. The result depends
    only on `seed` and the input rows. `docs` is read more than once. If ids are unique, it is shuffled only once,
    apart from the rows that overflow.
    """
    if (
        min(shards, virtual_nodes) < 1
        or slack < 0
        or shards * virtual_nodes > MAX_RING_NODES
    ):
        raise ValueError(
            f"the ring needs 1 to {MAX_RING_NODES} nodes, and slack must not be negative"
        )
    spark = docs.sparkSession
    workspace = Steps(docs.sparkSession, "overflow")
    base_capacity, remainder = divmod(
        math.ceil(docs.count() * (1 + Fraction(str(slack)))), shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(shards)]
    loads = [0] * shards
    blocks_per_shard = math.ceil(_BLOCKS_PER_TASK * shuffle_partitions(spark) / shards)

    hashed_df = docs.select(
        F.struct("*").alias("row"),
        draw(F.lit(seed), F.lit("point"), key_column or id_column).alias("point"),
        draw(F.lit(seed), F.lit("priority"), id_column).alias("priority"),
    )
    pending_df = _with_unique_priorities(hashed_df, workspace).withColumn(
        "block", range_partition_id("priority", blocks_per_shard)
    )
    slot = F.col("slot")
    capacity = F.col("capacity")
    assigned_dfs = []
    while True:
        open_shards = [
            (shard,) for shard in range(shards) if loads[shard] < capacities[shard]
        ]
        candidates_df = _walk_clockwise(
            pending_df,
            _literal_int_table(spark, open_shards, "shard int"),
            shards,
            virtual_nodes,
            seed,
        )
        # There are only a few blocks per shard or per task. Each gets a slot range and is sorted independently.
        blocks = []
        for shard, block, size in sorted(
            candidates_df.groupBy("shard", "block").count().collect()
        ):
            blocks.append(
                (shard, block, loads[shard], loads[shard] + size, capacities[shard])
            )
            loads[shard] += size
        candidates_df = candidates_df.join(
            F.broadcast(_literal_int_table(spark, blocks, _BLOCK_COLUMNS)),
            ["shard", "block"],
        )
        assigned_dfs.append(
            _with_slots(candidates_df.filter(F.col("first_slot") < capacity)).filter(
                slot < capacity
            )
        )
        if all(end_slot <= limit for *_, end_slot, limit in blocks):
            break
        overflow_df = _with_slots(
            candidates_df.filter(F.col("end_slot") > capacity)
        ).filter(slot >= capacity)
        max_free_slots = max(limit - load for limit, load in zip(capacities, loads))
        pending_df = _salt_hot_keys(
            workspace.save(overflow_df.select(*pending_df.columns)), max_free_slots
        )

    sharded_df = reduce(DataFrame.unionByName, assigned_dfs)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of `assign_shards` as a new Parquet table partitioned by shard, and read it back.

    Input partitions already hold whole slot ranges, so no shuffle is needed and multiple tasks write each shard.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _with_unique_priorities(hashed_df: DataFrame, workspace: Steps) -> DataFrame:
    """Rehash the priorities of rows with duplicate ids, using content and copy number, to avoid skewed blocks."""
    duplicate_priorities_df = workspace.save(
        hashed_df.groupBy("priority").count().filter(F.col("count") > 1)
    )
    if duplicate_priorities_df.isEmpty():
        return hashed_df
    tiebreak_columns = {
        "content": draw("priority", F.col("row").cast("string")),
        "part": F.spark_partition_id(),
    }
    duplicates_df = workspace.save(
        hashed_df.join(duplicate_priorities_df, "priority", "left_semi").withColumns(
            tiebreak_columns
        )
    )
    numbered_df = with_preceding_aggregates(
        duplicates_df, ["content"], ["part"], F.col("part"), sums={"copy": F.lit(1)}
    )
    rehashed_df = workspace.save(
        numbered_df.withColumn("priority", draw("content", "copy")).select(
            *hashed_df.columns
        )
    )
    return hashed_df.join(duplicate_priorities_df, "priority", "left_anti").unionByName(
        rehashed_df
    )


def _salt_hot_keys(pending_df: DataFrame, max_free_slots: int) -> DataFrame:
    """Salt keys that exceed every shard's remaining capacity, to avoid one pass per shard they would fill.

    All pending rows fit into the open shards, so there are fewer hot keys than shards.
    """
    hot_points = [
        row.point
        for row in pending_df.groupBy("point")
        .count()
        .filter(F.col("count") > max_free_slots)
        .collect()
    ]
    point = F.col("point")
    return pending_df.withColumn(
        "point",
        F.when(point.isin(hot_points), draw(point, "priority")).otherwise(point),
    )


def _walk_clockwise(
    rows: DataFrame, open_shards: DataFrame, shards: int, virtual_nodes: int, seed: int
) -> DataFrame:
    """Add the first `shard` with spare capacity clockwise from each row's `point` on the hash ring.

    The ring is split into as many equal sectors as it has nodes, which turns the range lookup into an equi-join.
    Each node is repeated one ring length later to handle wraparound: the first node also owns the range after the last.
    """
    replica = F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("replica")
    node_position = draw(F.lit(seed), F.lit("node"), "shard", "replica")
    nodes_df = open_shards.select("*", replica).withColumn(
        "high", F.explode(F.array(node_position, node_position + _RING_SIZE))
    )
    hash_ranges_df = nodes_df.withColumn(
        "low", F.lag("high", default=-1).over(Window.orderBy("high", "shard")) + 1
    )
    low = F.col("low")
    high = F.least("high", F.lit(_RING_SIZE - 1))
    num_sectors = shards * virtual_nodes
    sector = F.explode(
        F.sequence(
            range_partition_id(low, num_sectors), range_partition_id(high, num_sectors)
        )
    ).alias("sector")
    ring_df = hash_ranges_df.filter(low <= high).select("shard", "low", "high", sector)
    join_condition = (
        range_partition_id("point", num_sectors) == F.col("sector")
    ) & F.col("point").between(low, F.col("high"))
    return rows.join(F.broadcast(ring_df), join_condition).select(
        *rows.columns, "shard"
    )


def _literal_int_table(
    spark: SparkSession, rows: list[tuple[int, ...]], columns: str
) -> DataFrame:
    """Build a DataFrame from integer rows embedded as a literal in the query plan."""
    values = F.explode(
        F.from_json(F.lit(json.dumps(rows)), "array<array<bigint>>")
    ).alias("values")
    indexed_fields = enumerate(map(str.split, columns.split(",")))
    values_df = spark.range(1, numPartitions=1).select(values)
    return values_df.select(
        *(
            F.col("values")[index].cast(data_type).alias(name)
            for index, (name, data_type) in indexed_fields
        )
    )


def _with_slots(candidates_df: DataFrame) -> DataFrame:
    """Add `slot` in priority order within each block. Priorities are unique, so recomputation is deterministic."""
    block_window = Window.partitionBy("shard", "block").orderBy("priority", "point")
    return candidates_df.withColumn(
        "slot", F.col("first_slot") + F.row_number().over(block_window) - 1
    )
