"""Window operations for groups that may be too large for a single task.

A window partitioned by a key sends all rows for that key to one task. These operators split each group into
ordered chunks, process the chunks in parallel, and exchange only one or two rows per chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.workspace import checkpoint

# An aggregate function and a function that merges two partial results, either of which may be null.
RunningAggregate = tuple[Callable[[str], Column], Callable[[Column, Column], Column]]

_SUM: RunningAggregate = (
    F.sum,
    lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
)
_MAX: RunningAggregate = (F.max, F.greatest)

_CHUNKS_PER_TASK = 8


def build_range_chunk_id(materialized_df: DataFrame, order: Sequence[str]) -> Column:
    """Build a `chunk` expression that splits rows into similarly sized ranges of `order`, even with skewed keys.

    Range bounds are the rows with the lowest hashes, several per task. Sampling them scans `materialized_df` eagerly.
    """
    num_chunks = _CHUNKS_PER_TASK * int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys_df = materialized_df.select(*order)
    sort_key = F.struct(*order)
    (sample_json,) = (
        keys_df.orderBy(F.xxhash64(*order))
        .limit(num_chunks)
        .agg(F.to_json(F.collect_list(sort_key)))
        .first()
    )
    bounds = F.sort_array(F.from_json(F.lit(sample_json), ArrayType(keys_df.schema)))
    strides = F.lit([1 << power for power in reversed(range(num_chunks.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: idx
        + F.when(F.get(bounds, idx + stride) <= sort_key, stride).otherwise(0),
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima, partitioned by `keys` and sorted by `order`, excluding the current row.

    A group's first row gets 0 for a sum and null for a maximum. `chunk` must be non-decreasing in
    `order`, such as the week of a timestamp. Both `chunk` and `keys` must be non-null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {**dict.fromkeys(sums, _SUM), **dict.fromkeys(maxima, _MAX)}
    chunk_keys = [*keys, "_chunk"]
    chunked = _repartition_for_reuse(
        df.withColumns({**sums, **maxima, "_chunk": chunk}), chunk_keys
    )

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = chunked.groupBy(*chunk_keys).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    prefix_aggs = prefix_aggs.select(
        *chunk_keys,
        *(
            agg_fn(name).over(preceding_chunks).alias(f"_{name}")
            for name, (agg_fn, _) in aggregates.items()
        ),
    )

    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunked.join(prefix_aggs, chunk_keys).select(
        *df.columns,
        *(
            merge_fn(F.col(f"_{name}"), agg_fn(name).over(preceding_rows)).alias(name)
            for name, (agg_fn, merge_fn) in aggregates.items()
        ),
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row in the group, or null for the first row.

    `order` must be unique within a group, and `chunk` must be non-decreasing in `order`.
    """
    chunk_keys = [*keys, "_chunk"]
    previous_row = F.lag(F.struct(*columns))
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    chunked = _repartition_for_reuse(
        df.withColumn("_chunk", chunk), chunk_keys
    ).withColumns(
        {
            "previous": previous_row.over(chunk_window),
            "_is_last": F.lead(F.lit(1)).over(chunk_window).isNull(),
        }
    )
    chunked = chunked.withColumn("_is_first", F.col("previous").isNull())
    first_rows = (
        chunked.filter(F.col("_is_first") | F.col("_is_last"))
        .withColumn(
            "previous", previous_row.over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter("_is_first")
    )
    return (
        chunked.filter(~F.col("_is_first"))
        .unionByName(first_rows)
        .select(*df.columns, "previous")
    )


def _repartition_for_reuse(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition `df` by `columns` so that all downstream branches reuse the same shuffle."""
    return with_optimizer_barrier(
        df.repartition(*columns), [name for name in df.columns if name not in columns]
    )


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number in `order`, per `within` group or globally.

    Rows are range-partitioned and sorted, then offset by the row counts of the preceding partitions.
    The sort is checkpointed eagerly because recomputing it could produce different range bounds.
    """
    key_columns = {
        "_group": F.struct(F.lit(0), *within),
        "_range": F.spark_partition_id(),
    }
    sorted_df = checkpoint(
        df.orderBy(*within, *order).withColumns(
            {**key_columns, "_serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*key_columns).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_range")
    )
    offsets = partition_stats.select(
        *key_columns, (cumulative_count - F.col("_last")).alias("_shift")
    )
    position = F.col("_serial") + F.col("_shift")
    return sorted_df.join(offsets, list(key_columns)).select(
        position.alias("position"), *df.columns
    )


def fill_gaps(
    df: DataFrame, index_column: str, zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each missing date or integer between the minimum and maximum of `index_column`.

    Added rows have 0 in `zero_fill_columns` and null in the other columns.
    """
    df = with_optimizer_barrier(df)
    full_range = df.select(
        F.explode(F.sequence(F.min(index_column), F.max(index_column))).alias(
            index_column
        )
    )
    return full_range.join(df, index_column, "left").fillna(0, list(zero_fill_columns))
