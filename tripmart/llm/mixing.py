"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative
size of its queue, including the document, divided by the source's target. Merging the queues by finish time
produces a stream in which every prefix has the target proportions. The stream is truncated at the budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import (
    Steps,
    join_on_key,
    draw,
    range_partition_id,
    shuffle_partitions,
    store,
)
from tripmart.operators.ordering import with_preceding_aggregates, with_row_number


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
    return with_row_number(sources, [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add each document's `source_size`, source `target` and `offsets` in the mixed stream.

    The budget is `budget_share` times the total document size, allocated to sources by their `weight` in `weights`.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Documents are never split, so each source ends within one document of its target. An offset is the cumulative
    size of the preceding documents in the stream; each document has between zero and `max_epochs` offsets.

    Null is treated as a regular source. Sources without a positive weight get no budget, and duplicate weight
    entries are summed. Documents with a null or non-positive size are never sampled. Rows with the same id, source
    and size are sampled together. The result is deterministic for a given `seed`, regardless of row order or
    partitioning.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    key = F.struct(
        F.col(id_column).alias("id"),
        F.struct(F.col(source_column).alias("source")).alias("queue"),
        F.greatest(F.col(size_column).cast("long"), F.lit(0)).alias("size"),
    )
    with Steps(docs.sparkSession, "mix") as workspace:
        entries = (
            docs.select(key.alias("key"))
            .groupBy("key")
            .agg(F.sum("key.size").alias("size"))
        )
        entries = workspace.save(entries.withColumn("queue", F.col("key.queue")))
        sources = workspace.save(_weighted_sources(entries, weights))
        total_size, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        budget = budget_share * (total_size or 0)
        targets = workspace.save(
            _allocate_targets(sources, budget, total_weight, max_epochs, workspace)
        )
        entries = entries.join(targets, "queue")

        queued = workspace.save(_finish_times(entries, max_epochs, seed))
        stream = _with_prefix_sums(
            queued, ["finish", "key"], {"offset": F.col("size")}, workspace
        )
        within_budget = stream.filter(F.col("offset") < budget)
        offsets = within_budget.groupBy("key").agg(
            F.sort_array(F.collect_list("offset")).alias("offsets")
        )
        plan = entries.join(offsets, "key", "left").withColumn(
            "offsets", F.coalesce("offsets", F.array())
        )
        plan = store(plan.select("key", "source_size", "target", "offsets"), "mix-plan")
    return join_on_key(docs, key, plan)


def build_mixed_stream(plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per document occurrence, ordered by `offset`."""
    return (
        plan.withColumn("offset", F.explode("offsets"))
        .drop("offsets")
        .orderBy("offset")
    )


def _weighted_sources(entries: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf"))).select(
        F.struct("source").alias("queue"), weight
    )
    sizes = entries.groupBy("queue").agg(F.sum("size").alias("source_size"))
    return sizes.join(
        valid_weights.groupBy("queue").agg(F.sum("weight").alias("weight")),
        "queue",
        "left",
    )


def _allocate_targets(
    sources: DataFrame,
    budget: float,
    total_weight: float | None,
    max_epochs: int,
    workspace: Steps,
) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each source at its capacity.

    Sources saturate in order of capacity / weight. Each source gives a candidate water level (allocation per unit
    of weight) by assuming that all earlier sources are saturated. The true level is the largest candidate.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    weighted = sources.filter(weight.isNotNull()).withColumn(
        "full_at", capacity / weight
    )
    cumulative = _with_prefix_sums(
        weighted,
        ["full_at", "queue"],
        {"used": capacity, "spent_weight": weight},
        workspace,
    )
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("spent_weight"), weight)
    water_level = (
        cumulative.agg(F.max((budget - F.col("used")) / remaining_weight)).first()[0]
        or 0.0
    )
    target = F.least(
        capacity.cast("double"), water_level * F.coalesce(weight, F.lit(0.0))
    )
    return sources.select("queue", "source_size", target.alias("target"))


def _finish_times(entries: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute virtual finish times for each queue, up to and including the document that reaches its target.

    Prefix sums are computed over range partitions to avoid skew from large sources.
    """
    epoch, target = F.col("epoch"), F.col("target")
    queued = (
        entries.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter((F.col("size") > 0) & (epoch * F.col("source_size") < target))
        .withColumn("draw", draw(F.lit(seed), "epoch", "key"))
    )
    partition_key = F.struct(
        epoch, range_partition_id("draw", 2 * shuffle_partitions(entries.sparkSession))
    )
    cumulative = with_preceding_aggregates(
        queued, ["queue"], ["draw", "key"], partition_key, sums={"ahead": F.col("size")}
    )
    finish_time = (F.col("ahead") + F.col("size")) / target
    return cumulative.filter(F.col("ahead") < target).select(
        "key", "size", finish_time.alias("finish")
    )


def _with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column], workspace: Steps
) -> DataFrame:
    """Add `sums` as global exclusive prefix sums, ordered by `order_by`.

    The range partitions are materialized because recomputing them could produce different boundaries.
    """
    partitioned = workspace.save(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    return with_preceding_aggregates(
        partitioned, [], order_by, F.col("range"), sums=sums
    )
