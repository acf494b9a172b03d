"""Weighted PageRank with a guaranteed relative error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.graph.edges import distinct_nodes
from tripmart.workspace import Workspace, materialize

_STEPS_PER_PASS = 10


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each `node` with its PageRank `score`. Scores sum to 1 and have a relative error within `tolerance`.

    The iteration solves `rank = 1 + damping * inflow`. Dangling nodes teleport uniformly, which scales all ranks
    by the same factor, so normalising once at the end is enough and no step needs a global sum. If a step
    changes no rank by more than e, the relative error of every rank is at most e.
    """
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        edges = workspace.save(edges)
        matrix = workspace.save(_transition_probabilities(edges, damping))
        ranks = matrix.filter("is_anchor").select(
            F.col("src").alias("node"), F.lit(1 / (1 - damping)).alias("rank")
        )
        num_passes = 0
        while True:
            new_ranks = workspace.save(_iterate_ranks(ranks, matrix))
            max_delta, total = new_ranks.agg(
                F.max(F.abs(F.col("rank") - F.col("last_rank"))), F.sum("rank")
            ).first()
            # Normalising can double the relative error.
            if max_delta is None or max_delta < tolerance / (2 + tolerance):
                return materialize(
                    new_ranks.select("node", (F.col("rank") / total).alias("score")),
                    "ranks",
                )
            num_passes += 1
            ranks = new_ranks if num_passes == 1 else _extrapolate(new_ranks, damping)


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities, plus zero-probability self-loops (anchors) so joins drop no nodes."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    probability = (damping * F.col("weight") / F.col("outflow")).alias("chance")
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", probability, F.lit(False).alias("is_anchor")
    )
    return transitions.union(
        distinct_nodes(edges).select("node", "node", F.lit(0.0), F.lit(True))
    )


def _iterate_ranks(ranks: DataFrame, matrix: DataFrame) -> DataFrame:
    """Run one pass of power iteration. Return `rank` with its initial (`first_rank`) and prior (`last_rank`) values."""
    is_anchor = F.col("is_anchor")
    aggs = (
        (1 + F.sum(F.col("rank") * F.col("chance"))).alias("rank"),
        F.max(F.when(is_anchor, F.col("rank"))).alias("last_rank"),
        F.max(F.when(is_anchor, F.col("first_rank"))).alias("first_rank"),
    )
    ranks = ranks.withColumn("first_rank", F.col("rank"))
    for _ in range(_STEPS_PER_PASS):
        ranks = (
            ranks.withColumnRenamed("node", "src")
            .join(matrix, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(*aggs)
        )
    return ranks


def _extrapolate(ranks: DataFrame, damping: float) -> DataFrame:
    """Cancel the slowest error term, which decays only by a factor of `damping` per step (Haveliwala et al., 2003)."""
    decay = damping**_STEPS_PER_PASS
    return ranks.select(
        "node",
        ((F.col("rank") - decay * F.col("first_rank")) / (1 - decay)).alias("rank"),
    )
