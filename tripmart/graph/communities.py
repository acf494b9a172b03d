"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.graph.edges import (
    symmetrize_edges,
    contract_edges,
    distinct_nodes,
    label_groups_by_min_node,
)
from tripmart.workspace import Workspace

# A level has converged when the candidate moves would improve modularity by at most this fraction.
_MIN_MODULARITY_GAIN = 0.02

# Maximum number of sweeps before a level's communities are contracted into the nodes of the next level.
_SWEEPS_PER_LEVEL = 5

# One in this many nodes skips its move in each sweep, so neighbours do not oscillate between communities.
_SKIP_MOVE_ONE_IN = 5


def louvain_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its community's minimum node ID as `group`, and the community's `size`.

    Edges are treated as undirected. Nodes move to the neighbouring community with the highest modularity gain,
    then communities are contracted into nodes. This repeats until modularity stops improving. A hash selects
    the nodes that skip each sweep, so the result is deterministic.
    """
    with Workspace(edges.sparkSession, "communities") as workspace:
        level_edges = initial_edges = workspace.save(
            _merge_parallel_edges(symmetrize_edges(edges))
        )
        total_weight = level_edges.agg(F.sum("weight")).first()[0]
        contractions: list[DataFrame] = []
        while (
            total_weight
            and (groups := _optimize_level(level_edges, total_weight, workspace))
            is not None
        ):
            contractions.append(groups)
            level_edges = workspace.save(
                _merge_parallel_edges(contract_edges(level_edges, groups))
            )
        return label_groups_by_min_node(distinct_nodes(initial_edges), contractions)


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _optimize_level(
    edges: DataFrame, total_weight: int, workspace: Workspace
) -> DataFrame | None:
    """Return the highest-modularity assignment found at this level, or None if none beats singleton communities."""
    is_self_loop = F.col("src") == F.col("dst")
    groups = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree"),
        F.sum(F.when(is_self_loop, F.col("weight")).otherwise(0)).alias("loop"),
    )
    groups = groups.withColumn("group", F.col("node"))
    sweep_results: list[tuple[float, DataFrame]] = []
    for sweep in range(_SWEEPS_PER_LEVEL):
        candidates = workspace.save(
            _best_candidate_moves(edges.filter(~is_self_loop), groups, total_weight)
        )
        modularity, gain = _modularity_and_gain(candidates, total_weight)
        sweep_results.append((modularity, candidates))
        if gain <= _MIN_MODULARITY_GAIN * max(modularity, 0):
            break
        groups = _apply_moves(candidates, sweep)
    best_modularity, best_groups = max(sweep_results, key=lambda result: result[0])
    return (
        best_groups.select("node", "group")
        if best_modularity > sweep_results[0][0]
        else None
    )


def _best_candidate_moves(
    edges: DataFrame, groups: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node with structs that score its current community (`own`) and its top candidate (`best`)."""
    group_stats = groups.groupBy("group").agg(
        F.sum("degree").alias("mass"), (F.count("*") == 1).alias("is_alone")
    )
    members = groups.join(group_stats, "group")
    target_columns = (F.col("group").alias("target"), "mass", "is_alone")
    target_weights = (
        edges.join(members.select(F.col("node").alias("dst"), *target_columns), "dst")
        .select(F.col("src").alias("node"), "target", "mass", "is_alone", "weight")
        .unionByName(members.select("node", *target_columns, F.lit(0).alias("weight")))
        .groupBy("node", "target", "mass", "is_alone")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = F.col("target") == F.col("group")
    other_members_degree = F.col("mass") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    score = F.col("weight") - F.col("degree") / total_weight * other_members_degree
    candidate = F.struct(
        score.alias("fit"),
        is_current.alias("is_own"),
        "mass",
        "target",
        "is_alone",
        "weight",
    )
    return (
        target_weights.join(groups, "node")
        .groupBy(*groups.columns)
        .agg(
            F.max(F.when(is_current, candidate)).alias("own"),
            F.max(candidate).alias("best"),
        )
    )


def _modularity_and_gain(
    candidates: DataFrame, total_weight: int
) -> tuple[float, float]:
    """Return the current modularity and the total gain of the candidate moves, each evaluated in isolation.

    Values are summed as decimals so that the result does not depend on row order.
    """
    contribution = (
        F.col("loop")
        + F.col("own.weight")
        - F.col("degree") / total_weight * F.col("own.mass")
    )
    gain = 2 * (F.col("best.fit") - F.col("own.fit"))
    totals = candidates.agg(
        *(F.sum(term.cast("decimal(28, 9)")) for term in (contribution, gain))
    ).first()
    return float(totals[0]) / total_weight, float(totals[1]) / total_weight


def _apply_moves(moves: DataFrame, sweep: int) -> DataFrame:
    """Apply the candidate moves. Between two singletons, only the lower-degree node may move, to avoid a swap."""
    own, best = F.col("own"), F.col("best")
    has_lower_degree = F.struct(own.mass, own.target) < F.struct(best.mass, best.target)
    is_active = F.pmod(F.xxhash64(F.lit(sweep), "node"), F.lit(_SKIP_MOVE_ONE_IN)) > 0
    can_move = F.when(own.is_alone & best.is_alone, has_lower_degree).otherwise(
        is_active
    )
    return moves.select(
        "node",
        "degree",
        "loop",
        F.when(can_move, best.target).otherwise(own.target).alias("group"),
    )
