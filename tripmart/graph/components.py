"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.graph.edges import (
    symmetrize_edges,
    contract_edges,
    distinct_nodes,
    label_groups_by_min_node,
)
from tripmart.workspace import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's minimum node ID as `group`, and the component's `size`.

    Edges are treated as undirected; use a self-loop to include an isolated node. Each iteration maps every node
    to the node with the lowest hash among itself and its neighbours. This removes a roughly constant fraction of
    the nodes regardless of their IDs, so even a long chain needs only a logarithmic number of iterations.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        edges = workspace.save(edges.select("src", "dst").distinct())
        remaining = edges.filter(F.col("src") != F.col("dst"))
        contractions: list[DataFrame] = []
        while not remaining.isEmpty():
            groups = _select_leaders(remaining, seed=len(contractions))
            contractions.append(groups)
            remaining = workspace.save(
                contract_edges(remaining, groups)
                .filter(F.col("src") != F.col("dst"))
                .distinct()
            )
        return label_groups_by_min_node(distinct_nodes(edges), contractions)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    leader = F.min(F.least(rank_by_hash("src"), rank_by_hash("dst")))["node"]
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(leader.alias("group"))
    )
