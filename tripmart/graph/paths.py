"""Shortest paths by Bellman-Ford relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.workspace import Workspace, materialize

_STEPS_PER_PASS = 4


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, with its shortest `distance` and the minimum number of `hops`
    for that distance.

    Each step relaxes only the outgoing edges of nodes that improved in the previous step. The search runs until no
    node improves, with no iteration limit. `edges` is read in every step, so it should be materialized.
    """
    initial_state = {
        "distance": F.lit(0).cast("bigint"),
        "hops": F.lit(0),
        "improved": F.lit(True),
    }
    distances = sources.select("node").withColumns(initial_state)
    with Workspace(edges.sparkSession, "paths") as workspace:
        while True:
            for _ in range(_STEPS_PER_PASS):
                distances = _relax_edges(distances, edges)
            distances = workspace.save(distances)
            if distances.filter("improved").isEmpty():
                return materialize(distances.drop("improved"), "distances")


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the improved paths by one edge. `distances` is read once, so the plan grows linearly with the steps."""
    current_path = F.struct("node", "distance", "hops", F.lit(False).alias("improved"))
    extended_path = F.struct(
        F.col("dst").alias("node"),
        F.try_add("distance", "weight").alias("distance"),
        (F.col("hops") + 1).alias("hops"),
        F.lit(True).alias("improved"),
    )
    return (
        distances.join(
            edges, (F.col("node") == F.col("src")) & F.col("improved"), "left"
        )
        .select(F.inline(F.array(current_path, extended_path)))
        .filter(F.col("distance").isNotNull())
        .groupBy("node")
        .agg(F.min(F.struct("distance", "hops", "improved")).alias("path"))
        .select("node", "path.*")
    )
