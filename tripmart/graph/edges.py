"""Helpers for edge tables, which have bigint `src` and `dst` columns and, if weighted, a positive `weight`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.workspace import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_columns
    )


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a `node` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their `group`. `groups` must contain every `node`."""
    for endpoint in ("src", "dst"):
        mapping = groups.select(F.col("node").alias(endpoint), "group")
        edges = (
            edges.join(mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    return edges


def label_groups_by_min_node(
    nodes: DataFrame, contractions: list[DataFrame]
) -> DataFrame:
    """Map each `node` through the contractions in order, and label its final `group` with the minimum node ID.

    A node or group that is missing from a contraction is left unchanged.
    """
    members = nodes.select("node", F.col("node").alias("group"))
    for groups in contractions:
        mapping = groups.select(
            F.col("node").alias("group"), F.col("group").alias("next")
        )
        members = members.join(mapping, "group", "left").select(
            "node", F.coalesce("next", "group").alias("group")
        )
    members = materialize(members, "groups")
    labels = members.groupBy("group").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return members.join(labels, "group").select(
        "node", F.col("smallest").alias("group"), "size"
    )
