"""Connected components of the near-duplicate graph, using contraction with a map-side combiner.

Each task runs union-find on its partition and emits the lowest-ranked connected node as each node's candidate label.
Every node takes its lowest-ranked candidate, and edges that still connect different nodes go to the next iteration.
With random ranks, this removes a roughly constant fraction of the nodes under any partitioning, and far more when,
as here, a component's edges tend to be co-located. The number of edges per task is bounded regardless of node
degree, and the last iteration is the one in which all remaining edges fit in a single task.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.graph.edges import contract_edges
from tripmart.llm.frames import Steps

_PROPOSALS_SCHEMA = "node binary, group binary, rank binary"


def contract_components(
    edges: DataFrame, workspace: Steps, edges_per_task: int = 250_000
) -> list[DataFrame]:
    """Return `node` to `group` mappings that, applied in order, give all nodes in a component the same label.

    `edges` has binary `src` and `dst` columns. A node that is missing from a mapping keeps its label.
    """
    contractions = []
    edges = workspace.save(edges)
    while num_tasks := math.ceil(edges.count() / edges_per_task):
        union_find = partial(
            _local_union_find, seed=len(contractions), most_nodes=2 * edges_per_task
        )
        candidates = edges.coalesce(num_tasks).mapInArrow(union_find, _PROPOSALS_SCHEMA)
        contractions.append(
            workspace.save(
                candidates.groupBy("node").agg(F.min_by("group", "rank").alias("group"))
            )
        )
        if num_tasks == 1:
            break
        edges = workspace.save(
            contract_edges(edges, contractions[-1])
            .filter(F.col("src") != F.col("dst"))
            .distinct()
        )
    return contractions


def relabel_components(df: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Map each row's `component` through the `contractions` in order."""
    for groups in contractions:
        joined = df.join(
            groups.withColumnRenamed("node", "component"), "component", "left"
        )
        df = joined.withColumn("component", F.coalesce("group", "component")).drop(
            "group"
        )
    return df


def _local_union_find(
    batches: Iterator[pa.RecordBatch], seed: int, most_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, flushing the state between batches if it exceeds `most_nodes`."""
    rank = partial(xxhash.xxh3_128_digest, seed=seed)
    parents: dict[bytes, bytes] = {}

    def find_root(node: bytes) -> bytes:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    def build_candidates() -> pa.RecordBatch:
        roots = list(map(find_root, list(parents)))
        columns = {"node": parents, "group": roots, "rank": map(rank, roots)}
        return pa.record_batch(
            {
                name: pa.array(list(values), pa.binary())
                for name, values in columns.items()
            }
        )

    for batch in batches:
        if len(parents) > most_nodes:
            yield build_candidates()
            parents.clear()
        for endpoints in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
            lower_root, higher_root = sorted(map(find_root, endpoints), key=rank)
            parents[higher_root] = lower_root
    yield build_candidates()
