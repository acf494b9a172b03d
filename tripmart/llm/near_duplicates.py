"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on the full shingle sets.

Documents with identical shingle sets collapse into one *node*. Nodes that share a band form a *bucket*. Candidate
pairs are never materialized: each bucket is split into blocks of bounded size, and a *tile* of one or two blocks
is compared within a single task, which emits only the edges that merge components. Sketches are compared first,
and full sets only for pairs that the sketches cannot rule out.

The first pass is linear. It compares each node within one block of each of its two largest buckets, which
connects even very large near-duplicate groups. The second pass covers the remaining pairs that share a bucket
but belong to different components, and joins in the text only for members that pass the sketch filter.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.arrays import offsets, slice_by_size, text_slices
from tripmart.llm.components import contract_components, relabel_components
from tripmart.llm.frames import (
    Steps,
    join_on_key,
    document_key,
    store,
    unique_column_name,
    utf8_bytes,
)
from tripmart.llm.odd_sketches import (
    SimilarityConfig,
    Tile,
    bands_and_sketches,
    shingle_sets,
)

# A document uses one block slot per this many shingles, so long documents count more towards the block size.
_SHINGLES_PER_SLOT = 1000
_FIRST_PASS_BUCKETS = 2


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_shingles`, `component_id` and `kept` flag.

    A group is a connected component of the near-duplicate graph. `component_id` is its smallest id, and the
    document with that id is kept. Every edge is verified on the full shingle sets. `block_size` bounds per-task
    work and memory without affecting recall.

    A null text or a text without words has no shingles and forms a singleton group. Null ids sort last.
    Duplicate rows are preserved and get the same result.
    """
    groups = _find_duplicate_groups(
        docs, config, block_size, document_key(id_column, text_column), text_column
    )
    doc_id = F.col("key.id")
    component_id = F.col("keeper.id")
    return groups.select(
        doc_id.alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, even if rows or ids are duplicated."""
    key = document_key(id_column, text_column)
    groups = _find_duplicate_groups(docs, config, block_size, key, text_column)
    canonical = groups.filter(F.col("key") == F.col("keeper")).groupBy("key").count()
    canonical = store(canonical, "keepers")
    unique_keys, duplicate_keys = (
        canonical.filter(cond).select("key")
        for cond in (F.col("count") == 1, F.col("count") > 1)
    )

    rank_column = unique_column_name("number", docs)
    window = Window.partitionBy(key).orderBy(rank_column)
    duplicates = join_on_key(docs, key, duplicate_keys, "left_semi").withColumn(
        rank_column, F.xxhash64(F.struct("*").cast("string"))
    )
    deduplicated = (
        duplicates.withColumn(rank_column, F.row_number().over(window))
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )
    unique_docs = join_on_key(docs, key, unique_keys, "left_semi")
    return unique_docs if duplicate_keys.isEmpty() else unique_docs.union(deduplicated)


def _find_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig,
    block_size: int,
    key: Column,
    text_column: str,
) -> DataFrame:
    """Return each document's `key` and `n_shingles`, with its group's canonical (smallest) key as `keeper`."""
    texts = docs.select(key.alias("key"), utf8_bytes(text_column).alias("text"))
    with Steps(docs.sparkSession, "near-copies") as workspace:
        sketched = workspace.save(_compute_sketches(texts, config))
        node_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        ]
        nodes = (
            sketched.filter(F.isnotnull("node"))
            .groupBy("node")
            .agg(F.min("key").alias("key"), *node_aggs)
        )
        nodes = workspace.save(nodes)
        members = workspace.save(_bucket_members(nodes, workspace))
        candidates = nodes.join(members, "node", "left_semi").select(
            "node", "key", "sketch"
        )
        contents = workspace.save(
            texts.join(candidates, "key").dropDuplicates(["key"]).drop("key")
        )

        members = members.withColumn("component", F.col("node"))
        contractions = contract_components(
            _verify_candidates(
                _first_pass_tiles(members, block_size).join(contents, "node"), config
            ),
            workspace,
        )
        tiles = _remaining_tiles(
            workspace.save(relabel_components(members, contractions)),
            block_size,
            workspace,
        )
        filtered_tiles = _filter_candidates(
            tiles.join(contents.drop("text"), "node"), config
        )
        contractions += contract_components(
            _verify_candidates(
                filtered_tiles.join(contents.drop("sketch"), "node"), config
            ),
            workspace,
        )

        singletons = nodes.select("node", "key", F.col("node").alias("component"))
        merged = workspace.save(relabel_components(singletons, contractions))
        canonical = workspace.save(
            merged.groupBy("component").agg(F.min("key").alias("keeper"))
        )
        canonical_by_node = merged.join(canonical, "component").select("node", "keeper")
        labelled = sketched.join(canonical_by_node, "node", "left")
        return store(
            labelled.select(
                "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
            ),
            "groups",
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's LSH bands, sketch and `node` (the digest of its shingle set, or null if empty)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in text_slices(batch["text"]):
                sets = shingle_sets(chunk, config.shingle_words)
                bands, sketches = bands_and_sketches(sets, config)
                nodes = [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice],
                        "node": pa.array(nodes, pa.binary()),
                        "n_shingles": [len(shingles) for shingles in sets],
                        "bands": list(bands),
                        "sketch": [sketch.tobytes() for sketch in sketches],
                    }
                )

    sketch_fields = StructType.fromDDL(
        "node binary, n_shingles bigint, bands array<bigint>, sketch binary"
    )
    return texts.mapInArrow(
        sketch_batches, StructType([texts.schema["key"], *sketch_fields])
    )


def _bucket_members(nodes: DataFrame, workspace: Steps) -> DataFrame:
    """Return one row per `bucket` and `node`, for buckets with at least two nodes.

    `places` and `bucket_places` count the block slots used by the node and by the whole bucket. The bucket id is
    a hash of its members, so bands containing the same nodes deduplicate to one bucket.
    """
    slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    banded = nodes.select("node", slots, F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("bucket"),
        F.sum("places").alias("bucket_places"),
    )
    shared_buckets = workspace.save(buckets.filter(F.col("size") > 1))
    return (
        banded.join(shared_buckets, "band")
        .select("bucket", "bucket_places", "node", "places")
        .distinct()
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks)


def _first_pass_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each node into one block of each of its largest buckets. Overlapping blocks connect nodes transitively."""
    largest_first = Window.partitionBy("node").orderBy(
        F.desc("bucket_places"), "bucket"
    )
    top_buckets = members.withColumn("rank", F.row_number().over(largest_first)).filter(
        F.col("rank") <= _FIRST_PASS_BUCKETS
    )
    tile = F.struct(
        "bucket", _block_id(F.ceil(F.col("bucket_places") / block_size)).alias("block")
    )
    return top_buckets.select(
        tile.alias("tile"), F.lit(0).alias("side"), "node", "component"
    )


def _remaining_tiles(
    members: DataFrame, block_size: int, workspace: Steps
) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but belong to different components.

    A bucket's largest component gets dedicated blocks, which are paired only with blocks of the other components.
    This keeps the cost linear rather than quadratic for a very large component with a few unmatched nodes.
    """
    component_sizes = members.groupBy("bucket", "bucket_places", "component").agg(
        F.sum("places").alias("places")
    )
    largest = component_sizes.groupBy("bucket", "bucket_places").agg(
        F.max(F.struct("places", "component")).alias("main")
    )
    layout = largest.select(
        "bucket",
        F.col("main.component").alias("main"),
        F.ceil(F.col("main.places") / block_size).alias("main_blocks"),
        F.ceil((F.col("bucket_places") - F.col("main.places")) / block_size).alias(
            "other_blocks"
        ),
    )
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    in_main = F.col("component") == F.col("main")
    block_id = F.when(in_main, other_blocks + _block_id(main_blocks)).otherwise(
        _block_id(other_blocks)
    )
    n_paired_blocks = F.when(in_main, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    block_pairs = members.join(
        workspace.save(layout.filter(other_blocks > 0)), "bucket"
    ).select(
        "*",
        block_id.alias("side"),
        F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met"),
    )
    tile = F.struct(
        "bucket",
        F.least("side", "met").alias("block"),
        F.greatest("side", "met").alias("other_block"),
    )
    return block_pairs.select(tile.alias("tile"), "side", "node", "component")


def _group_tile_members(tiles: DataFrame) -> DataFrame:
    """Collect each tile's rows into a `members` array, dropping tiles with fewer than two members."""
    grouped = tiles.groupBy("tile").agg(
        F.collect_list(F.struct(*tiles.columns)).alias("members")
    )
    return grouped.filter(F.size("members") > 1).select("members")


def _iter_tiles(
    tiles: pa.ListArray, config: SimilarityConfig
) -> Iterator[tuple[slice, Tile]]:
    """Yield each tile in a batch along with its slice of the flattened member array."""
    members = tiles.flatten()
    columns = [
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("sketch", "component", "side")
    ]
    for start, end in pairwise(offsets(tiles.value_lengths().to_numpy())):
        yield slice(start, end), Tile(
            *(column[start:end] for column in columns), config
        )


def _filter_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the members whose sketches indicate a possible near-duplicate in the same tile."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_masks = [
                tile.suspects() for _, tile in _iter_tiles(batch["members"], config)
            ]
            yield pa.RecordBatch.from_struct_array(
                batch["members"].flatten().filter(np.concatenate(candidate_masks))
            )

    return _group_tile_members(tiles).mapInArrow(filter_batches, tiles.schema)


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify each tile's candidates by exact Jaccard similarity and return the edges between components."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            tile_offsets = offsets(members.value_lengths().to_numpy())
            text_offsets = offsets(
                pc.binary_length(members.flatten().field("text")).to_numpy()
            )
            for row_slice in slice_by_size(np.diff(text_offsets[tile_offsets])):
                texts = members[row_slice].flatten().field("text")
                sets = [
                    shingles
                    for _, chunk in text_slices(texts)
                    for shingles in shingle_sets(chunk, config.shingle_words)
                ]
                pairs = [
                    pair
                    for span, tile in _iter_tiles(members[row_slice], config)
                    for pair in tile.links(sets[span])
                ]
                edges = pa.array(
                    pairs, pa.struct({"src": pa.binary(), "dst": pa.binary()})
                )
                yield pa.RecordBatch.from_struct_array(edges)

    return _group_tile_members(tiles).mapInArrow(
        verify_batches, "src binary, dst binary"
    )
