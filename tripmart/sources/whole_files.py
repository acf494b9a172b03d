"""Helpers for DataFrames that contain one whole file per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import folders
from tripmart.functions.csv_text import split_lines
from tripmart.operators.reuse import with_optimizer_barrier

_MAX_LINES_PER_BLOCK = 5_000

# Spark's default input split size (`spark.sql.files.maxPartitionBytes`).
_SPLIT_BYTES = 128 << 20


def split_into_blocks(
    files: DataFrame, text: Column, passthrough_cols: Sequence[str | Column]
) -> DataFrame:
    """Split each file into its `header` and one or more `block` rows, each a bounded array of non-empty data lines."""
    text_without_bom = F.when(
        text.startswith("\ufeff"), F.substr(text, F.lit(2))
    ).otherwise(text)
    file_lines = with_optimizer_barrier(
        files.select(*passthrough_cols, split_lines(text_without_bom).alias("lines"))
    )
    block_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(_MAX_LINES_PER_BLOCK)
    )
    blocks = F.posexplode(
        F.transform(
            block_starts, lambda start: F.slice("lines", start, _MAX_LINES_PER_BLOCK)
        )
    )
    return file_lines.select(
        "*", F.get("lines", 0).alias("header"), blocks.alias("block_number", "block")
    ).drop("lines")


def repartition_blocks(
    blocks: DataFrame, files: DataFrame, file_key_cols: Sequence[str]
) -> DataFrame:
    """Repartition the text blocks of `files` across all cores if most cores would otherwise be idle.

    Each file is read by a single task. This limits parallelism when a table of files has fewer input splits than
    cores, or when file sizes are heavily skewed. `file_key_cols` identifies a block's source file and
    `block_number` its position in that file. `block_number` is dropped from the result.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if "size" in files.columns:
        needs_repartition = files.agg(
            F.max("size") * num_cores > 2 * F.sum("size")
        ).first()[0]
    else:
        needs_repartition = (
            folders.estimate_scan_bytes(files) < _SPLIT_BYTES * num_cores / 2
        )
    # Round-robin `repartition` would first sort each task's blocks, holding entire decompressed files in memory.
    return (
        blocks.repartition(num_cores, *file_key_cols, "block_number")
        if needs_repartition
        else blocks
    ).drop("block_number")
