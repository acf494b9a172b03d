"""Watching a write from inside its task."""

from pathlib import Path

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

_BATCHES, _COPIES_PER_BATCH = 50, 1000
COPIES = _BATCHES * _COPIES_PER_BATCH


def with_output_file_counter(
    rows: DataFrame, folder: Path
) -> tuple[DataFrame, Accumulator]:
    """`COPIES` of each row in one task, and the count of files under `folder` when that task's input ends.

    The copies far exceed the buffers between Python and the writer, so no file means that the task holds them all.
    """
    begun = rows.sparkSession.sparkContext.accumulator(0)

    def repeat(batches):
        copies = pa.concat_tables(
            [pa.Table.from_batches(batches)] * _COPIES_PER_BATCH
        ).combine_chunks()
        for _ in range(_BATCHES):
            yield from copies.to_batches()
        begun.add(len(list(folder.rglob("part-*"))))

    return rows.coalesce(1).mapInArrow(repeat, rows.schema), begun
