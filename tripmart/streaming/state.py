"""Storage for unbounded state, laid out so that per-batch cost scales with batch size rather than state size."""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import folders
from tripmart.sinks.table import Table
from tripmart.sinks.updates import recover_interrupted_update, update

_NUM_BUCKETS = 16
_DAYS_PER_PARTITION = 32
# Spark gives all files of one write the same UUID.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def compute_cell_id(epoch_day: Column, key_col: str) -> Column:
    """Combine an epoch day and the hash bucket of `key_col` into a cell ID."""
    return (
        (epoch_day * _NUM_BUCKETS + F.pmod(F.hash(key_col), F.lit(_NUM_BUCKETS)))
        .cast("int")
        .alias("cell")
    )


class BucketedStateLog:
    """An append-only table in which each row is tagged with its `cell` (day and hash bucket) and `batch_id`.

    Each partition covers about a month, and its files are sorted by cell. Cell lookups therefore benefit from
    partition pruning and data skipping via Parquet statistics, without the overhead of one partition per cell.
    """

    def __init__(self, spark: SparkSession, path: str, data_schema: str) -> None:
        schema = f"{data_schema}, cell int, batch_id bigint, period int"
        self._table = Table(spark, path, schema, partition_by="period", presorted=True)
        self._sorted_table = replace(self._table, sort_by=("cell",))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, which must have a `cell` column."""
        df = self._table.conform(
            df.withColumns(
                {"batch_id": F.lit(batch_id), "period": _compute_partition_period()}
            )
        )
        self._table.append(
            df.hint("rebalance", "period").sortWithinPartitions("period", "cell")
        )

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self._table.read()

    def read_cells(self, requested_cells: DataFrame) -> DataFrame:
        """Read the rows for each `cell` in `requested_cells`.

        The number of cells is bounded by the date range, so they are collected and pushed down as a scan filter.
        """
        existing_partitions = self._table.partitions()
        if not existing_partitions:
            return self.read()
        cells = (
            requested_cells.filter(
                _compute_partition_period().isin(existing_partitions)
            )
            .select("cell", _compute_partition_period().alias("period"))
            .distinct()
            .collect()
        )
        cell_filter = F.expr(
            f"cell IN ({', '.join(str(row.cell) for row in cells) or 'NULL'})"
        )
        return self._table.read({row.period for row in cells}).filter(cell_filter)

    def compact(self) -> None:
        """Compact partitions that contain files from multiple writes. Rows are unchanged, including `batch_id`."""
        self.finish_compaction()
        if fragmented_partitions := [
            period
            for period in self._table.partitions()
            if self._write_count(period) > 1
        ]:
            update(self._sorted_table, lambda df: df, partitions=fragmented_partitions)

    def finish_compaction(self) -> None:
        """Complete an interrupted `compact`. Call this before appending, or recovery would overwrite the new rows."""
        recover_interrupted_update(self._sorted_table)

    def _write_count(self, period: int) -> int:
        file_names = folders.list_names(
            self._table.spark, f"{self._table.path}/period={period}"
        )
        return len(
            {match[1] for match in map(_WRITE_ID_PATTERN.match, file_names) if match}
        )


def _compute_partition_period() -> Column:
    return F.floor(F.col("cell") / (_NUM_BUCKETS * _DAYS_PER_PARTITION))
