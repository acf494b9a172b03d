"""Tables with an explicit schema, stored as plain Parquet or CSV files that any tool can read."""

import secrets
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart import folders
from tripmart.functions.csv_text import CSV_DIALECT
from tripmart.sinks.partitioned import without_partition_sort
from tripmart.sources.literal import create_literal_df

FileFormat = Literal["parquet", "csv"]

_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "header": "true", "multiLine": "true", "lineSep": "\n"},
}
_SMALL_PARTITION_WRITE_TASKS = 8


@dataclass(frozen=True)
class Table:
    """A file-based table. Reads return an empty DataFrame until the first write creates it.

    Attributes:
        schema: The ordered columns, as a DDL string or a `StructType`.
        partition_by: An integer partition column, such as a year. Each value gets its own subfolder.
        sort_by: Columns that define the row order when a partition's files are read in name order.
        small_partitions: Write each partition as one sorted file, avoiding the sampling needed for range partitioning.
            Set only if partition size is bounded regardless of trip volume, for example by the calendar.
        presorted: Set if each task's rows are already sorted by `partition_by`, so one open writer is enough.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    file_format: FileFormat = "parquet"
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    small_partitions: bool = False
    presorted: bool = False

    @cached_property
    def struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A CSV header that does not match the schema is an error."""
        if not folders.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], self.struct)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.struct)
            .options(**_OPTIONS[self.file_format])
        )
        df = reader.load(self.path, enforceSchema=False, mode="FAILFAST").selectExpr(
            *self._quoted_names
        )
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by).isin(list(partitions)))
        )

    def partitions(self) -> list[int]:
        """Return the sorted `partition_by` values that have a partition folder."""
        prefix = f"{self.partition_by}="
        names = folders.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        # With Hadoop's default attempt ID, orphaned files from a killed append would be committed too.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._write(rows, "append", **attempt_options)

    def replace(self, rows: DataFrame, partitions: Iterable[int] | None = None) -> None:
        """Overwrite the whole table, or only `partitions`, with `rows`, which must not be read from this table.

        Any listed partition that receives no rows is cleared.
        """
        if partitions is None:
            self._write(rows, "overwrite", partitionOverwriteMode="static")
            return
        partition_paths = [
            f"{self.path}/{self.partition_by}={value}" for value in partitions
        ]
        previous_files = {
            partition_path: folders.list_names(self.spark, partition_path)
            for partition_path in partition_paths
        }
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions that receive no rows. Detect them by their unchanged file names.
        for partition_path, file_names in previous_files.items():
            if file_names and file_names == folders.list_names(
                self.spark, partition_path
            ):
                empty_df = create_literal_df(self.spark, [], self.struct).drop(
                    self.partition_by
                )
                empty_df.write.save(
                    partition_path,
                    self.file_format,
                    "overwrite",
                    **_OPTIONS[self.file_format],
                )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `rows` to match the table schema."""
        dtypes = (field.dataType.simpleString() for field in self.struct)
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in zip(self._quoted_names, dtypes)
            )
        )

    @property
    def _quoted_names(self) -> list[str]:
        return [f"`{name}`" for name in self.struct.names]

    def _write(self, rows: DataFrame, mode: str, **options) -> None:
        is_ordered = (
            not self.partition_by
            or self.sort_by
            or self.small_partitions
            or self.presorted
        )
        with nullcontext() if is_ordered else without_partition_sort(rows.sparkSession):
            self._writer(rows).mode(mode).save(self.path, **options)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_cols = [self.partition_by] if self.partition_by else []
        rows = self.conform(rows)
        if self.small_partitions:
            rows = rows.repartition(
                _SMALL_PARTITION_WRITE_TASKS, *partition_cols
            ).sortWithinPartitions(*partition_cols, *self.sort_by)
        elif self.sort_by:
            rows = rows.orderBy(*partition_cols, *self.sort_by)
        writer = rows.write.format(self.file_format).options(
            **_OPTIONS[self.file_format]
        )
        return writer.partitionBy(*partition_cols) if partition_cols else writer
