"""CSV exports globally sorted by key, for consumers that merge or paginate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ordering import with_preceding_aggregates
from tripmart.sinks.table import Table


def export_sorted(
    df: DataFrame, folder: str, name: str, sort_keys: Sequence[str]
) -> Table:
    """Write `df` to `<folder>/<name>` with `sort_keys` as the leading columns, sorted ascending with nulls first.

    Each task writes one key range, so reading the files in name order yields the rows in key order.
    Any existing export with the same name is overwritten.
    """
    df = df.select(
        *sort_keys, *(column for column in df.columns if column not in sort_keys)
    )
    export_table = Table(
        df.sparkSession, f"{folder}/{name}", df.schema, "csv", sort_by=sort_keys
    )
    export_table.replace(df)
    return export_table


def read_with_position(export_table: Table) -> DataFrame:
    """Read a sorted export and add a 1-based row number as `position`."""
    df = export_table.read()
    part_number = F.split_part(F.col("_metadata.file_name"), F.lit("-"), F.lit(2)).cast(
        "int"
    )
    numbered_df = with_preceding_aggregates(
        df, [], export_table.sort_by, part_number, sums={"position": F.lit(1)}
    )
    return numbered_df.withColumn("position", F.col("position") + 1)
