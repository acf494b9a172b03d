"""In-place table updates with exactly-once semantics.

An update reads from its target table, so it cannot overwrite that table directly. The result is first staged
in a journal folder next to the table and then published. If a run is interrupted in between, the next run
finishes publishing before doing anything else. Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tripmart import folders
from tripmart.sinks.table import Table


def update(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    *,
    partitions: Sequence[int] | None = None,
    change_id: str | None = None,
) -> None:
    """Overwrite the table, or only `partitions`, with the result of applying `transform` to the existing rows.

    A non-idempotent update, such as incrementing counts, needs a `change_id`. The update is skipped if that ID
    has already been applied.
    """
    spark = table.spark
    journal_path = _get_journal_path(table)
    recover_interrupted_update(table)
    if change_id is not None and folders.exists(
        spark, f"{journal_path}/applied/{change_id}"
    ):
        return
    staging_folder = folders.ManagedFolder(spark, f"{journal_path}/staged", "change")
    table.conform(transform(table.read(partitions))).write.parquet(
        f"{staging_folder.path}/rows"
    )
    folders.write_text(
        spark, f"{staging_folder.path}/change.json", json.dumps([change_id, partitions])
    )
    folders.write_text(spark, f"{staging_folder.path}/ready")
    _publish(table, staging_folder.path)
    staging_folder.remove()


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert `df` into the table, replacing existing rows that match on `keys`."""
    _rewrite_affected_partitions(
        table,
        df,
        lambda target_df: target_df.join(df, list(keys), "left_anti").unionByName(df),
    )


def merge_aggregates(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    *,
    change_id: str,
) -> None:
    """Merge `df` into the table by grouping on `keys` and applying `agg_exprs`, once per `change_id`."""
    _rewrite_affected_partitions(
        table,
        df,
        lambda target_df: target_df.unionByName(df).groupBy(*keys).agg(*agg_exprs),
        change_id,
    )


def get_affected_partitions(table: Table, df: DataFrame) -> list[int]:
    """Return the distinct partition values in `df`. These are years or months, so they are safe to collect."""
    return sorted(row[0] for row in df.select(table.partition_by).distinct().collect())


def recover_interrupted_update(table: Table) -> None:
    """Publish any fully staged update left by an interrupted run. Until then, partitions may be missing."""
    staging_root = f"{_get_journal_path(table)}/staged"
    for name in folders.list_names(table.spark, staging_root):
        markers = folders.list_names(table.spark, f"{staging_root}/{name}")
        if "ready" in markers and "published" not in markers:
            _publish(table, f"{staging_root}/{name}")


def _rewrite_affected_partitions(
    table: Table,
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    change_id: str | None = None,
) -> None:
    """Rewrite only the partitions present in `df`, rebalancing each into a few evenly sized files."""
    if table.partition_by is None:
        update(table, transform, change_id=change_id)
    else:
        update(
            table,
            lambda target_df: transform(target_df).hint(
                "rebalance", table.partition_by
            ),
            partitions=get_affected_partitions(table, df),
            change_id=change_id,
        )


def _get_journal_path(table: Table) -> str:
    parent, separator, name = table.path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_journal/{name}"


def _publish(table: Table, staging_path: str) -> None:
    spark = table.spark
    change_id, partitions = json.loads(
        folders.read_text(spark, f"{staging_path}/change.json")
    )
    table.replace(
        spark.read.schema(table.struct).parquet(f"{staging_path}/rows"), partitions
    )
    if change_id is not None:
        folders.write_text(spark, f"{_get_journal_path(table)}/applied/{change_id}")
    folders.write_text(spark, f"{staging_path}/published")
