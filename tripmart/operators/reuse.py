"""Optimizer barrier to prevent Catalyst from duplicating expensive computations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_optimizer_barrier(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the same rows, blocking filter pushdown and column pruning on `columns` (all by default).

    Catalyst inlines a column's expression into every filter on it. It also prunes each branch that reads an
    aggregate separately, which prevents exchange reuse and makes each branch rescan the source. Neither
    optimization crosses a generator, so the columns are passed through an identity generator. Unlike caching,
    this stays lazy and leaves nothing to unpersist. Filters on other columns are still pushed down to the scan.
    """
    barrier_cols = list(columns or df.columns)
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in barrier_cols]
    return df.selectExpr(
        *passthrough_cols,
        f"inline(array(struct({', '.join(f'`{name}`' for name in barrier_cols)})))",
    )
