"""Exact quantiles of integer columns, without loading an entire group into one task."""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.reuse import with_optimizer_barrier

MEDIAN = Fraction(1, 2)

# Each bucket (`_band`) spans 2**16 consecutive values, which bounds the number of rows one task has to sort.
_BAND_BITS = 16


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute the `size`, `mean` and requested quantiles of the integer `column` for each group.

    Quantile q is the value at rank ceil(q * size) in ascending order, so q = 1 is the maximum. Null keys
    form their own group. A histogram of the values is rolled up into buckets to locate each target rank,
    and only buckets containing one are sorted. `weight` names an optional column of frequency weights.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    histogram = with_optimizer_barrier(
        df.groupBy(*keys, column).agg(frequency.alias("_rows"))
    ).select(
        F.struct(*keys).alias("_group"),
        F.shiftright(column, _BAND_BITS).alias("_band"),
        column,
        "_rows",
    )
    group_window = Window.partitionBy("_group")
    buckets = (
        histogram.groupBy("_group", "_band")
        .agg(
            F.sum("_rows").alias("_inside"),
            F.sum(F.col(column) * F.col("_rows").cast("double")).alias("_sum"),
        )
        .withColumns(
            {
                "_below": F.sum("_inside").over(group_window.orderBy("_band"))
                - F.col("_inside"),
                "size": F.sum("_inside").over(group_window),
                "mean": F.sum("_sum").over(group_window)
                / F.sum("_inside").over(group_window),
            }
        )
    )
    ranks = {name: _quantile_rank(quantile) for name, quantile in quantiles.items()}
    contains_target_rank = reduce(
        operator.or_,
        (
            (rank - F.col("_below")).between(1, F.col("_inside"))
            for rank in ranks.values()
        ),
    )
    cumulative_count = F.col("_below") + F.sum("_rows").over(
        Window.partitionBy("_group", "_band").orderBy(column)
    )
    return (
        histogram.join(buckets.filter(contains_target_rank), ["_group", "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy("_group")
        .agg(
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(column))).alias(name)
                for name, rank in ranks.items()
            ),
        )
        .select("_group.*", "size", "mean", *quantiles)
    )


def _quantile_rank(quantile: Fraction) -> Column:
    """Compute ceil(quantile * size) with integer arithmetic to avoid floating-point error."""
    return F.expr(
        f"(size * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
    )
