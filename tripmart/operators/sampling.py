"""Reproducible random sampling with exact sample sizes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ordering import with_preceding_aggregates
from tripmart.workspace import Workspace

# Duplicates of a row are assigned random keys in batches of at most this size, distributed across all tasks.
_RUN_LENGTH = 1 << 16

# Rows with at most this many copies are filtered map-side by checking this many random keys.
_FEW_COPIES = 4

# Number of key ranges per stratum; the candidates in each range are sorted separately.
_RANGES = 4096


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int,
    *,
    margin: float = 8.0,
) -> DataFrame:
    """Sample exactly ceil(fraction * n) rows from each stratum of n rows, uniformly and without replacement.

    Each row gets a random key (`_ticket`) hashed from the seed and its content. The lowest keys are selected, so
    the sample is independent of input order and partitioning. Only candidates with a key below a threshold are
    sorted; the threshold lies `margin` standard deviations above the target size (Meng, 2013). If a stratum has
    too few candidates, the threshold is raised, which does not affect the result. The `strata` columns must not
    be null.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {fraction}")
    workspace = Workspace(df.sparkSession, "sample")
    sample_size = F.col("_quota")
    random_key = F.col("_ticket")
    threshold = F.col("_limit")
    stratum_sizes = workspace.save(
        df.groupBy(*strata).agg(F.count("*").alias("_size"), _quota(fraction))
    )
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    hashed = df.withColumn(
        "_content", F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    )
    frequent_hashes = hashed.groupBy("_content").agg(
        (F.count("*") > _FEW_COPIES).alias("_is_crowd")
    )
    frequent_hashes = workspace.save(frequent_hashes.filter("_is_crowd"))
    while True:
        thresholds = stratum_sizes.withColumn(
            "_limit",
            (sample_size + margin * (F.sqrt(sample_size) + margin)) / F.col("_size"),
        )
        candidates = workspace.save(
            _shortlist(
                _filter_sample_candidates(
                    hashed.join(thresholds, list(strata)), frequent_hashes
                )
            )
        )
        if (
            candidates.groupBy(*strata, sample_size)
            .count()
            .filter(F.col("count") >= sample_size)
            .count()
            == stratum_sizes.count()
        ):
            break
        margin = 2 * margin + 1
    ranked = with_preceding_aggregates(
        candidates,
        strata,
        ["_ticket", *df.columns],
        F.floor(random_key / threshold * _RANGES),
        sums={"_ahead": F.lit(1)},
    )
    return ranked.filter(F.col("_ahead") < sample_size).select(*df.columns)


def _quota(fraction: float) -> Column:
    """Compute the sample size, ceil(fraction * row count), using decimal arithmetic.

    The denominator is capped to fit the decimal range. Beyond that range, the result is 1 with or without the cap.
    """
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    rows = "CAST(count(*) AS decimal(19))"
    return F.expr(
        f"({rows} * {numerator}BD - 1) div {min(denominator, 10**37)}BD + 1 AS _quota"
    )


def _ticket(copy: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("_content", copy.cast("bigint")), 11) / 2**53


def _filter_sample_candidates(rows: DataFrame, frequent_hashes: DataFrame) -> DataFrame:
    """Keep rows where any copy may have a key below the threshold, so only these are grouped by all columns."""
    min_key = F.least(*(_ticket(F.lit(copy)) for copy in range(1, _FEW_COPIES + 1)))
    return rows.join(frequent_hashes, "_content", "left").filter(
        F.col("_is_crowd") | (min_key < F.col("_limit"))
    )


def _shortlist(contenders: DataFrame) -> DataFrame:
    """Assign each copy of a row its own random key (`_ticket`) and keep those below the stratum's threshold."""
    copy_count = F.col("_copies")
    batch_start = F.col("_first")
    return (
        contenders.groupBy(*contenders.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), copy_count, F.lit(_RUN_LENGTH)))
        )
        .repartition(
            contenders.sparkSession.sparkContext.defaultParallelism,
            "_content",
            batch_start,
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + _RUN_LENGTH - 1, copy_count)
                )
            ),
        )
        .withColumn("_ticket", _ticket(F.col("_copy")))
        .filter(F.col("_ticket") < F.col("_limit"))
    )
