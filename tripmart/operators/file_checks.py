"""Pre-load checks on the landing folder: missing months, duplicate files and header drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import from_month_index, to_month_index
from tripmart.functions.csv_text import split_fields
from tripmart.operators.ordering import fill_gaps
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.schemas import TRIP_FIELDS
from tripmart.sources.trip_files import file_report, read_lines
from tripmart.workspace import Workspace

# Text to ignore when matching a header name to a field name, as in `Start Station Latitude`.
_HEADER_NOISE_PATTERN = "[^a-z]|station|g?itude"


def inspect_files(
    files: DataFrame, workspace: Workspace | None = None, *, with_digest: bool = False
) -> DataFrame:
    """Build the `file_report` for the given trip files, with `header` and `digest`, in one scan for all checks."""
    lines = read_lines(files, workspace, check_first=False, with_digest=with_digest)
    return file_report(lines, by=("header", "digest"))


def month_coverage(files: DataFrame, inspected: DataFrame) -> DataFrame:
    """Count files, unreadable files and rows for every month from the first to the last, and flag gaps.

    The month comes from the file name; files without one are ignored.
    """
    files = files.withColumn("month", to_month_index(F.col("year_month"))).filter(
        F.col("month").isNotNull()
    )
    monthly_stats = (
        inspected.join(files.select("path", "month", "modified_at"), "path")
        .groupBy("month")
        .agg(
            F.count("*").alias("file_count"),
            F.count("error").alias("unreadable_count"),
            F.sum("row_count").alias("row_count"),
            F.max("modified_at").alias("last_landed"),
        )
    )
    count_columns = ["file_count", "unreadable_count", "row_count"]
    return fill_gaps(monthly_stats, "month", count_columns).select(
        from_month_index(F.col("month")).alias("year_month"),
        *count_columns,
        "last_landed",
        (F.col("row_count") == 0).alias("is_gap"),
    )


def duplicate_files(inspected: DataFrame) -> DataFrame:
    """Find non-empty files with identical decompressed data, along with each duplicate group's first path and size.

    `inspected` must include digests. Comparing them avoids shuffling file contents or pairs of files.
    """
    non_empty = with_optimizer_barrier(
        inspected.select("path", "digest", "row_count")
    ).filter(F.col("row_count") > 0)
    duplicate_groups = (
        non_empty.groupBy("digest")
        .agg(F.min("path").alias("first_path"), F.count("*").alias("copy_count"))
        .filter(F.col("copy_count") > 1)
    )
    return non_empty.join(duplicate_groups, "digest").select(
        "path", "first_path", "copy_count", "row_count"
    )


def header_variants(inspected: DataFrame) -> DataFrame:
    """Count files, rows and unexpected fields for each distinct header among the readable files.

    Fields are mapped by position, so reordered columns or a missing header line raise no error.
    This check detects such schema drift before incorrect values reach a mart.
    """

    def normalize_names(names: Column) -> Column:
        return F.transform(
            names,
            lambda name: F.regexp_replace(F.lower(name), _HEADER_NOISE_PATTERN, ""),
        )

    matches = F.zip_with(
        normalize_names(F.col("names")),
        normalize_names(F.lit(list(TRIP_FIELDS))),
        F.equal_null,
    )
    return (
        inspected.filter(F.col("error").isNull())
        .groupBy(split_fields(F.col("header")).alias("names"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.min("path").alias("first_path"),
        )
        .select(
            F.array_join("names", ",").alias("header"),
            "file_count",
            "row_count",
            "first_path",
            F.array_size(F.array_remove(matches, True)).alias("unexpected_fields"),
        )
    )
