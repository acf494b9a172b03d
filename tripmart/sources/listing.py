"""Utilities for listing files as a DataFrame and reading text files of any size line by line."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import folders
from tripmart.workspace import Workspace

# By default, a file stream ignores files more than a week older than the newest one, such as restored files.
MAX_FILE_AGE = "36500d"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List the `location`, `size` and `modified_ms` of all files under `roots`, without opening them.

    The scan skips zero-byte files, so these come from its input file list and have a null `modified_ms`.
    """
    scan_df = (
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(_escape_globs(roots), recursiveFileLookup=True)
    )
    locations_df = folders.input_files_df(scan_df).select(_uri_to_path(F.col("uri")))
    empty_files_df = locations_df.join(
        select_file_metadata(scan_df), "location", "left_anti"
    ).withColumn("size", F.lit(0))
    return select_file_metadata(scan_df).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def select_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Select the `list_files` columns from a `binaryFile` scan."""
    modified_ms = F.unix_millis("modificationTime").alias("modified_ms")
    return scan_df.select(
        F.col("path").alias("location"), F.col("length").alias("size"), modified_ms
    )


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return a listed file's path relative to `folder`."""
    return F.substr("location", F.lit(len(folders.qualify_path(spark, folder)) + 2))


def read_text_files(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Read the CSV files in `files_df`, returning one row per non-empty `line` after each file's `header`.

    Each file also gets one row with a null `line`; its `header` is null if the file has no lines. `is_utf8` is
    a file-level flag. `files_df` must have a `root` column with the folder each file was listed under.

    Spark splits files across tasks, so lines are materialized with their positions to identify the header.
    """
    roots, min_modified_ms, max_modified_ms = files_df.agg(
        F.collect_set("root"), F.min("modified_ms"), F.max("modified_ms")
    ).first()
    reader = files_df.sparkSession.read.options(
        lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    # File metadata filters are applied during listing, so an incremental batch does not read older files.
    in_time_range = F.unix_millis("_metadata.file_modification_time").between(
        min_modified_ms, max_modified_ms
    )
    raw_line = F.col("value")
    lines_df = workspace.save(
        reader.text(_escape_globs(roots))
        .filter(in_time_range)
        .select(
            _uri_to_path(F.col("_metadata.file_path")),
            F.struct(
                "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("serial"),
            ).alias("place"),
            F.when(raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1))
            .otherwise(raw_line)
            .alias("line"),
            F.is_valid_utf8(raw_line).alias("is_utf8"),
        )
        .filter((F.col("line") != "") | ~F.col("is_utf8"))
    )
    metadata_df = lines_df.groupBy("location").agg(
        F.min("place").alias("first"),
        F.min_by("line", "place").alias("header"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    metadata_df = workspace.save(
        files_df.join(metadata_df, "location", "left").fillna(True, ["is_utf8"])
    )
    data_lines_df = (
        lines_df.drop("is_utf8")
        .join(metadata_df, "location")
        .filter(F.col("place") > F.col("first"))
        .drop("place")
    )
    return data_lines_df.unionByName(metadata_df, allowMissingColumns=True).drop(
        "first"
    )


def _uri_to_path(uri: Column) -> Column:
    """Decode a file URI to a plain path, preserving plus signs that form decoding would turn into spaces."""
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.replace(decoded_uri, F.lit(":///"), F.lit(":/")).alias("location")


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
