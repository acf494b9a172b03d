"""Readers for CSV marts with one set of files per run, such as the output of legacy loaders.

Headers vary between runs, so columns are resolved by name for each file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.csv_text import split_fields
from tripmart.sources.listing import list_files, read_text_files, relative_path
from tripmart.sources.whole_files import split_into_blocks, repartition_blocks
from tripmart.workspace import Workspace

# Regex that matches mart file names but not master data file names.
MART_PATTERN = "^mart_"
MART_FILE_KEY = ("run_id", "file_name")

_MART_PATH_PATTERN = r"\A(?:(\d{1,18})/)?([^/]+\.csv)(/[^/]+\.csv)?\z"


def read_mart_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = MART_PATTERN,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Read the lines of the marts in `folder` whose names match `pattern`, as input for `read_mart_lines`.

    Mart paths are `<name>.csv` (`run_id` 0) or `<run id>/<name>.csv`. Each is either a single file of any size
    or a folder of part files that each have a header. The lines are materialized in `workspace`.
    """
    run_id, file_name, part_file = (
        F.regexp_extract(relative_path(spark, folder), _MART_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    files_df = list_files(spark, [folder]).filter(
        (file_name != "")
        & file_name.rlike(pattern)
        & ((part_file == "") | (F.col("size") > 0))
    )
    files_df = files_df.withColumns(
        {"run_id": F.concat(F.lit("0"), run_id).cast("bigint"), "file_name": file_name}
    )
    lines_df = read_text_files(
        files_df.withColumn("root", F.lit(folder)),
        workspace or Workspace(spark, "lines"),
    )
    return lines_df.select(*MART_FILE_KEY, "header", "line")


def read_mart_lines(files_df: DataFrame, *file_names: str) -> DataFrame:
    """Parse the marts in `file_names` (all marts by default), returning one row per data line.

    `files_df` either has each file's `content` or comes from `read_mart_folder`. Each row has its file's `header`
    and its own `fields`. `is_row` is false for a line with the wrong field count and null for a file metadata
    row. A file without data lines always has a metadata row. `header` is null for an empty file.
    """
    file_name = F.col("file_name")
    files_df = files_df.filter(file_name.isin(*file_names)) if file_names else files_df
    if "content" in files_df.columns:
        files_df = files_df.filter(file_name.rlike(MART_PATTERN))
        blocks_df = repartition_blocks(
            split_into_blocks(files_df, F.col("content"), MART_FILE_KEY),
            files_df,
            MART_FILE_KEY,
        )
        lines_df = blocks_df.withColumn(
            "header", split_fields(F.col("header"))
        ).withColumn("line", F.explode_outer("block"))
    else:
        lines_df = files_df.withColumn("header", split_fields(F.col("header")))
    fields = F.explode(F.array(split_fields(F.col("line")))).alias("fields")
    is_well_formed = F.array_size("fields") == F.array_size("header")
    return lines_df.select(*MART_FILE_KEY, "header", fields).withColumn(
        "is_row", is_well_formed
    )


def has_column(name: str | Column) -> Column:
    """Return whether the header of a `read_mart_lines` row contains exactly this column name."""
    return F.coalesce(F.array_contains("header", name), F.lit(False))


def get_field_by_name(name: str) -> Column:
    """Return a row's string value for the named column, or null if its file has no such column."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))
