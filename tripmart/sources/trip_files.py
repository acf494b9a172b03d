"""Readers that parse zipped or plain CSV trip files into string fields.

Fields are mapped by position because header names vary by year. An unreadable file is skipped entirely and
reported. A line with the wrong field count is flagged as malformed (ragged) without affecting other lines.

Input files have either a `content` column (from a table) or a `location` column (from a folder). All lines go
through the same parser, so results do not depend on a file's source or size.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.functions.csv_text import CSV_DIALECT, count_fields, split_lines
from tripmart.functions.values import present
from tripmart.schemas import TRIP_FIELDS
from tripmart.sources.landing import lineage_columns
from tripmart.sources.listing import read_text_files
from tripmart.sources.unpack import (
    BLOCK_SCHEMA,
    NO_HEADER,
    NOT_UTF8,
    digest_files,
    unpack_archives,
)
from tripmart.sources.whole_files import split_into_blocks, repartition_blocks
from tripmart.workspace import Workspace

_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*TRIP_FIELDS, "ragged_line"))
_LINE_OPTIONS = {**CSV_DIALECT, "columnNameOfCorruptRecord": "ragged_line"}
_FILE_METADATA_COLUMNS = ("path", "error", "digest", "header")

# Spark's CSV parser fails the whole job on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20_480


def read_lines(
    files_df: DataFrame,
    workspace: Workspace | None = None,
    *,
    check_first: bool = True,
    with_digest: bool = False,
) -> DataFrame:
    """Parse the files in `files_df`, returning one row per line after each header.

    `is_row` is true for a line with 15 fields and false for a malformed one. Each row has its file's `path`,
    `source_file`, `batch_year` and `header`. File metadata rows, where `is_row` is null, ensure that every file
    is represented. One of them holds the file's `error` or, if requested, the `digest` of its uncompressed data.

    An archive's checksum is only verified at the end, so its lines are buffered until then, or decompressed again
    if too large. Callers that count or materialize the lines can avoid this with `check_first=False`, then discard
    lines from failed archives with `file_report` or `exclude_failed_files`. Lines of plain files read from a
    folder are materialized in `workspace`.
    """
    is_archive = F.col("path").endswith(".zip")
    plain_lines_df = _extract_plain_lines(
        files_df.where(~is_archive), workspace, with_digest
    )
    return _parse_lines(
        plain_lines_df.unionByName(
            _extract_zipped_lines(files_df.where(is_archive), check_first, with_digest)
        )
    )


def read_plain_lines(files_df: DataFrame) -> DataFrame:
    """Parse only the uncompressed files, as in `read_lines`. No Python worker is needed."""
    return _parse_lines(
        _extract_plain_lines(
            files_df.where(~F.col("path").endswith(".zip")), None, with_digest=False
        )
    )


def read_zipped_lines(files_df: DataFrame) -> DataFrame:
    """Parse only the ZIP archives, as in `read_lines`."""
    return _parse_lines(
        _extract_zipped_lines(
            files_df.where(F.col("path").endswith(".zip")),
            check_first=True,
            with_digest=False,
        )
    )


def _extract_plain_lines(
    files_df: DataFrame, workspace: Workspace | None, with_digest: bool
) -> DataFrame:
    error = F.when(~F.col("is_utf8"), NOT_UTF8).when(F.isnull("header"), NO_HEADER)
    null_digest = F.lit(None).cast("string")
    if "content" in files_df.columns:
        text = F.col("content").cast("string")
        digest = F.sha2("content", 256) if with_digest else null_digest
        blocks_df = split_into_blocks(
            files_df,
            text,
            ["path", digest.alias("digest"), F.is_valid_utf8(text).alias("is_utf8")],
        )
        blocks_df = repartition_blocks(blocks_df, files_df, ["path"]).withColumn(
            "error", error
        )
        return blocks_df.select(
            *_FILE_METADATA_COLUMNS,
            F.explode_outer(F.when(F.col("is_utf8"), F.col("block"))).alias("line"),
        )

    lines_df = read_text_files(
        files_df, workspace or Workspace(files_df.sparkSession, "lines")
    )
    lines_df = lines_df.withColumns({"error": error, "digest": null_digest}).where(
        F.col("is_utf8") | F.isnull("line")
    )
    if with_digest:
        digests_df = files_df.select("path", "location").mapInArrow(
            digest_files, from_arrow_schema(BLOCK_SCHEMA)
        )
        lines_df = lines_df.unionByName(digests_df, allowMissingColumns=True)
    return lines_df.select(*_FILE_METADATA_COLUMNS, "line")


def _extract_zipped_lines(
    files_df: DataFrame, check_first: bool, with_digest: bool
) -> DataFrame:
    sources_df = files_df.select(
        "path", "content" if "content" in files_df.columns else "location"
    )
    unpack = partial(unpack_archives, check_first=check_first, with_digest=with_digest)
    blocks_df = repartition_blocks(
        sources_df.mapInArrow(unpack, from_arrow_schema(BLOCK_SCHEMA)),
        files_df,
        ["path"],
    )
    return blocks_df.select(
        *_FILE_METADATA_COLUMNS,
        F.explode_outer(split_lines(F.col("block"))).alias("line"),
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    may_exceed_field_limit = (F.octet_length(line) >= _PARSER_FIELD_LIMIT) & (
        count_fields(line) > len(TRIP_FIELDS)
    )
    fields = F.from_csv(
        F.when(may_exceed_field_limit, "ragged").otherwise(line),
        _LINE_SCHEMA,
        _LINE_OPTIONS,
    )
    # Use a generator so each line is parsed once, rather than again for every filter on a parsed field.
    return (
        lines_df.withColumns(lineage_columns())
        .select("*", F.inline(F.array(fields)))
        .withColumn("is_row", F.when(line.isNotNull(), F.col("ragged_line").isNull()))
        .drop("line", "ragged_line")
    )


def exclude_failed_files(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the well-formed rows of the materialized `lines_df`, excluding files that reported an error."""
    has_partial_failure = (F.count("error") > 0) & F.bool_or("is_row")
    failed_files_df = (
        lines_df.groupBy("path")
        .agg(has_partial_failure.alias("failed"))
        .where("failed")
    )
    valid_df = lines_df.where("is_row")
    return (
        valid_df
        if failed_files_df.isEmpty()
        else valid_df.join(workspace.save(failed_files_df), "path", "left_anti")
    )


def to_raw_trips(lines_df: DataFrame) -> DataFrame:
    """Convert well-formed `read_lines` rows to staged trips. Missing values become null; other text is unchanged."""
    return lines_df.where("is_row").select(
        *_nullify_missing_fields(), "source_file", "batch_year"
    )


@cache
def _nullify_missing_fields() -> tuple[Column, ...]:
    return tuple(present(F.col(name)).alias(name) for name in TRIP_FIELDS)


def file_report(
    lines_df: DataFrame, *, by: tuple[str, ...] = (), **count_conditions: Column
) -> DataFrame:
    """Summarize `read_lines` output per file: `status`, well-formed and malformed line counts, and `error`.

    `by` lists extra file-level columns to keep, and `count_conditions` maps extra count columns to their
    predicates. All counts are 0 for an unreadable file.
    """
    count_conditions = {
        "row_count": F.col("is_row"),
        "ragged_count": ~F.col("is_row"),
        **count_conditions,
    }
    is_readable = F.max("error").isNull()
    return (
        lines_df.groupBy("path", "error", *by)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("path")
        .agg(
            F.when(is_readable, "ok").otherwise("unreadable").alias("status"),
            *(F.max(name).alias(name) for name in by),
            *(
                F.when(is_readable, F.sum(name)).otherwise(0).alias(name)
                for name in count_conditions
            ),
            F.max("error").alias("error"),
        )
    )
