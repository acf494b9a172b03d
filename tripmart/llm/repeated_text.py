"""Deduplicate text across the corpus by hashing lines and paragraphs.

Text units are normalised, hashed and grouped by digest across the corpus, and only the first occurrence of each
is kept. Line matching catches boilerplate. A passage pasted into the middle of a line shares no line with its
source, so texts are also split into paragraphs with content-defined boundaries (see `text_units`). Individual
windows are compared only when distinct paragraphs share an anchor, which happens at the edges of a copied
passage. This removes passages with word-level precision at a cost of about one digest per twenty words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.llm.arrays import Words, offsets, text_slices
from tripmart.llm.frames import (
    Steps,
    join_on_key,
    document_key,
    store,
    unique_column_name,
    utf8_bytes,
)
from tripmart.llm.text_units import (
    TextUnitSplitter,
    TextUnits,
    remove_word_ranges,
    merge_ranges,
)

_UNIT_COLUMNS = "is_line boolean, start int, end int, anchor bigint, digest bigint"
_DEDUP_KEY = ["digest", "anchor", "is_line"]
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_kept_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "n_passage_words": pa.int64(),
    }
)


def remove_repeated_text(
    docs: DataFrame,
    *,
    line_words: int = 5,
    passage_words: int = 50,
    rank_by: Sequence[str | Column] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus or earlier in the same document.

    Lines must have at least `line_words` words, since shorter ones match by chance. A passage is any span of at
    least `passage_words` words, regardless of start position or line breaks. Documents are sorted ascending by
    `rank_by`, then by id, with null ids last. A text consisting of one repeated phrase keeps a single copy.

    All rows are returned with the text replaced and these columns added: `removed_spans` (`start` and `end` as
    0-based code point offsets into the original text), `n_kept_words`, `n_removed_words` and `n_passage_words`
    (the number of removed words that were in passages). Null text stays null. Rows with the same rank, id and
    text are treated as one document and get the same result.
    """
    if line_words < 1 or passage_words < 2:
        raise ValueError("a line needs at least one word and a passage two")
    doc_key = F.struct(*rank_by, document_key(id_column, text_column))
    texts = docs.select(doc_key.alias("key"), utf8_bytes(text_column).alias("text"))
    with Steps(docs.sparkSession, "units") as workspace:
        units = workspace.save(
            _extract_lines_and_paragraphs(texts, line_words, passage_words)
        )
        first_occurrences = workspace.save(_first_occurrences(units))
        duplicate_units = workspace.save(
            _duplicate_occurrences(units, first_occurrences.where("is_repeated"))
        )
        windows = workspace.save(
            _extract_windows(
                texts.join(
                    _overlapping_paragraphs(first_occurrences, workspace), "key"
                ),
                passage_words,
            )
        )
        duplicate_windows = _duplicate_occurrences(
            windows, workspace.save(_first_occurrences(windows).where("is_repeated"))
        )

        temp_column = unique_column_name("repeats", docs)
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "end", "is_line"))
        ).alias(temp_column)
        duplicate_spans = store(
            duplicate_units.union(duplicate_windows).groupBy("key").agg(sorted_spans),
            "repeats",
        )

    deduplicated = join_on_key(docs, doc_key, duplicate_spans).withColumn(
        temp_column, _remove_spans(utf8_bytes(text_column), F.col(temp_column))
    )
    result_columns = {
        field.name: F.col(temp_column)[field.name] for field in _REMOVAL_RESULT_TYPE
    }
    cleaned_text = F.when(F.isnotnull(text_column), result_columns.pop("text"))
    return deduplicated.withColumns({text_column: cleaned_text, **result_columns}).drop(
        temp_column
    )


def _first_occurrences(units: DataFrame) -> DataFrame:
    """Find the `first` occurrence of each distinct unit. Map-side aggregation avoids skew on frequent digests."""
    first = F.min(F.struct("key", "start", "end")).alias("first")
    return units.groupBy(*_DEDUP_KEY).agg(
        first, (F.count("*") > 1).alias("is_repeated")
    )


def _duplicate_occurrences(units: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    duplicates = units.join(first_occurrences, _DEDUP_KEY).where(
        F.struct("key", "start", "end") != F.col("first")
    )
    return duplicates.select("key", "start", "end", "is_line")


def _overlapping_paragraphs(
    first_occurrences: DataFrame, workspace: Steps
) -> DataFrame:
    """Collect each document's `paragraphs` that are not full duplicates but may share windows with another."""
    paragraphs = first_occurrences.where(~F.col("is_line"))
    shared_anchors = workspace.save(
        paragraphs.groupBy("anchor").count().where(F.col("count") > 1)
    )
    candidates = paragraphs.join(shared_anchors, "anchor", "left_semi").select(
        "first.*"
    )
    return workspace.save(
        candidates.groupBy("key").agg(
            F.collect_list(F.struct("start", "end")).alias("paragraphs")
        )
    )


def _extract_lines_and_paragraphs(
    texts: DataFrame, line_words: int, passage_words: int
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in text_slices(batch["text"]):
                splitter = TextUnitSplitter(chunk)
                yield _units_to_record_batch(
                    batch["key"][row_slice], splitter.lines(line_words), is_line=True
                )
                yield _units_to_record_batch(
                    batch["key"][row_slice],
                    splitter.paragraphs(passage_words),
                    is_line=False,
                )

    return texts.mapInArrow(split_batches, _unit_schema(texts))


def _extract_windows(texts: DataFrame, passage_words: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in text_slices(batch["text"]):
                paragraphs = batch["paragraphs"][row_slice]
                text_indices = np.repeat(
                    np.arange(len(chunk)), paragraphs.value_lengths().to_numpy()
                )
                start, end = (
                    column.to_numpy() for column in paragraphs.flatten().flatten()
                )
                windows = TextUnitSplitter(chunk).windows(
                    text_indices, start, end, passage_words
                )
                yield _units_to_record_batch(
                    batch["key"][row_slice], windows, is_line=False
                )

    return texts.mapInArrow(split_batches, _unit_schema(texts))


def _unit_schema(texts: DataFrame) -> StructType:
    return StructType([texts.schema["key"], *StructType.fromDDL(_UNIT_COLUMNS)])


def _units_to_record_batch(
    keys: pa.Array, units: TextUnits, *, is_line: bool
) -> pa.RecordBatch:
    columns = units._asdict()
    text_indices = columns.pop("text")
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "is_line": np.full(len(text_indices), is_line),
            **columns,
        }
    )


def _remove_spans(text: Column, duplicate_spans: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    _remove_spans_batch(chunk, spans[row_slice]), _REMOVAL_RESULT_TYPE
                )
                for row_slice, chunk in text_slices(texts)
            ]
        )

    # The UDF is deterministic. The flag only stops Catalyst from re-evaluating it for a filter on its fields.
    return remove_spans_udf.asNondeterministic()(text, duplicate_spans)


def _remove_spans_batch(
    texts: list[bytes], duplicate_spans: pa.ListArray
) -> list[tuple]:
    words = Words(texts)
    bounds = offsets(duplicate_spans.value_lengths().fill_null(0).to_numpy())
    columns = [
        column.to_numpy(zero_copy_only=False)
        for column in duplicate_spans.flatten().flatten()
    ]
    results = []
    for text_index, text in enumerate(texts):
        start, end, is_line = (
            column[bounds[text_index] : bounds[text_index + 1]] for column in columns
        )
        removed_ranges, passage_ranges = merge_ranges(start, end), merge_ranges(
            start[~is_line], end[~is_line]
        )
        n_removed, n_in_passages = (
            sum(end_word - start_word for start_word, end_word in ranges)
            for ranges in (removed_ranges, passage_ranges)
        )
        cleaned_text, removed_spans = remove_word_ranges(
            text, *words.byte_spans(text_index), removed_ranges
        )
        results.append(
            (
                cleaned_text,
                removed_spans,
                words.counts[text_index] - n_removed,
                n_removed,
                n_in_passages,
            )
        )
    return results
