"""Test the corpus pipeline per stage and end to end, using synthetic documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    replace_words,
    edge_case_rows,
    random_text,
    with_internal_columns,
)
from tripmart.llm.frames import Steps
from tripmart.llm.queries import PIECE_MODEL, tokenizer_path
from tripmart.llm.segmentations import decode_pieces
from tripmart.sources.literal import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    original = random_text("original", 300)
    passage = random_text("passage", 60)
    prefix = random_text("before", 70)
    suffix = random_text("after", 70)
    texts = {
        0: "too short",
        1: f"{original} {'#' * 40}",
        2: original,
        3: original,
        4: replace_words(original, [150]),
        5: f"{random_text('first', 80)} {passage}",
        6: f"{prefix} {passage} {suffix}",
    }
    rows = [
        (doc_id, text, "en", "b" if doc_id == 2 else "a", len(text))
        for doc_id, text in texts.items()
    ]
    create_literal_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = encoded_df.select(
        "doc_id",
        decode_pieces("piece_ids", tokenizer_path(PIECE_MODEL)),
        "n_chars",
        "sample",
    )
    expected_texts = {2: original, 5: texts[5], 6: f"{prefix} {suffix}"}
    assert Counter(decoded_df.collect()) == {
        (doc_id, text, len(text), sample): 2
        for doc_id, text in expected_texts.items()
        for sample in (0, 1)
    }


def test_each_stage_handles_edge_cases_and_extra_columns(spark):
    docs = create_literal_df(
        spark, [(*row, None, None, None) for row in edge_case_rows()], DOCUMENTS_SCHEMA
    )
    with Steps(spark, "test") as workspace:
        results = [
            workspace.save(stage(spark, with_internal_columns(docs), ""))
            for _, stage in corpus_pipeline.STAGES
        ]
        assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
        n_valid, n_near_dedup, n_substring_dedup, n_mixed, n_encoded = (
            result.count() for result in results
        )
    assert (n_valid, n_near_dedup, n_substring_dedup, n_encoded) == (
        7,
        13,
        15,
        31,
    ) and 13 < n_mixed <= 26


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
