"""Test the predefined corpus queries on the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import edge_case_rows, split_words
from tests.llm.test_repeated_text import reference_deduplicated_words
from tests.llm.test_token_counts import reference_token_counter
from tests.support.compare import assert_same_rows
from tripmart.llm import queries


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
    ],
    ids=["urls", "quality", "near copies"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, data_dir), conn.sql(sql).fetchall())


def test_quality_verdicts_match_reference_sql_on_edge_cases(spark, tmp_path):
    records = [
        {"doc_id": doc_id, "text": text}
        for doc_id, (_, text) in enumerate(edge_case_rows())
    ]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.QUALITY_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.quality_verdicts(spark, str(tmp_path)), expected)


def test_texts_without_repeats_matches_reference(spark, data_dir, texts):
    rows = sorted(queries.texts_without_repeats(spark, data_dir).collect())
    assert [split_words(row.text) for row in rows] == list(
        reference_deduplicated_words(map(texts.get, sorted(texts)), 5, 50)
    )


def test_every_document_is_segmented_twice(spark, data_dir, texts):
    segmentations_df = queries.sampled_segmentations(spark, data_dir).select(
        "doc_id", "sample", "round_trip"
    )
    assert_same_rows(
        segmentations_df,
        [(doc_id, sample, True) for doc_id in texts for sample in (0, 1)],
    )


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = queries.quality_verdicts(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)
    label_matches = [row.kept == bool(row.quality) for row in rows if row.n_words >= 50]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_token_counts_match_reference(spark, data_dir, texts):
    token_counts = dict(
        zip(
            texts,
            map(reference_token_counter(queries.COUNTING_TOKENIZER), texts.values()),
        )
    )
    expected = [
        (doc_id, len(text.encode()), token_counts[doc_id], token_counts[doc_id] > 2048)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected)


def test_source_totals_are_within_one_document_of_target(spark, data_dir, texts):
    mix = queries.source_mix(spark, data_dir).toPandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()


def test_shards_are_complete_and_balanced(spark, data_dir, texts):
    rows = queries.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    docs_per_shard = Counter(row.shard for row in rows)
    assert (
        sorted(docs_per_shard) == list(range(8))
        and max(docs_per_shard.values()) - min(docs_per_shard.values()) <= 1
    )


def test_token_count_join_does_not_shuffle_text_column(
    spark, data_dir, many_tasks, capsys
):
    queries.document_token_counts(spark, data_dir).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
