"""Tests for token counting and caching, checked against the tokenizer libraries."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    internal_columns_preserved,
    edge_case_rows,
    random_text,
    with_internal_columns,
    split_words,
)
from tripmart.llm import token_counts
from tripmart.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, tokenizer_path
from tripmart.llm.token_counts import TokenCounter, count_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"


def reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(COUNTING_TOKENIZER, True), (BYTE_TOKENIZER, False), (PIECE_MODEL, False)],
)
def test_counts_match_tokenizer_library(spark, tmp_path, many_tasks, name, by_word):
    edge_case_texts = [
        "a \u0301b",
        "ΟΔΟΣ ΟΔΟΣ",
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "' s 's",
        "a  b",
        "a b",
        "a\u00a0b\u3000",
    ]
    docs = documents(spark, [*edge_case_rows(), *enumerate(edge_case_texts)])
    counter = TokenCounter(tokenizer_path(name), by_word=by_word)
    reference_counter = reference_token_counter(name)
    rows = count_tokens(
        with_internal_columns(docs).withColumn("n_tokens", F.lit("old")),
        counter,
        str(tmp_path),
    ).collect()
    assert len(rows) == docs.count() and internal_columns_preserved(rows)
    assert [row.n_tokens for row in rows] == [
        reference_counter(row.text or "") for row in rows
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    counter = TokenCounter(tokenizer_path(COUNTING_TOKENIZER), by_word=True)
    # Seed the cache with a deliberately wrong count, written twice, to show that cache hits are never re-encoded.
    cache_entries = spark.range(2).select(
        counter.digest(F.lit("known text")).alias("digest"), F.expr("99L AS n_tokens")
    )
    cache_entries.write.parquet(f"{tmp_path}/tokenizer={counter.version}")
    docs = documents(spark, enumerate([" known\n text", "a b c", "a b c", "a\tb  c"]))

    def run(counter):
        counts = [
            row.n_tokens
            for row in sorted(count_tokens(docs, counter, str(tmp_path)).collect())
        ]
        return counts, spark.read.parquet(str(tmp_path)).count()

    assert run(counter) == run(counter) == ([99, 3, 3, 3], 3)
    assert run(TokenCounter(tokenizer_path(COUNTING_TOKENIZER))) == ([2, 3, 3, 3], 6)


def test_digests_match_iff_texts_have_same_words(spark):
    texts = [
        "".join(characters) for characters in product("a \t\x0b\x1c\u00a0", repeat=4)
    ]
    digest = TokenCounter(tokenizer_path(COUNTING_TOKENIZER), by_word=True).digest(
        "text"
    )
    rows = documents(spark, enumerate(texts)).select("text", F.hex(digest)).collect()
    pairs = {(tuple(split_words(text)), digest) for text, digest in rows}
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({digest for _, digest in pairs})
    )


@pytest.mark.parametrize("room", [0, 10, 1000])
def test_word_cache_is_bounded_and_does_not_affect_counts(monkeypatch, room):
    monkeypatch.setattr(token_counts, "_MOST_REMEMBERED_WORDS", room)
    counter = TokenCounter(tokenizer_path(COUNTING_TOKENIZER), by_word=True)
    word_cache = {}
    texts = ["", *(random_text(seed % 3, 20) for seed in range(6))]
    batches = [
        pa.record_batch({"digest": [b""], "text": [text.encode()]}) for text in texts
    ]
    counts = [
        batch["n_tokens"][0].as_py()
        for batch in counter.count_batches(batches, word_cache)
    ]
    assert counts == list(map(reference_token_counter(COUNTING_TOKENIZER), texts))
    assert min(room, 60) <= len(word_cache) < room + 20


def test_empty_input_and_unsupported_tokenizers(no_docs, tmp_path):
    assert (
        count_tokens(
            no_docs, TokenCounter(tokenizer_path(PIECE_MODEL)), str(tmp_path)
        ).collect()
        == []
    )
    for name in (BYTE_TOKENIZER, PIECE_MODEL, "byte_bpe_50k.tiktoken"):
        with pytest.raises(ValueError):
            TokenCounter(tokenizer_path(name), by_word=True)
