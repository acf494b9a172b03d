"""Test repeated text removal against an in-memory reference that tracks every line and sliding window."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    internal_columns_preserved,
    edge_case_rows,
    random_text,
    with_internal_columns,
    split_words,
)
from tripmart.llm.repeated_text import remove_repeated_text


def reference_deduplicated_words(texts, line_words, passage_words):
    seen_lines, seen_windows = set(), set()
    for text in texts:
        words = split_words(text)
        normalized, removed_positions, start = (
            [unicodedata.normalize("NFKC", word).casefold() for word in words],
            set(),
            0,
        )
        for line in text.split("\n"):
            end = start + len(split_words(line))
            if end - start >= line_words and tuple(normalized[start:end]) in seen_lines:
                removed_positions.update(range(start, end))
            seen_lines.add(tuple(normalized[start:end]))
            start = end
        for start in range(len(words) - passage_words + 1):
            if (
                window := tuple(normalized[start : start + passage_words])
            ) in seen_windows:
                removed_positions.update(range(start, start + passage_words))
            seen_windows.add(window)
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


@pytest.mark.parametrize(("line_words", "passage_words"), [(5, 50), (1, 12), (2, 3)])
def test_matches_reference_on_spliced_texts(
    spark, many_tasks, line_words, passage_words
):
    rng = random.Random(passage_words)
    texts = [random_text("first", 200)]
    for doc_index in range(120):
        parts = []
        for part_index in range(rng.randint(1, 5)):
            source = re.split("(?<= )", rng.choice(texts))
            start = rng.randrange(len(source))
            copied = "".join(source[start : start + rng.randint(1, 3 * passage_words)])
            boilerplate = f"\n{random_text(rng.randrange(8), rng.randint(3, 6))}\n"
            repeated_phrase = (
                f"{random_text(rng.randrange(3), rng.randint(1, 14))} "
                * rng.randint(2, 12)
            )
            parts.append(
                rng.choice(
                    [
                        copied,
                        copied.title(),
                        boilerplate,
                        repeated_phrase,
                        random_text((doc_index, part_index), 40),
                    ]
                )
            )
        texts.append(rng.choice([" ", "\n", " \r\n\n"]).join(parts))
    deduplicated_df = remove_repeated_text(
        documents(spark, enumerate(texts)),
        line_words=line_words,
        passage_words=passage_words,
    )
    rows = sorted(deduplicated_df.collect())
    assert [split_words(row.text) for row in rows] == list(
        reference_deduplicated_words(texts, line_words, passage_words)
    )
    for row, text in zip(rows, texts):
        assert remove_spans(text, row.removed_spans) == row.text
        assert (
            row.n_kept_words
            == len(split_words(row.text))
            == len(split_words(text)) - row.n_removed_words
        )


def test_respects_length_thresholds_whitespace_and_rank_order(spark):
    passage = random_text("passage", 50)
    line = "all rights are reserved here"
    texts = [
        f"é😀 {passage} end",
        f"a {passage.rpartition(' ')[0]} b",
        f"top\n  ALL  rights are reserved here \n\nfour words only here\n{line}",
        f"{line}\nkept {passage}\nnext",
        f"{line}\nfour words only here\n{passage}",
    ]
    rows = sorted(
        remove_repeated_text(
            documents(spark, enumerate(texts)), rank_by=[-F.col("doc_id")]
        ).collect()
    )
    assert [row.text for row in rows] == [
        "é😀 end",
        texts[1],
        "top \n\nfour words only here",
        "kept\nnext",
        texts[4],
    ]
    assert rows[0].removed_spans == [(3, 4 + len(passage))]
    assert [(row.n_removed_words, row.n_passage_words) for row in rows] == [
        (50, 50),
        (0, 0),
        (10, 0),
        (55, 50),
        (0, 0),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = remove_repeated_text(
        with_internal_columns(odd_docs).withColumn("original", F.col("text"))
    ).collect()
    assert len(rows) == len(edge_case_rows()) and internal_columns_preserved(rows)
    assert {row.doc_id: row.text for row in rows if row.text != row.original} == {
        7: "\n\r\n\n",
        None: "",
        10: "the ",
    }
    assert remove_repeated_text(no_docs).collect() == []
