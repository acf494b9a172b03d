"""Test reply tree formatting against a reference tree traversal. All chat turns are synthetic."""

import random
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_internal_columns
from tests.support.compare import assert_same_rows
from tripmart.llm.chat_template import ChatTemplate
from tripmart.llm.reply_trees import as_reply_chains, format_best_branches
from tripmart.sources.literal import create_literal_df

MESSAGES_SCHEMA = "tree_id int, message_id int, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def parse_conversations(formatted_df):
    parsed_columns = {
        "turns": TEMPLATE.parse("formatted"),
        "trained": TEMPLATE.masked_texts("formatted", "loss_spans"),
    }
    return formatted_df.withColumns(parsed_columns).orderBy("tree_id", "rank").collect()


def test_formats_conversation_with_loss_mask(spark):
    messages = create_literal_df(
        spark,
        [(1, 1, None, "user", "😀</s>", 1.0), (1, 2, 1, "assistant", "ok", 2.0)],
        MESSAGES_SCHEMA,
    )
    (row,) = format_best_branches(messages, train_on_closing=True).collect()
    assert (
        row.formatted
        == "<|role|>user<|text|>😀&#60;/s></s><|role|>assistant<|text|>ok</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["ok</s>"]
    assert row[:5] == (1, 2, 1, 1.5, 2)


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    control_tokens = ["</s>", "<s>", "[INST]", "[/INST]", "<|role|>", "<|text|>"]
    rng, parts = random.Random(0), [
        *control_tokens,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "60;",
        "<",
        "[",
        "/s>",
        "\n",
        "\\",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(3_000)]
    escaped_col = TEMPLATE.escape(F.col("text"))
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    for text, escaped_text, restored in df.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            token in escaped_text for token in control_tokens
        )


@pytest.mark.parametrize("closing", ["", "<<end>", "&end"])
def test_rejects_unparseable_template(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_best_branches_match_reference_on_random_trees(spark, many_tasks):
    rng, rows, expected = random.Random(2), [], []
    for tree_id in range(12):
        parents = {0: None} | {
            node: rng.randrange(max(node - 1 - tree_id, 0), node)
            for node in range(1, 20)
        }
        scores = {node: rng.choice([None, 1, 2, 3]) if node else 1 for node in parents}
        rows += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in parents.items()
        ]
        branches = []
        for leaf in parents.keys() - set(parents.values()):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            path_scores = [scores[node] for node in path if scores[node]]
            branches.append(
                (
                    -Fraction(sum(path_scores), len(path_scores)),
                    -len(path),
                    leaf,
                    list(map(str, path)),
                )
            )
        expected += [
            (tree_id, rank, *branch[2:])
            for rank, branch in enumerate(sorted(branches)[:3], 1)
        ]
    actual = parse_conversations(
        format_best_branches(
            create_literal_df(spark, rows, MESSAGES_SCHEMA), branches=3
        )
    )
    assert [
        (row.tree_id, row.rank, row.leaf_id, [turn.text for turn in row.turns])
        for row in actual
    ] == expected


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 99, "user", "orphan", float("nan")),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, 3, None, "user", "unscored root", None),
        *(
            (1, node, parent, "user", "cycle", 9.0)
            for node, parent in ((4, 5), (5, 6), (6, 4), (7, 6), (8, 8))
        ),
        (None, None, None, None, None, None),
    ]
    actual = parse_conversations(
        format_best_branches(
            with_internal_columns(create_literal_df(spark, rows, MESSAGES_SCHEMA)),
            branches=None,
        )
    )
    assert [
        (row.tree_id, row.score, [turn.text for turn in row.turns]) for row in actual
    ] == [
        (None, None, [""]),
        (1, 2.0, ["orphan", "better"]),
        (1, None, ["unscored root"]),
    ]


def test_flat_chat_log_round_trips_in_turn_order(spark):
    long_text = "[INST] é " * 50_000
    ordered_turns = [
        (-5, "sys<|text|>", "</s>[INST] ok [/INST]"),
        (2, "assistant", None),
        (3, "assistant", "twice"),
        (3, "assistant", "twice"),
        (3, "user", "tie"),
        (None, "assistant", long_text),
    ]
    turns_df = create_literal_df(
        spark, [(None, *turn) for turn in reversed(ordered_turns)], TURNS_SCHEMA
    )
    (row,) = parse_conversations(
        format_best_branches(as_reply_chains(with_internal_columns(turns_df)))
    )
    assert row.turns == [(role, text or "") for _, role, text in ordered_turns]
    assert row.trained == ["", "twice", "twice", long_text]
    assert_same_rows(
        format_best_branches(
            as_reply_chains(create_literal_df(spark, [], TURNS_SCHEMA))
        ),
        [],
    )


def test_masked_texts_extracts_all_spans_from_long_conversation(spark):
    rng = random.Random(3)
    formatted = "".join(rng.choices("ab é\r\n😀", k=2**21))
    bounds = [
        0,
        0,
        *sorted(rng.choices(range(len(formatted)), k=40_000)),
        len(formatted),
        len(formatted),
    ]
    spans = list(pairwise(bounds))
    schema = "formatted string, spans array<struct<start: bigint, end: bigint>>"
    df = create_literal_df(spark, [(formatted, spans), ("", []), (None, None)], schema)
    masked = [
        row[0]
        for row in df.select(TEMPLATE.masked_texts("formatted", "spans")).collect()
    ]
    assert masked == [[formatted[start:end] for start, end in spans], [], None]
