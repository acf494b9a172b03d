"""Test quality metrics against a pure-Python reference, and check policies and rule ablations."""

from collections import Counter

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
from tripmart.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    QUALITY_METRICS,
    PROSE_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    with_quality_metrics,
    write_quality_metrics,
)
from tripmart.llm.queries import read_documents

# For each rule, a text that fails only that rule.
FAILING_TEXTS = {
    "few_words": random_text(0, 49),
    "repeated_phrases": f"{random_text(1, 26)} {random_text(2, 48)} {random_text(1, 26)}",
    "many_words": random_text(3, 100_001),
    "short_words": " ".join(word[:2] for word in random_text(4, 60).split()),
    "long_words": " ".join(word * 4 for word in random_text(5, 60).split()),
    "symbols": f"{random_text(6, 60)}#*$%&|<",
    "repeated_lines": f"{random_text(7, 60)}\nmenu\nmenu",
    "few_letters": f"{random_text(8, 79)} {' '.join(map(str, range(100, 121)))}",
    "bullet_lines": f"- {random_text(9, 30)}\n • {random_text(10, 30)}",
    "ellipsis_lines": f"{random_text(11, 30)}… \n{random_text(12, 30)}",
}
# Texts exactly at a rule's threshold, which should pass.
BORDERLINE_TEXTS = [
    random_text(0, 50),
    f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}",
    f"{random_text(6, 60)}#*$%&|",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(split_words(line)[0][0] in "-*•" for line in lines),
        sum(split_words(line)[-1].endswith(("...", "…")) for line in lines),
    ]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = documents(
        spark, enumerate([*FAILING_TEXTS.values(), *BORDERLINE_TEXTS, None, "# 1"])
    )
    return write_quality_metrics(docs, f"{tmp_path_factory.mktemp('quality')}/ledger")


def test_metrics_match_reference_on_full_text(spark, odd_docs, data_dir):
    docs = with_internal_columns(
        odd_docs.union(read_documents(spark, data_dir).select("doc_id", "text"))
    )
    rows = with_quality_metrics(docs.withColumn("n_words", F.lit("replaced"))).collect()
    assert len(rows) == docs.count() > len(
        edge_case_rows()
    ) and internal_columns_preserved(rows)
    for row in rows:
        assert [row[name] for name in QUALITY_METRICS] == reference_metrics(row.text)


def test_each_rule_sets_its_own_bit(ledger):
    multi_failure_bits = sum(
        RULE_BITS[rule]
        for rule in ("few_words", "short_words", "symbols", "few_letters")
    )
    expected = [
        *(RULE_BITS[rule] for rule in FAILING_TEXTS),
        0,
        0,
        0,
        RULE_BITS["few_words"],
        multi_failure_bits,
    ]
    assert [row.failure_bits for row in sorted(ledger.collect())] == expected


def test_ablation_matches_applying_modified_policy(ledger):
    rows = ledger.collect()

    def get_passing_word_counts(rules):
        return [
            row.n_words
            for row in rows
            if not any(row.failure_bits & RULE_BITS[rule] for rule in rules)
        ]

    report = compute_rule_ablations(ledger).collect()
    assert len(report) == 2 * len(RULE_BITS)
    for policy in (BASE_POLICY, PROSE_POLICY):
        assert apply_policy(ledger, policy).filter("kept").count() == len(
            get_passing_word_counts(policy.rules)
        )
        for ablation in (
            ablation for ablation in report if ablation.policy == policy.version
        ):
            lenient = get_passing_word_counts(set(policy.rules) - {ablation.rule})
            strict = get_passing_word_counts({*policy.rules, ablation.rule})
            assert (ablation.n_decided, ablation.n_decided_words) == (
                len(lenient) - len(strict),
                sum(lenient) - sum(strict),
            )
            assert (ablation.enforced, ablation.n_failed) == (
                ablation.rule in policy.rules,
                len(rows) - len(get_passing_word_counts([ablation.rule])),
            )


def test_filter_computes_metrics_once_without_shuffle(spark, data_dir):
    valid_df = apply_policy(
        with_quality_metrics(read_documents(spark, data_dir))
    ).filter("kept")
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_input_and_rejects_unknown_rules(no_docs, tmp_path):
    assert (
        compute_rule_ablations(
            write_quality_metrics(no_docs, f"{tmp_path}/ledger")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="typo"):
        QualityPolicy("v3", ("typo",))
