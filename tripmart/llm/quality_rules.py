"""Heuristic quality rules, with results stored as a table of metrics and failure bitmasks.

Scanning the text dominates the cost, so every rule is evaluated once and stored as one bit alongside the
underlying metrics. A policy is a mask over those bits. Applying a new policy, comparing policies or running a
rule ablation reads only the small metrics table, without rescanning the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import Words, text_slices
from tripmart.llm.frames import unique_column_name, utf8_bytes

QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# The failure condition for each rule. Bit positions follow this order, so new rules must be appended.
# Thresholds follow Rae et al. (2021), excluding the English-specific rules.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_BULLETS = (b"-", b"*", "•".encode())
_ELLIPSES = (b"...", "…".encode())


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the rules that this policy enforces."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    @property
    def violations(self) -> Column:
        """The `failure_bits` column, masked to the rules that this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy("v1", ("few_words", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbols",
        "repeated_lines",
        "few_letters",
        "bullet_lines",
        "ellipsis_lines",
    ),
)


def with_quality_metrics(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add `QUALITY_METRICS` and `failure_bits`, computed over each full text in one pass without a shuffle.

    A null or empty text gets 0 for every metric and fails only `few_words`. Duplicate rows are preserved.
    """
    temp_column = unique_column_name("measured", docs)
    metrics_df = docs.withColumn(temp_column, _metrics_column(utf8_bytes(text_column)))
    metrics_df = metrics_df.withColumns(
        {field: F.col(temp_column)[field] for field in QUALITY_METRICS}
    ).drop(temp_column)
    return metrics_df.withColumn(
        "failure_bits",
        sum(F.expr(RULES[rule]).cast("long") * RULE_BITS[rule] for rule in RULES),
    )


def write_quality_metrics(
    docs: DataFrame, path: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write ids, metrics and failure bits to a new Parquet table, and return a DataFrame that reads from it."""
    metrics_df = with_quality_metrics(docs, text_column=text_column).select(
        id_column, *QUALITY_METRICS, "failure_bits"
    )
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add a `kept` flag marking the documents that pass, and a `policy` column with the policy version."""
    return metrics_df.withColumns(
        {"kept": policy.violations == 0, "policy": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, PROSE_POLICY),
) -> DataFrame:
    """Compute the effect of toggling each `rule` in each `policy`. Empty input produces no rows.

    `n_failed` counts the documents that fail the rule. `n_decided` counts those that fail no other rule in the
    policy, and `n_decided_words` is their total word count. These documents would be kept if an `enforced` rule
    were disabled, or rejected if an unenforced rule were enabled. The input is scanned once and pre-aggregated to
    one row per failure bitmask.
    """
    bitmask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            (F.col("failure_bits").bitwiseAND(bit) != 0).cast("long").alias("fails"),
            (policy.violations.bitwiseAND(~bit) == 0)
            .cast("long")
            .alias("passes_others"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    is_sole_failure = F.col("fails") * F.col("passes_others")
    return (
        bitmask_counts.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.sum(F.col("fails") * F.col("docs")).alias("n_failed"),
            F.sum(is_sole_failure * F.col("docs")).alias("n_decided"),
            F.sum(is_sole_failure * F.col("words")).alias("n_decided_words"),
        )
    )


def _metrics_column(text: Column) -> Column:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in QUALITY_METRICS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_metrics(chunk) for _, chunk in text_slices(texts)]
        )

    # The UDF is deterministic. It is marked otherwise only to stop Catalyst re-evaluating it for filters on its fields.
    return compute_metrics.asNondeterministic()(text)


def _compute_text_metrics(texts: list[bytes]) -> pa.StructArray:
    words = Words(texts)
    has_letter = pc.match_substring_regex(
        words.vocabulary.view(pa.large_string()), r"\pL"
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    metrics = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": words.sum_by_text(_in_repeated_window(words, 3)),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_letter_words": words.sum_by_text(
            has_letter.to_numpy(zero_copy_only=False)[words.code]
        ),
        "n_bullet_lines": [
            sum(line.lstrip().startswith(_BULLETS) for line in lines)
            for lines in lines_by_text
        ],
        "n_ellipsis_lines": [
            sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
            for lines in lines_by_text
        ],
    }
    columns = [pa.array(metrics[name], pa.int64()) for name in QUALITY_METRICS]
    return pa.StructArray.from_arrays(columns, list(QUALITY_METRICS))


def _in_repeated_window(words: Words, ngram_size: int) -> np.ndarray:
    """Return a mask of the words in any n-gram that repeats within its text. N-grams are compared exactly, not by hash."""
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = np.flatnonzero(text_ids[ngram_size - 1 :] == text_ids[: 1 - ngram_size])
    ngram_ids = text_ids[starts]
    for offset in range(ngram_size):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.code[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(text_ids), bool)
    for offset in range(ngram_size):
        covered[repeated_starts + offset] = True
    return covered
