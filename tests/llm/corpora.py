"""Helpers for building test documents. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.literal import create_literal_df

# Names the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *(
        "key",
        "KEY_",
        "row",
        "work",
        "node",
        "count",
        "digest",
        "token",
        "regex",
        "start",
        "end",
        "rank",
        "number",
    ),
    *(
        "repeats",
        "measured",
        "queue",
        "weight",
        "epoch",
        "point",
        "priority",
        "block",
        "load",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(seed: object, length: int) -> str:
    """Generate `length` random words. Texts with different seeds share no word 5-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprstéß", k=rng.randint(3, 8)))
        for _ in range(length)
    )


def replace_words(text: str, positions: Iterable[int], marker: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{marker}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicate rows and ids, extreme ids and special characters."""
    duplicate_text = random_text("repeated", 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "one"),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, random_text("same id", 70)),
        (7, f"\n{duplicate_text}\r\n\n"),
        (None, duplicate_text),
        (None, None),
        (8, random_text("long", 60_000)),
        (9, "x" * 5_000),
        (10, "the " * 300),
        (11, "市場 😀\u00a0e\u0301\x00 \u2003İß\x85ok\x1c <|endoftext|> </s> it's 12"),
        (-(2**63), "a b\na b\n\n\n \na b \n#$% a b c a b c"),
        (2**63 - 1, random_text("last", 55)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows spread across several partitions."""
    return create_literal_df(spark, list(rows), "doc_id bigint, text string").coalesce(
        3
    )


def with_internal_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `INTERNAL_COLUMN_NAMES`, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def internal_columns_preserved(rows: Iterable) -> bool:
    """Return whether the columns added by `with_internal_columns` are unchanged."""
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
