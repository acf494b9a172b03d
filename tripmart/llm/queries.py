"""Corpus operators configured with production settings, exposed as functions of `(spark, data_dir)`.

The data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars) and `pages`
(page_id, url, html).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import mixing, quality_rules, sharding
from tripmart.llm.frames import WORD_PATTERN, store, utf8_bytes, word_count
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.odd_sketches import SimilarityConfig
from tripmart.llm.repeated_text import remove_repeated_text
from tripmart.llm.segmentations import sample_segmentations
from tripmart.llm.token_counts import TokenCounter, count_tokens
from tripmart.llm.url_filters import ALLOW, BLOCK, classify_urls, rule_table
from tripmart.workspace import generate_temp_path

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=0.85, bands=40, band_samples=8)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE, MIX_EPOCHS = 1.5, 2
SHARDS = 8
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and allow/block verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(str, URL_RULES.items()))}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
decided AS (
    SELECT *, (SELECT arg_max(rule, length(rule)) FROM rules
               WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
                 AND starts_with(path, substr(rule, strpos(rule, '/')))) AS rule
    FROM addresses
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM decided LEFT JOIN rules USING (rule)
"""


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, one per epoch, with a round-trip check."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return sample_segmentations(docs, tokenizer_path(PIECE_MODEL), samples=MIX_EPOCHS)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines and passages removed, along with the removed spans."""
    return remove_repeated_text(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality metrics and return them with the verdicts of the base and current policies."""
    metrics = quality_rules.write_quality_metrics(
        read_documents(spark, data_dir), generate_temp_path(spark, "ledger")
    )
    return quality_rules.apply_policy(metrics, quality_rules.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.BASE_POLICY.violations != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (
    SELECT *, regexp_extract_all(text, '{WORD_PATTERN}') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM texts
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines, coalesce(n, 0) AS n_repeat_words,
           length(text) - length(regexp_replace(text, '{WORD_PATTERN}', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (doc_id)
),
ledger AS (
    SELECT *, {" + ".join(f"if({quality_rules.RULES[rule]}, {bit}, 0)" for rule, bit in quality_rules.RULE_BITS.items())}
              AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       (failure_bits & {quality_rules.PROSE_POLICY.mask}) = 0 AS kept,
       failure_bits::BIGINT AS failure_bits, '{quality_rules.PROSE_POLICY.version}' AS policy
FROM ledger
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document using a fresh cache, and flag documents over the context length."""
    counter = TokenCounter(tokenizer_path(COUNTING_TOKENIZER), by_word=True)
    # Compute the byte length before joining the token counts back, to keep the text column out of that join.
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.length(utf8_bytes("text")).cast("long")
    )
    token_counts = count_tokens(docs, counter, generate_temp_path(spark, "token-cache"))
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def plan_source_mix(sized_docs: DataFrame) -> DataFrame:
    """Run `mixing.plan_mix` with the production weights, budget and epochs."""
    weights = mixing.cyclic_weights(sized_docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sized_docs, weights, budget_share=MIX_BUDGET_SHARE, max_epochs=MIX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its offsets in the stream."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sampled_word_count = (F.col("size") * F.size("offsets")).alias("taken")
    plan = plan_source_mix(store(sizes, "sizes"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "offsets",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by row count and return a manifest of the written rows."""
    sharded = sharding.assign_shards(read_documents(spark, data_dir), SHARDS)
    return sharding.write_shards(sharded, generate_temp_path(spark, "shards")).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG)


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""
