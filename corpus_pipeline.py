"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`. Its output is written to Parquet and read back as the next stage's
input, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import mixing, quality_rules, queries
from tripmart.llm.frames import Steps, store, word_count
from tripmart.llm.near_duplicates import drop_near_duplicates
from tripmart.llm.odd_sketches import SimilarityConfig
from tripmart.llm.repeated_text import remove_repeated_text
from tripmart.llm.segmentations import sample_segmentations

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    evaluated_df = quality_rules.apply_policy(
        quality_rules.with_quality_metrics(docs), quality_rules.PROSE_POLICY
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and passages, and drop documents whose words were all removed."""
    deduplicated_df = remove_repeated_text(docs).filter(
        (F.col("n_kept_words") > 0) | (F.col("n_removed_words") == 0)
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the ordered training stream. Each document is omitted, included once, or included once per epoch."""
    plan = queries.plan_source_mix(docs.withColumn("size", word_count("text")))
    return mixing.build_mixed_stream(plan).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with distinct sampled segmentations, so each epoch can use a different one."""
    model_path = queries.tokenizer_path(queries.PIECE_MODEL)
    return sample_segmentations(
        docs.select(*DOCUMENT_COLUMNS), model_path, samples=queries.MIX_EPOCHS
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output remains in the shared directory."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with Steps(spark, "corpus-stages") as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return store(encode(spark, docs, sf_dir), "corpus")
