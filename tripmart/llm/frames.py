"""DataFrame helpers shared by the corpus operators: row keys, materialized intermediate results and joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.workspace import Workspace

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps(Workspace):
    """A workspace that deletes a step's shuffle files as soon as its output has been written.

    Spark otherwise keeps them until the next garbage collection, so disk usage would accumulate across steps.
    """

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().save(df, partition_by)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Save via `Steps.save`, keeping the table in the shared directory for a returned DataFrame to read."""
    return Steps(df.sparkSession, purpose).save(df)


def text_or_empty(text: str | Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: str | Column) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def word_count(text: str | Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key that sorts by ID (nulls last) and distinguishes texts that share an ID."""
    return F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a column name that is not used by any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, matching the `key` expression against the lookup table's `key` column.

    `lookup_df` should be materialized so that Spark knows its size. Spark then broadcasts it only if it is below the
    broadcast threshold, and otherwise splits skewed keys across tasks, which it cannot do after a pending aggregation.
    """
    key_column = unique_column_name("key", df, lookup_df)
    lookup_df = lookup_df.withColumnRenamed("key", key_column)
    value_columns = [column for column in lookup_df.columns if column != key_column]
    return (
        df.withColumn(key_column, key)
        .drop(*value_columns)
        .join(lookup_df, key_column, how)
        .drop(key_column)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom integer in [0, 2^62)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def range_partition_id(hash_value: str | Column, min_partitions: int) -> Column:
    """Map a `draw` value to one of at least `min_partitions` ordered, equal-width range partitions."""
    return F.shiftright(hash_value, 62 - (min_partitions - 1).bit_length())
