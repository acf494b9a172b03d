"""Cached token counting, so that each distinct text is encoded only once per tokenizer.

The cache is a Parquet directory with one `tokenizer=<digest>` partition per tokenizer version. Each row
contains `digest`, the SHA-256 of the normalised text, and `n_tokens`.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import folders
from tripmart.llm.arrays import Words, as_list, text_slices
from tripmart.llm.frames import (
    Steps,
    join_on_key,
    document_key,
    store,
    text_or_empty,
    utf8_bytes,
)

_CACHE_COLUMNS = "digest binary, n_tokens bigint"
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"
_SPACING_PROBE = " It's  a\tsmall\n\ntest, 12 .\r\n"
_MOST_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED_WORD = 64


class TokenCounter:
    """Counts tokens using a tokenizer file: `.json` with tokenizers, or `.model` with sentencepiece.

    No BOS, EOS or other special tokens are added, and truncation and padding are disabled. Special tokens within
    a text get the library's default handling. The file is read on the driver and serialized with the job.

    Set `by_word` for tokenizers that split on whitespace and discard it. A text's token count is then the sum of
    its per-word counts, so workers can cache counts by word, and texts that differ only in whitespace share a
    cache entry. Raises ValueError if a probe string shows that the tokenizer does not behave this way.
    """

    def __init__(self, path: str, *, by_word: bool = False) -> None:
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self._is_json = path.endswith(".json")
        self._file = Path(path).read_bytes()
        self._by_word = by_word
        if by_word:
            text_count, *word_counts = self._load()(
                [_SPACING_PROBE, *_SPACING_PROBE.split()]
            )
            if text_count != sum(word_counts):
                raise ValueError(
                    f"{path} does not drop white space, so it cannot count by word"
                )

    @property
    def version(self) -> str:
        """A hash of everything besides the text that affects a count: library version, settings and tokenizer file."""
        library = tokenizers if self._is_json else sentencepiece
        settings = f"{library.__name__} {library.__version__} by_word={self._by_word}\n"
        return hashlib.sha256(settings.encode() + self._file).hexdigest()

    def digest(self, text: str | Column) -> Column:
        """Return the cache key for a text. Normalisation never changes the token count."""
        content = text_or_empty(text)
        if self._by_word:
            content = F.trim(F.regexp_replace(content, _IRREGULAR_SPACE, " "))
        return F.unhex(F.sha2(content, 256))

    def count_batches(
        self, batches: Iterator[pa.RecordBatch], word_cache: dict[bytes, int]
    ) -> Iterator[pa.RecordBatch]:
        """Map batches of `digest` and `text` to cache rows. Per-word counts go in `word_cache`, up to a size limit."""
        count_fn = self._load()
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                counts = (
                    _count_by_word(texts, count_fn, word_cache)
                    if self._by_word
                    else _count_by_text(texts, count_fn)
                )
                yield pa.record_batch(
                    {
                        "digest": batch["digest"][row_slice],
                        "n_tokens": pa.array(counts, pa.int64()),
                    }
                )

    def _load(self) -> Callable[[list[str]], list[int]]:
        if not self._is_json:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._file)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, and append newly computed counts to the cache.

    Digests are deduplicated and looked up without their texts. One document per cache miss is then fetched by
    id, so heavily duplicated texts do not cause skew. A run with no cache misses shuffles no text, unless the
    result's text column is read.

    Null text is treated as empty. Null ids, duplicate ids and duplicate rows do not affect the counts. The cache
    is append-only, and entries written by more than one run are deduplicated on read.
    """
    spark = docs.sparkSession
    cache = f"{cache_dir}/tokenizer={counter.version}"
    key = document_key(id_column, text_column)
    with Steps(spark, "digests") as workspace:
        digests = workspace.save(
            docs.select(key.alias("key"), counter.digest(text_column).alias("digest"))
        )
        unique_digests = digests.groupBy("digest").agg(F.min("key").alias("key"))
        misses = workspace.save(
            unique_digests.join(_read_cache(spark, cache), "digest", "left_anti")
        )
        if not misses.isEmpty():
            texts = docs.select(
                key.alias("key"), utf8_bytes(text_column).alias("text")
            ).join(misses, "key")
            workspace.save(
                _compute_cache_rows(texts.drop("key"), counter)
            ).distinct().write.parquet(cache, mode="append")
        hits = workspace.save(
            _read_cache(spark, cache)
            .join(unique_digests, "digest", "left_semi")
            .distinct()
        )
        counts = store(
            digests.join(hits, "digest").select("key", "n_tokens").distinct(),
            "token-counts",
        )
    return join_on_key(docs, key, counts)


def _compute_cache_rows(texts: DataFrame, counter: TokenCounter) -> DataFrame:
    """Count the tokens in `texts` and return the results as cache rows.

    Python workers reuse their copy of a broadcast value across tasks, so an empty broadcast dict acts as a
    per-worker cache and common words are encoded once per worker. Losing this cache only affects performance.
    """
    word_cache = texts.sparkSession.sparkContext.broadcast({})
    return texts.mapInArrow(
        lambda batches: counter.count_batches(batches, word_cache.value), _CACHE_COLUMNS
    )


def _read_cache(spark: SparkSession, cache: str) -> DataFrame:
    paths = [cache] if folders.exists(spark, cache) else []
    return spark.read.schema(_CACHE_COLUMNS).parquet(*paths)


def _count_by_text(
    texts: list[bytes], count_fn: Callable[[list[str]], list[int]]
) -> list[int]:
    return count_fn([text.decode(errors="replace") for text in texts])


def _count_by_word(
    texts: list[bytes],
    count_fn: Callable[[list[str]], list[int]],
    word_cache: dict[bytes, int],
) -> np.ndarray:
    words = Words(texts)
    vocabulary = as_list(words.vocabulary)
    counts = np.fromiter(
        map(word_cache.get, vocabulary, repeat(-1)), np.int64, len(vocabulary)
    )
    misses = as_list(words.vocabulary.filter(counts < 0))
    counts[counts < 0] = new_counts = _count_by_text(misses, count_fn)
    if len(word_cache) < _MOST_REMEMBERED_WORDS:
        word_cache.update(
            (word, count)
            for word, count in zip(misses, new_counts)
            if len(word) <= _LONGEST_REMEMBERED_WORD
        )
    return words.sum_by_text(counts[words.code])
