"""Sample distinct SentencePiece segmentations of each text for subword regularisation, and decode piece ids."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.arrays import (
    as_list,
    encode_tokens,
    offsets,
    expand_ranges,
    splitmix64,
    text_slices,
)
from tripmart.llm.frames import utf8_bytes
from tripmart.llm.gumbel_search import Sample, sample_paths
from tripmart.llm.piece_lattice import Lattice, PieceModel, Walk

_SAMPLE_SCHEMA = pa.schema(
    {
        "sample": pa.int32(),
        "piece_ids": pa.list_(pa.int32()),
        "log_probability": pa.float64(),
        "log_inclusion": pa.float64(),
        "round_trip": pa.bool_(),
    }
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    *,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with `samples` rows of distinct segmentations, sampled without replacement.

    Other columns are passed through, and these are added:

    - `sample`: the 0-based index in sampling order.
    - `piece_ids`: the segmentation of the whole text. Out-of-vocabulary characters use byte fallback.
    - `log_probability`: the log probability among all segmentations. A lower `alpha` flattens the distribution.
    - `log_inclusion`: the log inclusion probability. Weighting by probability / inclusion gives unbiased sums.
    - `round_trip`: whether the ids decode to the original text. True unless the model normalises the text,
      or the text contains U+2581, which SentencePiece treats as a space.

    Sampling depends only on `seed` and the row's id and text, so task retries and duplicate rows give the same
    result. A text with fewer than `samples` segmentations returns all of them; a null or empty text returns one
    row with no ids. No shuffle is needed. The model file is read on the driver and shipped to the executors.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha not negative")
    model = PieceModel(Path(model_path).read_bytes())
    passthrough_schema = docs.drop(text_column, *_SAMPLE_SCHEMA.names).schema
    # Alias passthrough columns by position, since Arrow functions do not support every column name.
    passthrough_columns = (
        F.struct("*")[field.name].alias(str(index))
        for index, field in enumerate(passthrough_schema)
    )
    inputs = docs.select(
        utf8_bytes(text_column).alias("text"),
        F.xxhash64(F.lit(seed), id_column).alias("seed"),
        *passthrough_columns,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            for row_slice, texts in text_slices(batch["text"]):
                text_indices, sample_columns = _encode(
                    model, texts, seeds[row_slice], samples, alpha
                )
                columns = [
                    column[row_slice].take(text_indices) for column in batch.columns[2:]
                ]
                yield pa.record_batch(
                    [*columns, *sample_columns],
                    names=[*passthrough_schema.names, *_SAMPLE_SCHEMA.names],
                )

    return inputs.mapInArrow(
        encode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_SAMPLE_SCHEMA)]),
    )


def decode_pieces(piece_ids: str | Column, model_path: str) -> Column:
    """Decode piece ids to text, returning null if the list is null or contains a null or invalid id.

    Control pieces decode to an empty string, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    model = PieceModel(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = model.decode(ids)
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            pa.string(),
        )

    return decode(piece_ids)


def _encode(
    model: PieceModel, texts: list[bytes], seeds: np.ndarray, samples: int, alpha: float
) -> tuple[np.ndarray, list[pa.Array]]:
    """Encode a batch of texts, returning each output row's source text index and the sample columns."""
    word_offsets, codes, words = _split_words(
        model, [model.normalise(text) for text in texts]
    )
    lattice = Lattice(model, words, alpha)
    samples_by_text = list(
        _sample_lattice_paths(lattice, word_offsets, codes, seeds, samples)
    )
    text_indices, sample_indices = expand_ranges(
        np.zeros(len(texts), np.int64),
        np.array([len(text_samples) for text_samples in samples_by_text]),
    )
    paths, log_probability, log_inclusion = zip(
        *(sample for text_samples in samples_by_text for sample in text_samples)
    )
    piece_ids = model.piece_ids([lattice.label[path] for path in paths])
    round_trip = [
        decoded == texts[text_index]
        for decoded, text_index in zip(model.decode(piece_ids), text_indices)
    ]
    metric_columns = [
        pa.array(values) for values in (log_probability, log_inclusion, round_trip)
    ]
    return text_indices, [
        pa.array(sample_indices, pa.int32()),
        piece_ids,
        *metric_columns,
    ]


def _split_words(
    model: PieceModel, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split texts at boundaries that no piece spans, which yields short words even in scripts without spaces.

    Returns the offset of each text's first word, the dictionary code of each word, and the distinct words.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_bounds = offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = model.seams(data)
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    codes, words = encode_tokens(data, word_bounds)
    return (
        np.searchsorted(word_bounds, text_bounds),
        codes,
        as_list(words.view(pa.large_string())),
    )


def _sample_lattice_paths(
    lattice: Lattice,
    word_offsets: np.ndarray,
    codes: np.ndarray,
    seeds: np.ndarray,
    samples: int,
) -> Iterator[list[Sample]]:
    """Yield each text's samples. The long random walks for all searches are precomputed in vectorised batches."""
    text_indices, word_positions = expand_ranges(
        np.zeros(len(seeds), np.int64), np.diff(word_offsets)
    )
    word_seeds = splitmix64(seeds[text_indices] + word_positions.view(np.uint64))
    walks = [
        lattice.random_walk(codes, splitmix64(word_seeds + np.uint64(walk_index)))
        for walk_index in range(samples)
    ]
    for seed, start, end in zip(seeds, word_offsets, word_offsets[1:]):
        text_walks = [
            Walk(walk.edges, walk.word_start[start : end + 1]) for walk in walks
        ]
        yield sample_paths(lattice, text_walks, np.random.default_rng(seed))
