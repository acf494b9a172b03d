"""Vectorised tokenization and hashing helpers used by the corpus operators in Python workers."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this size to bound task memory regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_GOLDEN_RATIO = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


def offsets(sizes: Sequence[int] | np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the prefix sums of `sizes`: the start offset of each item, followed by the end offset of the last."""
    bounds = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=bounds[1:])
    return bounds


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets(counts)[:-1])[range_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Group rows of the given sizes into consecutive slices of about `SLICE_BYTES`. Rows are never split."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def as_list(texts: pa.Array) -> list:
    """Convert a binary or string array to a list via NumPy, which is several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a null-free binary array with `slice_by_size`, yielding each slice and its texts."""
    return (
        (rows, as_list(texts[rows]))
        for rows in slice_by_size(pc.binary_length(texts).to_numpy())
    )


def encode_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the byte strings between consecutive `bounds`, returning the indices and the dictionary."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


class Words:
    """A batch of UTF-8 texts split into words, which are indexed consecutively across the batch.

    Text `t` spans the word indices `first[t]:first[t + 1]`. Word `w` is `vocabulary[code[w]]`.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._data = data[1:]
        self._start = word_bounds[0::2]
        self._end = word_bounds[1::2]
        self._text_start = offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self._start, self._text_start)
        self.counts = np.diff(self.first)
        self.code, self.vocabulary = encode_tokens(
            data[in_word], offsets(self._end - self._start)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(offsets(values)[self.first])

    def byte_spans(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of a text's words, relative to that text."""
        words = slice(self.first[text_index], self.first[text_index + 1])
        return (
            self._start[words] - self._text_start[text_index],
            self._end[words] - self._text_start[text_index],
        )

    def line_bounds(self) -> np.ndarray:
        """Return the index of the first word of each non-blank line, followed by the total word count."""
        return np.union1d(
            self.first, np.searchsorted(self._start, np.flatnonzero(self._data == 0x0A))
        )


class SpanHashes:
    """Polynomial rolling hash that uses prefix sums to compute the 64-bit hash of any word span in constant time."""

    def __init__(self, words: Words, normalise: Callable[[bytes], bytes]) -> None:
        normalised_vocabulary = map(normalise, as_list(words.vocabulary))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalised_vocabulary), np.uint64
        )[words.code]
        powers = np.full(len(word_hashes), GOLDEN_RATIO).cumprod()
        self._inverse_powers = np.full(
            len(word_hashes) + 1, _INVERSE_GOLDEN_RATIO
        ).cumprod()
        self._sums = offsets(word_hashes * powers, np.uint64)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hash of each word span from `start` (inclusive) to `end` (exclusive)."""
        return splitmix64(
            (self._sums[end] - self._sums[start]) * self._inverse_powers[start]
        ).view(np.int64)
