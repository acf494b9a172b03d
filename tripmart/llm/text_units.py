"""Split texts into units for duplicate detection, and remove duplicate spans from texts.

Positions are word offsets. A *window* is any span of `passage_words` words, and its *anchor* is its minimum
n-gram hash, so identical windows have the same anchor regardless of position. A *paragraph* is a run of
consecutive windows that share an anchor: a content-defined chunk whose boundaries do not depend on line breaks.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tripmart.llm.arrays import SpanHashes, Words, expand_ranges

_ANCHOR_WORDS = 10


class TextUnits(NamedTuple):
    """Word spans, each with its source text index, its offsets in that text and two hashes identifying its content."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


class TextUnitSplitter:
    """Split a batch of texts into units. Hashes ignore case, Unicode form and whitespace between words."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._words = Words(texts)
        self._hashes = SpanHashes(self._words, _normalise)

    def lines(self, min_words: int) -> TextUnits:
        """Return the lines with at least `min_words` words."""
        bounds = self._words.line_bounds()
        is_long_enough = np.diff(bounds) >= min_words
        start = bounds[:-1][is_long_enough]
        end = bounds[1:][is_long_enough]
        return self._units(start, end, self._hashes.between(start, (start + end) // 2))

    def paragraphs(self, passage_words: int) -> TextUnits:
        """Return the content-defined paragraphs. They overlap, and every window belongs to exactly one."""
        _, start = expand_ranges(
            self._words.first[:-1],
            np.maximum(self._words.counts - passage_words + 1, 0),
        )
        ngram_hashes, min_hashes = self._anchors(passage_words)
        anchor = min_hashes[start]
        is_last = np.ones(len(start), bool)
        is_last[:-1] = (
            (np.diff(start) > 1)
            | (anchor[1:] != anchor[:-1])
            | (ngram_hashes[start] == anchor)[:-1]
        )
        return self._units(
            start[np.roll(is_last, 1)], start[is_last] + passage_words, anchor[is_last]
        )

    def windows(
        self,
        text_indices: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        passage_words: int,
    ) -> TextUnits:
        """Return every sliding window in the given paragraphs."""
        _, window_start = expand_ranges(
            self._words.first[text_indices] + start, end - start - passage_words + 1
        )
        return self._units(
            window_start,
            window_start + passage_words,
            self._anchors(passage_words)[1][window_start],
        )

    def _anchors(self, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hashes and window anchors, both indexed by start position."""
        ngram_size = min(_ANCHOR_WORDS, passage_words)
        start = np.arange(max(len(self._words.code) - ngram_size + 1, 0))
        min_hashes = ngram_hashes = self._hashes.between(start, start + ngram_size)
        width = 1
        target_width = passage_words - ngram_size + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return ngram_hashes, min_hashes

    def _units(
        self, start: np.ndarray, end: np.ndarray, anchor: np.ndarray
    ) -> TextUnits:
        text_indices = self._words.text_of(start)
        relative_start, relative_end = (
            (position - self._words.first[text_indices]).astype(np.int32)
            for position in (start, end)
        )
        return TextUnits(
            text_indices,
            relative_start,
            relative_end,
            anchor,
            self._hashes.between(start, end),
        )


def _normalise(word: bytes) -> bytes:
    if word.isascii():
        return word.lower()
    return (
        unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold().encode()
    )


def merge_ranges(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent ranges. The input must be sorted by start."""
    max_end = np.maximum.accumulate(end)
    is_first = np.ones(len(start), bool)
    is_first[1:] = start[1:] > max_end[:-1]
    return list(zip(start[is_first].tolist(), max_end[np.roll(is_first, -1)].tolist()))


def remove_word_ranges(
    text: bytes,
    word_start: np.ndarray,
    word_end: np.ndarray,
    word_ranges: Sequence[tuple[int, int]],
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text without `word_ranges`, and the removed spans as code point offsets into the original.

    Whitespace is kept on whichever side of a range has more line breaks, so the surrounding lines are neither
    joined nor spaced further apart. At the start and end of the text, the outer whitespace is kept.
    """
    kept_segments, removed_spans = [], []
    byte_offset = char_offset = 0
    for start_index, end_index in word_ranges:
        start = word_start[start_index]
        end = word_end[end_index - 1]
        previous_end = word_end[start_index - 1] if start_index else start
        next_start = word_start[end_index] if end_index < len(word_start) else end
        if start_index and (
            next_start == end
            or text.count(b"\n", end, next_start)
            > text.count(b"\n", previous_end, start)
        ):
            start = previous_end
        else:
            end = next_start
        kept_segments.append(text[byte_offset:start].decode(errors="replace"))
        span_start = char_offset + len(kept_segments[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode(errors="replace"))
        removed_spans.append((span_start, char_offset))
    return (
        "".join(kept_segments) + text[byte_offset:].decode(errors="replace"),
        removed_spans,
    )
