"""Task-local computation of shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap for each MinHash sample. Samples shared by two documents cancel in the
XOR of their bitmaps, so the result reflects only the samples that differ. For similar documents, this is nearly
as accurate as comparing the full MinHash signatures, at a sixteenth of the size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from tripmart.llm.arrays import (
    GOLDEN_RATIO,
    SpanHashes,
    Words,
    offsets,
    expand_ranges,
    splitmix64,
)

_SHINGLES_PER_BATCH = 256
# Prune a pair only if its sketch distance is this many standard deviations above that expected at the threshold.
_MARGIN_STDDEVS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is at
    least `threshold`. Each document has `samples` MinHash samples. All are used in its `sketch_bits`-bit sketch,
    and the leading ones form `bands` bands of `band_samples` each. With the defaults, the LSH false negative rate
    at the threshold is about 1 in 100,000; `miss_probability` gives the rate for other settings.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_samples: int = 7
    samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all sizes positive"
            )
        if (
            self.bands * self.band_samples > self.samples
            or self.sketch_bits < 64
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "the bands must fit into the samples, and sketch_bits must be a multiple of 64"
            )

    @property
    def miss_probability(self) -> float:
        """The probability that two documents exactly at the similarity threshold share no band."""
        return (1 - self.threshold**self.band_samples) ** self.bands

    @property
    def most_differing_bits(self) -> float:
        """The maximum Hamming distance between the sketches of a candidate pair."""
        bits = self.sketch_bits
        jaccard_distance = 1 - self.threshold
        flips = 2 * self.samples * jaccard_distance
        parity_bias = math.exp(-2 * flips / bits)
        sampling_variance = (
            4 * self.samples * self.threshold * jaccard_distance * parity_bias**2
        )
        collision_variance = bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        stddev = math.sqrt(sampling_variance + collision_variance + 1)
        return bits / 2 * (1 - parity_bias) + _MARGIN_STDDEVS * stddev


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than `shingle_words` produces one shingle of all its words. A text without words produces none.
    """
    words = Words(texts)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_ids, starts = expand_ranges(words.first[:-1], counts)
    hashes = SpanHashes(words, bytes.lower).between(starts, starts + widths[text_ids])
    return [
        _sorted_distinct(shingles)
        for shingles in np.split(hashes, offsets(counts)[1:-1])
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def bands_and_sketches(
    sets: Sequence[np.ndarray], config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH band keys and the packed odd sketches, each with one row per shingle set."""
    salts = splitmix64(np.arange(1, config.samples + 1, dtype=np.uint64) * GOLDEN_RATIO)
    permutations = salts.astype(np.uint32) | np.uint32(1)
    signatures = np.full(
        (len(sets), config.samples), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * permutations
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    samples = splitmix64(signatures + salts)

    banded = samples[:, : config.bands * config.band_samples].reshape(
        len(sets), config.bands, -1
    )
    bit_indices = (samples % np.uint64(config.sketch_bits)).view(np.int64)
    parities = [
        np.packbits(np.bincount(indices, minlength=config.sketch_bits) & 1)
        for indices in bit_indices
    ]
    return banded.sum(axis=2).view(np.int64), np.array(parities)


class Tile:
    """Documents compared in one task: all pairs, or only cross-block pairs if there are two distinct `block_ids`.

    Pairs within the same component are already connected and are skipped.
    """

    def __init__(
        self,
        sketches: Sequence[bytes],
        components: Sequence,
        block_ids: np.ndarray,
        config: SimilarityConfig,
    ):
        self._sketches = np.frombuffer(b"".join(sketches), np.uint64).reshape(
            len(sketches), -1
        )
        self._component, self._names = pd.factorize(np.asarray(components, object))
        self._side = (
            block_ids
            if block_ids.min() < block_ids.max()
            else np.arange(len(block_ids))
        )
        self._limit = config.most_differing_bits
        self._threshold = Fraction(str(config.threshold))

    def _plausible_partners(self, member: int) -> np.ndarray:
        """Return the indices of eligible members after `member` whose sketches are within the Hamming limit."""
        later = slice(member + 1, None)
        is_eligible = (self._component[later] != self._component[member]) & (
            self._side[later] != self._side[member]
        )
        candidates = np.flatnonzero(is_eligible) + later.start
        return candidates[
            np.bitwise_count(self._sketches[candidates] ^ self._sketches[member]).sum(
                axis=1
            )
            <= self._limit
        ]

    def suspects(self) -> np.ndarray:
        """Return a boolean mask of the members in at least one pair that passes the sketch filter."""
        is_candidate = np.zeros(len(self._sketches), bool)
        for member in range(len(is_candidate) - 1):
            if len(candidates := self._plausible_partners(member)):
                is_candidate[member] = is_candidate[candidates] = True
        return is_candidate

    def links(self, sets: Sequence[np.ndarray]) -> Iterator[tuple]:
        """Yield edges between components, verified by exact Jaccard similarity on the shingle `sets`.

        Components are merged as edges are found, so there are fewer edges than members.
        """
        codes, uniques = pd.factorize(np.concatenate(sets))
        encoded_sets = np.split(
            codes, offsets([len(shingles) for shingles in sets])[1:-1]
        )
        in_member = np.zeros(len(uniques), bool)
        numerator, denominator = self._threshold.as_integer_ratio()
        for member, shingles in enumerate(encoded_sets[:-1]):
            in_member[shingles] = True
            for candidate in self._plausible_partners(member).tolist():
                src = self._component[member]
                dst = self._component[candidate]
                overlap = (
                    int(np.count_nonzero(in_member[encoded_sets[candidate]]))
                    if src != dst
                    else 0
                )
                if denominator * overlap >= numerator * (
                    len(shingles) + len(encoded_sets[candidate]) - overlap
                ):
                    self._component[self._component == dst] = src
                    yield self._names[src], self._names[dst]
            in_member[shingles] = False
