"""Quartile digests: locality-sensitive text fingerprints based on TLSH (Oliver et al., 2013).

Six byte triplets from each five-byte sliding window are hashed into buckets. The digest records the quartile of
each bucket's count, so it captures the shape of the histogram independently of scale. The layout in hex digits is:

    2    the text length on a logarithmic scale
    2    the first and second quartiles, in sixteenths of the third
    64   the high bit of each bucket's quartile
    64   the low bit of each bucket's quartile
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.arrays import splitmix64, text_slices
from tripmart.llm.frames import utf8_bytes

_BUCKETS = 256
_WINDOW = 5
# Each triplet is the window's last byte plus two of the preceding four, so no triplet is counted in two windows.
_TRIPLET_MASKS = np.array(
    [
        [0xFF << 32 | 0xFF << 8 * second | 0xFF << 8 * first]
        for second in range(4)
        for first in range(second)
    ],
    np.uint64,
)
_TRIPLET_MULTIPLIERS = splitmix64(_TRIPLET_MASKS) | np.uint64(1)
_WINDOWS_PER_BATCH = 1 << 13
_LENGTH_STEP = 1.25

_HEADER_DIGITS = 4
_PLANE_DIGITS = _BUCKETS // 4
# Cost of a bucket that is in the lowest quartile of one digest and the highest quartile of the other.
_OPPOSITE_COST = 6
_LENGTH_COST, _MOST_LENGTH_STEPS = 4, 16
_RATIO_COST, _HIGHEST_RATIO = 2, 15

MAX_DISTANCE = (
    _BUCKETS * _OPPOSITE_COST
    + _LENGTH_COST * _MOST_LENGTH_STEPS
    + 2 * _RATIO_COST * _HIGHEST_RATIO
)
# Mean distance between random digest bodies: of the 16 quartile pairs, 6 differ by one, 4 by two, and 2 are opposite.
EXPECTED_RANDOM_DISTANCE = _BUCKETS * (6 * 1 + 4 * 2 + 2 * _OPPOSITE_COST) // 16


def fingerprint(text: str | Column) -> Column:
    """Compute the digest of the full text as 132 hex digits. Any text is accepted; null is treated as empty."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                digest
                for _, batch in text_slices(texts)
                for digest in _compute_digests(batch)
            ],
            pa.string(),
        )

    return digests(utf8_bytes(text))


def digest_distance(left: str | Column, right: str | Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to `MAX_DISTANCE`, or null if either is null.

    Sums the per-bucket quartile differences, plus penalties for opposite quartiles and for length and ratio mismatches.
    """

    def parse_pair(offset: int | Column, width: int) -> tuple[Column, ...]:
        return tuple(
            F.conv(F.substring(digest, offset + 1, width), 16, 10).cast("long")
            for digest in (left, right)
        )

    def diff(offset: int, width: int) -> Column:
        left_value, right_value = parse_pair(offset, width)
        return F.abs(left_value - right_value)

    def add_bucket_costs(acc: Column, offset: Column) -> Column:
        (left_high, right_high), (left_low, right_low) = parse_pair(
            offset, 8
        ), parse_pair(offset + _PLANE_DIGITS, 8)
        high_differs = left_high.bitwiseXOR(right_high)
        low_differs = left_low.bitwiseXOR(right_low)
        two_apart = high_differs.bitwiseAND(F.bitwise_not(low_differs))
        opposite = high_differs.bitwiseAND(low_differs).bitwiseAND(
            F.bitwise_not(left_high.bitwiseXOR(left_low))
        )
        penalty = (_OPPOSITE_COST - 1) * F.bit_count(opposite)
        return acc + F.bit_count(low_differs) + 2 * F.bit_count(two_apart) + penalty

    base_cost = _LENGTH_COST * F.least(
        diff(0, 2), F.lit(_MOST_LENGTH_STEPS)
    ) + _RATIO_COST * (diff(2, 1) + diff(3, 1))
    offsets = F.lit(list(range(_HEADER_DIGITS, _HEADER_DIGITS + _PLANE_DIGITS, 8)))
    return F.aggregate(offsets, base_cost, add_bucket_costs)


def digest_similarity(left: str | Column, right: str | Column) -> Column:
    """Convert `digest_distance` to a similarity score: 1 for identical digests, decaying to 0.1 for random ones."""
    return F.pow(0.1, digest_distance(left, right) / EXPECTED_RANDOM_DISTANCE)


def _compute_digests(texts: list[bytes]) -> list[str]:
    counts = np.array([_bucket_counts(text) for text in texts])
    quartiles = np.sort(counts, axis=1)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    quartile_codes = sum((counts > quartiles[:, [i]]).view(np.uint8) for i in range(3))
    ratios = np.minimum(
        16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), _HIGHEST_RATIO
    )
    log_lengths = np.log1p([len(text) for text in texts]) // np.log(_LENGTH_STEP)
    header = np.column_stack([log_lengths, 16 * ratios[:, 0] + ratios[:, 1]]).astype(
        np.uint8
    )
    packed = np.hstack(
        [
            header,
            np.packbits(quartile_codes >> 1, axis=1),
            np.packbits(quartile_codes & 1, axis=1),
        ]
    )
    return [digest.tobytes().hex() for digest in packed]


def _bucket_counts(text: bytes) -> np.ndarray:
    """Count the triplets in each bucket. The text is left-padded with zeros so that a window ends at every byte."""
    padded = bytes(_WINDOW - 1) + text + bytes(8 - _WINDOW)
    windows = np.ndarray(len(text), "<u8", padded, strides=(1,))
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOWS_PER_BATCH):
        hashes = windows[start : start + _WINDOWS_PER_BATCH].copy() & _TRIPLET_MASKS
        hashes *= _TRIPLET_MULTIPLIERS
        hashes >>= np.uint64(56)
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=_BUCKETS)
    return counts
