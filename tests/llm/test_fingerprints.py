"""Test quartile digests against a byte-by-byte reference implementation."""

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.corpora import (
    replace_words,
    internal_columns_preserved,
    edge_case_rows,
    random_text,
    with_internal_columns,
)
from tripmart.llm import fingerprints
from tripmart.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from tripmart.sources.literal import create_literal_df


def reference_digest(text):
    data = (text or "").encode()
    padded, counts = bytes(4) + data, [0] * 256
    masks = fingerprints._TRIPLET_MASKS.ravel()
    multipliers = fingerprints._TRIPLET_MULTIPLIERS.ravel()
    multiplier_by_mask = dict(zip(masks.tolist(), multipliers.tolist()))
    for i, j in combinations(range(4), 2):
        multiplier = multiplier_by_mask[
            sum(255 << 8 * position for position in (i, j, 4))
        ]
        for first_byte, second_byte, last_byte in zip(padded[i:], padded[j:], data):
            counts[
                (first_byte << 8 * i | second_byte << 8 * j | last_byte << 32)
                * multiplier
                % 2**64
                >> 56
            ] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    levels = [sum(count > quartile for quartile in quartiles) for count in counts]
    ratios = "".join(
        f"{min(16 * quartile // max(quartiles[2], 1), 15):x}"
        for quartile in quartiles[:2]
    )
    bit_planes = (
        int("".join(str(level >> bit & 1) for level in levels), 2) for bit in (1, 0)
    )
    return f"{int(math.log(len(data) + 1, 1.25)):02x}{ratios}" + "".join(
        f"{plane:064x}" for plane in bit_planes
    )


def reference_distance(left, right):
    def decode_levels(digest):
        high = int(digest[4:68], 16)
        low = int(digest[68:], 16)
        return [2 * (high >> bucket & 1) + (low >> bucket & 1) for bucket in range(256)]

    length_diff, *ratio_diffs = (
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((0, 2), (2, 3), (3, 4))
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_levels(left), decode_levels(right))
    )
    return 4 * min(length_diff, 16) + 2 * sum(ratio_diffs) + body_distance


def test_fingerprint_matches_reference_on_full_text(odd_docs, no_docs):
    rows = (
        with_internal_columns(odd_docs)
        .withColumn("fingerprint", fingerprint("text"))
        .collect()
    )
    assert sorted(row.fingerprint for row in rows) == sorted(
        reference_digest(text) for _, text in edge_case_rows()
    )
    assert internal_columns_preserved(rows)
    assert no_docs.select(fingerprint("text")).collect() == []


def test_digest_distance_is_exact_and_bounded(spark):
    rng = random.Random(0)
    pairs = [(rng.randbytes(66).hex(), rng.randbytes(66).hex()) for _ in range(50)]
    edge_cases = [("0" * 132, "f" * 132), ("a" * 132, "a" * 132), ("a" * 132, None)]
    df = create_literal_df(spark, pairs + edge_cases, "a string, b string")
    distances = [row[0] for row in df.select(digest_distance("a", "b")).collect()]
    assert distances == [
        *(reference_distance(*pair) for pair in pairs),
        MAX_DISTANCE,
        0,
        None,
    ]


def test_similarity_decreases_with_more_edits(spark):
    text = random_text("one", 600)
    other = random_text("other", 600)
    versions = [
        text,
        replace_words(text, [300]),
        text[:3_400] + other[3_400:],
        text[:2_000] + other[2_000:],
        other,
    ]
    versions.append(other.upper())
    df = create_literal_df(spark, [(version,) for version in versions], "text string")
    digests_df = df.select(
        fingerprint("text").alias("own"),
        F.lit(reference_digest(text)).alias("original"),
    )
    scores = [
        row[0]
        for row in digests_df.select(digest_similarity("own", "original")).collect()
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert (
        scores[0] == 1 and scores[1] > 0.8 and scores[-2] < 0.5 and 0 < scores[-1] < 0.3
    )
