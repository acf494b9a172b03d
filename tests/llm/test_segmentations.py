"""Test sampled segmentations against the SentencePiece decoder and exhaustive enumeration on short texts."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    internal_columns_preserved,
    edge_case_rows,
    random_text,
    with_internal_columns,
)
from tripmart.llm.piece_lattice import PieceModel
from tripmart.llm.queries import PIECE_MODEL, tokenizer_path
from tripmart.llm.segmentations import decode_pieces, sample_segmentations
from tripmart.sources.literal import create_literal_df


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def all_segmentations(processor, text, alpha):
    """Map each segmentation to its probability, with piece probabilities inversely proportional to rank."""
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    pieces = [
        piece
        for piece in range(len(processor))
        if not any(check(piece) for check in special_checks)
    ]
    ranks = {
        piece: rank
        for rank, piece in enumerate(
            sorted(pieces, key=lambda piece: -processor.get_score(piece)), 1
        )
    }
    harmonic_sum = sum(1 / rank for rank in ranks.values())

    def enumerate_paths(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (piece := processor.piece_to_id(suffix[:length])) in ranks:
                yield from ((piece, *tail) for tail in enumerate_paths(suffix[length:]))

    paths = enumerate_paths(processor.normalize(text))
    weights = {
        path: math.prod(ranks[piece] * harmonic_sum for piece in path) ** -alpha
        for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def unigram_model(scores):
    """Serialize a unigram model containing an unknown piece and the given scored pieces as protobuf bytes."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type = 1, 2
    return encode_piece("<unk>", 0, unknown_type) + b"".join(
        encode_piece(*entry, normal_type) for entry in scores.items()
    )


def test_samples_are_distinct_and_decode_to_original_text(
    odd_docs, model_path, library
):
    docs = with_internal_columns(odd_docs).withColumns(
        {"original": F.col("text"), "sample": F.lit("replaced")}
    )
    encoded_df = sample_segmentations(docs, model_path, samples=3)
    rows = encoded_df.withColumn(
        "decoded", decode_pieces("piece_ids", model_path)
    ).collect()
    # Empty texts have one segmentation, and the whitespace-only text has two.
    expected = {
        (doc_id, text): 1 if not text else 2 if text.isspace() else 3
        for doc_id, text in edge_case_rows()
    }
    assert len(rows) == sum(
        map(expected.get, edge_case_rows())
    ) and internal_columns_preserved(rows)
    sampled_paths = defaultdict(set)
    for row in rows:
        assert row.round_trip and row.decoded == (
            library.decode(row.piece_ids) or ""
        ) == (row.original or "")
        sampled_paths[row.doc_id, row.original].add(tuple(row.piece_ids))
    assert {row: len(paths) for row, paths in sampled_paths.items()} == expected


def test_requesting_excess_samples_returns_each_segmentation_once(
    spark, model_path, library
):
    expected = all_segmentations(library, "the  cat", alpha=0.5)
    rows = sample_segmentations(
        documents(spark, [(1, "the  cat")]), model_path, samples=len(expected) + 5
    ).collect()
    assert [row["sample"] for row in rows] == list(range(len(expected)))
    assert {
        tuple(row.piece_ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in rows} == {0}


def test_unigram_paths_match_sentencepiece_with_pieces_spanning_spaces(spark, tmp_path):
    # Synthetic vocabulary for this test.
    scores = {
        "▁": -1.5,
        "a": -2.25,
        "b": -2.5,
        "c": -3.0,
        "▁a": -1.75,
        "ab": -2.75,
        "b▁c": -3.5,
        "▁c": -2.0,
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model(scores))
    processor = SentencePieceProcessor(model_file=str(path))
    text = "ab cab ca"
    paths = processor.nbest_encode(text, nbest_size=512)
    weights = {
        tuple(ids): math.exp(0.5 * sum(map(processor.get_score, ids))) for ids in paths
    }
    expected = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    rows = sample_segmentations(
        documents(spark, [(1, text)]), str(path), samples=len(paths) + 5
    ).collect()
    assert {
        tuple(row.piece_ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(expected)


def test_long_text_without_spaces_is_split_into_short_chunks(
    spark, model_path, library
):
    text = "".join(chr(0x4E00 + i * i % 4_001) for i in range(300_000))
    with open(model_path, "rb") as file:
        boundaries = PieceModel(file.read()).seams(
            np.frombuffer(text.encode(), np.uint8)
        )
    assert (
        np.diff(np.flatnonzero(boundaries), prepend=0, append=len(boundaries)).max()
        < 30
    )
    rows = sample_segmentations(documents(spark, [(1, text)]), model_path).collect()
    assert {library.decode(row.piece_ids) for row in rows} == {text}


def test_distribution_matches_sampling_without_replacement(spark, model_path, library):
    n_trials = 6_000
    expected = all_segmentations(library, "on it", alpha=0.1)
    docs = documents(spark, [(doc_id, "on it") for doc_id in range(n_trials)])
    rows = sample_segmentations(docs, model_path, samples=4, alpha=0.1).collect()
    frequencies, estimates = Counter(), Counter()
    for row in rows:
        frequencies[row["sample"], tuple(row.piece_ids)] += 1 / n_trials
        estimates[tuple(row.piece_ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n_trials
        )
    for path, prob in expected.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for other_path, first_prob in expected.items()
            if other_path != path
        )
        assert (
            frequencies[0, path],
            frequencies[1, path],
            estimates[path],
        ) == pytest.approx((prob, second_prob, prob), abs=0.02)


def test_samples_depend_only_on_seed_and_row(spark, model_path):
    rows = [(doc_id, random_text(doc_id % 2, 40)) for doc_id in range(6)]

    def collect_samples(input_rows, seed=0):
        encoded_df = sample_segmentations(
            documents(spark, input_rows).coalesce(1), model_path, seed=seed
        )
        return {(row.doc_id, row["sample"]): row[2:] for row in encoded_df.collect()}

    baseline = collect_samples(rows)
    assert collect_samples(rows[3:4]) == {
        key: baseline[key] for key in ((3, 0), (3, 1))
    }
    assert (
        baseline[0, 0] != baseline[2, 0] and collect_samples(rows, seed=1) != baseline
    )


def test_handles_edge_case_piece_ids_and_empty_input(spark, no_docs, model_path):
    piece_id_lists = [None, [], [1, 2], [-1], [32_000], [None], [3 + 0xFF]]
    df = create_literal_df(spark, [(ids,) for ids in piece_id_lists], "ids array<int>")
    decoded = [row[0] for row in df.select(decode_pieces("ids", model_path)).collect()]
    assert decoded == [None, "", "", None, None, None, "\ufffd"]
    assert sample_segmentations(no_docs, model_path).collect() == []
    edge_case_df = sample_segmentations(
        documents(spark, [(1, "a▁b"), (2, None)]), model_path, samples=1
    )
    assert [row.round_trip for row in edge_case_df.collect()] == [False, True]
