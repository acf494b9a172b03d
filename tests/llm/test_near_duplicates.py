"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_words,
    internal_columns_preserved,
    edge_case_rows,
    random_text,
    with_internal_columns,
)
from tests.support.compare import assert_same_rows
from tripmart.llm.components import contract_components, relabel_components
from tripmart.llm.frames import Steps
from tripmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tripmart.llm.odd_sketches import SimilarityConfig, bands_and_sketches, shingle_sets
from tripmart.llm.queries import NEAR_DUPLICATE_CONFIG
from tripmart.sources.literal import create_literal_df


def brute_force_groups(rows, threshold):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    doc_shingles, labels = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, doc_shingles, labels):
        ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(NEAR_DUPLICATE_CONFIG, 6), (SimilarityConfig(), 512)],
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, many_tasks, similarity, block_size
):
    rng = random.Random(5)
    cluster_text = random_text("crowd", 150)
    chain_words = random_text("chain", 900).split()
    pair_text = random_text("pair", 104)
    texts = [
        replace_words(cluster_text, rng.sample(range(150), rng.randint(1, 4)), i)
        for i in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 8)]
    texts += [
        pair_text,
        " ".join(pair_text.split()[:89]),
        " ".join(pair_text.split()[16:]),
    ]
    texts += [cluster_text.replace("a", "A").replace(" ", "\n")] * 40 + [
        random_text(i, 30) for i in range(30)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        documents(spark, rows), similarity, block_size=block_size
    )
    assert_same_rows(groups, brute_force_groups(rows, similarity.threshold))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        near_duplicate_groups(with_internal_columns(odd_docs)),
        brute_force_groups(edge_case_rows(), 0.8),
    )
    assert near_duplicate_groups(no_docs).collect() == []


def test_keeps_exactly_one_row_per_group(odd_docs):
    deduplicated_rows = drop_near_duplicates(with_internal_columns(odd_docs)).collect()
    assert internal_columns_preserved(deduplicated_rows)
    expected_ids = [1, 2, 3, 4, 6, 6, None, 8, 9, 10, 11, -(2**63), 2**63 - 1]
    assert_same_rows(
        [row[:1] for row in deduplicated_rows], [(doc_id,) for doc_id in expected_ids]
    )


def test_finds_chain_and_star_components_across_partitions(spark):
    node_ids = [i.to_bytes(2) for i in range(900)]
    edges = [
        *zip(node_ids[:599], node_ids[1:600]),
        *((node_ids[600], leaf) for leaf in node_ids[601:]),
    ]
    random.Random(0).shuffle(edges)
    nodes = create_literal_df(
        spark, list(enumerate(node_ids)), "number int, component binary"
    )
    with Steps(spark, "test") as workspace:
        contractions = contract_components(
            create_literal_df(spark, edges, "src binary, dst binary").repartition(8),
            workspace,
            200,
        )
        components = [
            row.component
            for row in relabel_components(nodes, contractions)
            .orderBy("number")
            .collect()
        ]
    assert len(contractions) > 1 and components[0] != components[-1]
    assert components == [components[0]] * 600 + [components[-1]] * 300


def test_sketches_and_bands_match_near_duplicates_and_sketches_reject_dissimilar_texts():
    texts = [random_text(i, 204).split() for i in range(500)]

    def sketch_prefixes(n_words):
        doc_shingles = shingle_sets(
            [" ".join(text[:n_words]).encode() for text in texts], 5
        )
        return bands_and_sketches(doc_shingles, NEAR_DUPLICATE_CONFIG)

    (bands, original), (near_bands, near), (_, dissimilar) = (
        sketch_prefixes(204),
        sketch_prefixes(174),
        sketch_prefixes(124),
    )
    near_hamming, dissimilar_hamming = (
        np.bitwise_count(original ^ other).sum(axis=1) for other in (near, dissimilar)
    )
    assert (
        near_hamming.max()
        < NEAR_DUPLICATE_CONFIG.most_differing_bits
        < dissimilar_hamming.min()
    )
    jaccard_estimates = 1 + NEAR_DUPLICATE_CONFIG.sketch_bits / (
        4 * NEAR_DUPLICATE_CONFIG.samples
    ) * np.log(1 - near_hamming / 512)
    assert (
        jaccard_estimates.mean() == pytest.approx(0.85, abs=0.003)
        and jaccard_estimates.std() < 0.02
    )
    assert (bands == near_bands).mean() == pytest.approx(
        0.85**NEAR_DUPLICATE_CONFIG.band_samples, abs=0.015
    )
    assert NEAR_DUPLICATE_CONFIG.miss_probability < 1e-5
