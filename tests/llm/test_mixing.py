"""Test source mixing against iterative budget redistribution, and check the stream order."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import internal_columns_preserved, with_internal_columns
from tests.support.compare import assert_same_rows
from tripmart.llm.mixing import cyclic_weights, build_mixed_stream, plan_mix
from tripmart.sources.literal import create_literal_df

DOCS = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"
MAX_DOC_SIZE = 40
WEIGHT_BY_SOURCE = {"hot": 1.0, "big": 2.0, "mid": 2.5, "tiny": 3.0, None: 0.5}


def reference_targets(sizes, weights, budget, epochs):
    capped = {}
    while True:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: capped.get(source, scale * weights[source]) for source in sizes
        }
        newly_capped = {
            source: epochs * size
            for source, size in sizes.items()
            if targets[source] > epochs * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(list(WEIGHT_BY_SOURCE), [40, 28, 20, 2, 10], k=3_000)
    return [
        (doc_id, source, rng.randint(0, MAX_DOC_SIZE))
        for doc_id, source in enumerate(sources)
    ]


def build_mix_plan(spark, rows, weights=tuple(WEIGHT_BY_SOURCE.items()), **options):
    docs = with_internal_columns(create_literal_df(spark, rows, DOCS)).withColumn(
        "target", F.lit("replaced")
    )
    return plan_mix(
        docs,
        create_literal_df(spark, weights, WEIGHTS),
        **{"budget_share": 1.5, "max_epochs": 2, **options},
    )


def test_every_stream_prefix_follows_target_proportions(spark, rows, many_tasks):
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    budget = 1.5 * sizes.total()
    targets = reference_targets(sizes, WEIGHT_BY_SOURCE, budget, epochs=2)
    stream = build_mixed_stream(build_mix_plan(spark, rows)).collect()
    assert {row.source: row.target for row in stream} == pytest.approx(targets)
    assert {row.source: row.source_size for row in stream} == sizes
    *offsets, end = accumulate((row["size"] for row in stream), initial=0)
    assert [row.offset for row in stream] == offsets and offsets[-1] < budget <= end

    sampled_sizes = Counter()
    occurrences = Counter()
    finish_times = []
    for row in stream:
        assert (
            occurrences[row.doc_id]
            == sampled_sizes[row.source] // sizes[row.source]
            < 2
        )
        sampled_sizes[row.source] += row["size"]
        occurrences[row.doc_id] += 1
        finish_times.append(sampled_sizes[row.source] / row.target)
    assert finish_times == sorted(finish_times)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=MAX_DOC_SIZE)


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, rows):
    def collect_offsets(rows, seed):
        return dict(
            build_mix_plan(spark, rows, seed=seed).select("doc_id", "offsets").collect()
        )

    baseline = collect_offsets(rows, seed=1)
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert (
            baseline
            == collect_offsets(rows[::-1], seed=1)
            != collect_offsets(rows, seed=2)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_handles_edge_cases_and_budget_exceeding_capacity(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 2**40), (2, "a", None)]
    rows += [(3, "empty", 0), (4, "unlisted", 7), (5, "z", 1)]
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("empty", 5.0),
        ("z", 0.0),
        ("z", None),
        ("z", float("nan")),
        ("absent", 9.0),
    ]
    plan = build_mix_plan(spark, rows, weights, budget_share=10).collect()
    assert internal_columns_preserved(plan)
    outcomes = [(2.0 * (2**40 + 10), occurrences) for occurrences in (2, 2, 2, 0)] + [
        (0.0, 0)
    ] * 3
    expected = [(*row, *outcome) for row, outcome in zip(rows, outcomes)]
    assert_same_rows(
        [(*row[:3], row.target, len(row.offsets)) for row in plan], expected
    )
    assert build_mix_plan(spark, []).collect() == []


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = create_literal_df(
        spark,
        [(name,) for name in ("😀", "b", None, "B", "\uff21", "b", "")],
        "source string",
    )
    weights = dict(cyclic_weights(sources, (3, 1, 2)).collect())
    assert weights == {"": 3, "B": 1, "b": 2, "\uff21": 3, "😀": 1, None: 2}
