"""Test chunked operators against reference implementations on skewed data, where one key has about half the rows."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tripmart.operators.ordering import (
    build_range_chunk_id,
    fill_gaps,
    with_preceding_aggregates,
    with_row_number,
    with_previous_row,
)
from tripmart.operators.quantiles import MEDIAN, compute_exact_quantiles
from tripmart.operators.rides import find_overlapping_rides, with_ride_times
from tripmart.schemas import TRIP_KEY, TRIP_KEY_SCHEMA
from tripmart.sources.literal import create_literal_df

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def events(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0] * 8 + list(range(8))), time, rng.choice([None, *range(-5, 9)]))
        for time in rng.sample(range(-2000, 2000), 600)
    ]
    return create_literal_df(spark, rows, "key int, time bigint, amount bigint")


def in_time():
    return Window.partitionBy("key").orderBy("time")


@pytest.mark.parametrize("chunk_width", [1, 100, 10_000])
def test_preceding_aggregates_match_unchunked_window(events, chunk_width):
    amount = F.col("amount")
    chunk_id = F.floor(F.col("time") / chunk_width)
    preceding_window = in_time().rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_preceding_aggregates(
            events,
            ["key"],
            ["time"],
            chunk_id,
            sums={"total": amount},
            maxima={"most": amount},
        ),
        events.select(
            "*",
            F.coalesce(F.sum(amount).over(preceding_window), F.lit(0)),
            F.max(amount).over(preceding_window),
        ),
    )


@pytest.mark.parametrize("chunk_width", [1, 100, 10_000])
def test_with_previous_row_matches_lag(events, chunk_width):
    assert_same_rows(
        with_previous_row(
            events, ["key"], ["time"], F.floor(F.col("time") / chunk_width), ["amount"]
        ),
        events.select("*", F.lag(F.struct("amount")).over(in_time())),
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit(0))
    totals = with_preceding_aggregates(
        df, ["key"], ["id"], F.floor(F.col("id") / 50), sums={"before": F.lit(1)}
    )
    partition_sizes = (
        totals.filter("before = id")
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in partition_sizes) == 20_000
    assert max(row_count for _, row_count in partition_sizes) < 4_000


@pytest.mark.parametrize("within", [[], ["key"], ["amount"]])
def test_with_row_number_matches_window_row_number(events, within):
    expected = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("time")))
    assert_same_rows(
        with_row_number(events, [F.desc("time")], within), events.select(expected, "*")
    )


def test_fill_gaps(spark):
    df = create_literal_df(
        spark, [(1, 5, "a"), (3, 7, "b")], "step int, amount int, note string"
    )
    assert_same_rows(
        fill_gaps(df, "step", ["amount"]), [(1, 5, "a"), (2, 0, None), (3, 7, "b")]
    )


def test_exact_quantiles_match_sort_based_reference(events):
    df = events.select("amount", (F.floor(F.col("time") / 40) * 9_000).alias("value"))
    probabilities = {
        "low": Fraction(1, 100),
        "median": MEDIAN,
        "high": Fraction(9, 10),
        "most": Fraction(1),
    }
    rows = collect_rows(df)
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        quantiles = (
            values[math.ceil(p * len(values)) - 1] for p in probabilities.values()
        )
        expected.append((key, len(values), sum(values) / len(values), *quantiles))
    assert_same_rows(
        compute_exact_quantiles(df, ["amount"], "value", probabilities), expected
    )


def test_skewed_bike_rides_are_split_across_chunks_and_overlaps_are_detected(spark):
    rng = random.Random(2)
    base_time = datetime(2019, 6, 3)
    start_offsets = [(7, rng.randrange(3_600)) for _ in range(1_000)]
    start_offsets += [(rng.randrange(50), rng.randrange(10**7)) for _ in range(2_000)]
    trips = sorted(
        {
            (bike_id, base_time + timedelta(seconds=offset), rng.randint(1, 9), 1, 2)
            for bike_id, offset in start_offsets
        }
    )
    rides = with_ride_times(create_literal_df(spark, trips, TRIP_KEY_SCHEMA))
    chunk_ids = [
        row[0]
        for row in rides.filter("bike_id = 7")
        .select(build_range_chunk_id(rides, TRIP_KEY))
        .collect()
    ]
    assert (
        chunk_ids == sorted(chunk_ids)
        and len(set(chunk_ids)) > 12
        and max(Counter(chunk_ids).values()) < 300
    )

    expected = []
    for i, (bike_id, start_time, *rest) in enumerate(trips):
        previous_ends = [
            other[1] + timedelta(seconds=other[2])
            for other in trips[:i]
            if other[0] == bike_id
        ]
        if overlapping_ends := [end for end in previous_ends if end > start_time]:
            expected.append(
                (
                    bike_id,
                    start_time,
                    *rest,
                    len(overlapping_ends),
                    max(overlapping_ends),
                )
            )
    assert_same_rows(find_overlapping_rides(rides), expected)
