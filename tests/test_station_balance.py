"""Tests for the daily station balance: shuffle behaviour and edge-case rides."""

import re
from datetime import date

from tests.support.compare import assert_same_rows
from tripmart.operators.rides import compute_station_daily_balance
from tripmart.sources.literal import create_literal_df

RIDES_SCHEMA = (
    "begins bigint, ends bigint, start_station_id bigint, end_station_id bigint"
)


def test_plan_shuffles_once_and_aggregates_events_before_sorting(spark, capsys):
    compute_station_daily_balance(
        create_literal_df(spark, [(0, 60, 1, 2), (5, 70, 2, 1)], RIDES_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert re.search(r"Sort .*HashAggregate\(keys=\[[^]]*second", plan, re.DOTALL)


def test_balance_handles_simultaneous_overnight_and_incomplete_rides(spark, many_tasks):
    simultaneous = [(10, 20, 1, 2), (10, 20, 1, 2), (20, 30, 2, 1)]
    overnight = [(-1, 0, 3, 3)]
    incomplete = [(40, 50, 0, 4), (60, 70, 4, None), (None, None, 5, 0)]
    day = date(1970, 1, 1)
    assert_same_rows(
        compute_station_daily_balance(
            create_literal_df(
                spark, simultaneous + overnight + incomplete, RIDES_SCHEMA
            )
        ),
        [
            (1, day, 2, 1, 2, 0),
            (2, day, 1, 2, 0, 1),
            (3, date(1969, 12, 31), 1, 0, 1, 0),
            (3, day, 0, 1, 0, 1),
            (4, day, 1, 1, 0, 1),
            (5, None, 1, 0, 1, 0),
        ],
    )
    assert compute_station_daily_balance(
        create_literal_df(spark, [], RIDES_SCHEMA)
    ).isEmpty()
