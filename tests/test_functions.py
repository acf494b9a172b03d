"""Unit tests for column functions. All malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.files import NULL_TOKENS
from tripmart.functions import clock, geo, riders, values
from tripmart.functions.csv_text import split_fields, split_lines
from tripmart.sources.literal import create_literal_df


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_cases(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_missing_values_are_matched_exactly(spark):
    assert set(values.MISSING_TOKENS) == NULL_TOKENS
    missing = dict.fromkeys([None, *NULL_TOKENS], True)
    assert_cases(
        spark,
        values.is_missing,
        missing | dict.fromkeys([" ", "Null", " NA", "\\N", "0"], False),
    )


def test_read_double(spark):
    valid = {"72": 72.0, " -41.25 ": -41.25, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        ".",
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "12,5",
        "1.2.3",
        "7 41",
        "٧",
    ]
    invalid.append("9" * 400)
    assert_cases(spark, values.read_double, valid | dict.fromkeys(invalid))


def test_read_integer_truncates_and_preserves_integer_precision(spark):
    valid = {
        "72.0": 72,
        "72.9": 72,
        "-72.9": -72,
        " 09 ": 9,
        "-.5": 0,
        "1.25e2": 125,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        str(2**63),
        "1e19",
        "",
        "-",
        ".",
        "1d",
        "1L",
        "abc",
        "72.x",
        "1e999999999",
    ]
    assert_cases(spark, values.read_integer, valid | dict.fromkeys(invalid))
    assert_cases(
        spark,
        lambda text: values.read_integer(text, "int"),
        {"2147483647.9": 2**31 - 1, "2147483648": None},
    )


def test_read_integer_parses_scientific_notation_without_rounding(spark):
    large_values = {
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
    }
    assert_cases(
        spark,
        values.read_integer,
        large_values
        | {"-1.99e0": -1, "1e-999999999": 0, "0e999999999": 0, " 5E+1 ": 50},
    )


def test_numeric_parsers_accept_only_space_padding(spark):
    padded = [
        text
        for pad in "\x00\x01\t\n\x7f\xa0"
        for text in (f"72{pad}", f"{pad}72", f" {pad}72", f"72.0{pad}")
    ]
    cases = dict.fromkeys(padded, False) | dict.fromkeys(["72", " 72  ", "+072"], True)
    assert_cases(spark, lambda text: values.read_double(text).isNotNull(), cases)
    assert_cases(spark, lambda text: values.read_integer(text).isNotNull(), cases)
    assert_cases(spark, values.is_number_text, cases)
    assert_cases(spark, values.is_integer_text, cases)


def test_is_integer_text_rejects_floats_and_overflow(spark):
    assert_cases(
        spark,
        values.is_integer_text,
        {"09": True, " -3 ": True, "3.0": False, "1e2": False, str(2**63): False},
    )


def test_year_month(spark):
    invalid = dict.fromkeys(["east-201906.csv", "20196", "+20196"])
    assert_cases(spark, values.year_month, {"201906-trips.zip": 201906} | invalid)


def test_read_clock(spark):
    valid = {
        "2014-09-01 09:05:30.9990": datetime(2014, 9, 1, 9, 5, 30),
        " 9/1/2014  9:05 ": datetime(2014, 9, 1, 9, 5),
        "2014-9-1\t23:59:59": datetime(2014, 9, 1, 23, 59, 59),
        "2/29/2016 0:00:01.5": datetime(2016, 2, 29, 0, 0, 1),
        "2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30),
    }
    invalid = [
        *(
            "",
            "2014-09-01",
            "18:45:02",
            "41871.3472",
            "2014-09-01T09:05:00",
            "2014-09-01 09:05:00Z",
            "9/1/14 9:05",
        ),
        *(
            "2/30/2015 8:10",
            "2019-02-29 07:31:40",
            "0000-01-01 00:00:00",
            "7/4/2014 24:00",
            "2018-08-14 09:61:00",
        ),
        *("2018-08-14 09:01:60", "2018-08-14 9:5", "2018-08-14 09:05.5"),
    ]
    assert_cases(spark, clock.read_clock, valid | dict.fromkeys(invalid))


def test_read_dates(spark):
    expected = date(2014, 9, 1)
    assert_cases(
        spark,
        clock.read_date,
        {"2014-09-01": expected, "9/1/2014": expected, "2/30/2015": None, "2014": None},
    )
    assert_cases(
        spark,
        clock.read_iso_date,
        {"2014-09-01": expected, "2014-9-1": None, "2014-09-01 00:00": None},
    )


def test_add_seconds_ignores_dst_and_clamps_on_overflow(spark):
    def compute_end_time(duration):
        start = clock.to_seconds(F.lit("2016-03-13 01:30:00").cast("timestamp_ntz"))
        return clock.from_seconds(clock.add_seconds(start, duration)).cast("string")

    assert_cases(
        spark,
        compute_end_time,
        {3600: "2016-03-13 02:30:00", 2**63 - 1: "9999-12-31 23:59:59"},
        "bigint",
    )


def test_round_coordinate_matches_numpy(spark):
    degrees = [
        base + step / 10_000 for base in (32, 40, -74) for step in range(0, 10_000, 5)
    ]
    assert (
        apply_column_function(spark, geo.round_coordinate, degrees, "double")
        == np.round(degrees, 3).tolist()
    )
    assert (
        str(apply_column_function(spark, geo.round_coordinate, [-0.0001], "double"))
        == "[0.0]"
    )


def test_distance(spark):
    zero = F.lit(0)
    equator_distances = apply_column_function(
        spark,
        lambda lon: geo.distance_m(zero, zero, zero, lon),
        [0.0, 1.0, 180.0],
        "double",
    )
    assert equator_distances == pytest.approx(
        [0, 111_194.93, np.pi * geo.EARTH_RADIUS_M]
    )


def test_age_brackets_are_right_closed(spark):
    upper_bound_cases = dict(zip(riders.AGE_EDGES[1:], riders.AGE_BRACKETS))
    assert_cases(
        spark,
        riders.age_bracket,
        upper_bound_cases
        | {0: "(-1, 1]", 19: "(18, 25]", -1: None, 1001: None, None: None},
        "int",
    )


def test_split_lines_drops_only_empty_lines(spark):
    assert_cases(spark, split_lines, {"a\r\n\r\n \nb": ["a", " ", "b"], "": []})


FIELDS = st.text(alphabet=' ,"\\aé\U0001f6b2\u2028', max_size=6)
RECORDS = st.lists(st.lists(FIELDS, min_size=2, max_size=5), min_size=20)


@settings(max_examples=8, deadline=None, database=None)
@given(RECORDS, st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
def test_split_fields_round_trips_quoted_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    assert (
        apply_column_function(spark, split_fields, buffer.getvalue().split("\n")[:-1])
        == records
    )
