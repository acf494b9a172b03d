"""Parsing and arithmetic for local (wall-clock) timestamps.

Trip timestamps have no time zone, so these functions use only `timestamp_ntz`, dates and epoch seconds.
Results are unaffected by the session time zone or daylight saving time.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# 9999-12-31 23:59:59, the latest timestamp the supported formats can represent.
_MAX_EPOCH_SECONDS = 253_402_300_799
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_YEAR = r"((?!0000)\d{4})"
_YEAR_FIRST = rf"{_YEAR}-(\d\d?)-(\d\d?)"
_MONTH_FIRST = rf"(\d\d?)/(\d\d?)/{_YEAR}"
_TIME_OF_DAY = r"(\d\d?:\d\d)(?:(:\d\d)(?:\.\d+)?)?"
_TIMESTAMP_PATTERN = rf"\A *(?:{_YEAR_FIRST}|{_MONTH_FIRST})\s+{_TIME_OF_DAY} *\z"
_DATE_PATTERN = rf"\A *(?:{_YEAR_FIRST}|{_MONTH_FIRST}) *\z"
_CATCH_ALL_PATTERN = r"|(?s:.+)"
_ISO_TIMESTAMP_PATTERN = r"\A[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"


def read_clock(text: Column, date_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp like `2014-09-01 09:05:30.123` or `9/1/2014 9:05`, truncated to seconds; null if invalid.

    The common ISO format is cast directly. Otherwise, a single regex replacement reorders the fields to ISO
    and blanks non-matching strings. `date_formats` lists Spark date patterns, such as `d.M.yyyy`, to try first.
    """
    if date_formats:
        date_text, time_text = split_timestamp(text)
        date = F.coalesce(
            *(F.try_to_date(date_text, pattern) for pattern in date_formats)
        )
        text = F.coalesce(F.concat(date.cast("string"), F.lit(" "), time_text), text)
    reordered = F.regexp_replace(
        text, _TIMESTAMP_PATTERN + _CATCH_ALL_PATTERN, "$1$6-$2$4-$3$5 $7$8"
    )
    iso_text = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.substring_index(text, ".", 1)
    ).otherwise(reordered)
    return iso_text.try_cast("timestamp_ntz")


def read_date(text: Column) -> Column:
    """Parse a `yyyy-M-d` or `M/d/yyyy` date, returning null if invalid."""
    return F.regexp_replace(
        text, _DATE_PATTERN + _CATCH_ALL_PATTERN, "$1$6-$2$4-$3$5"
    ).try_cast("date")


def read_iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, the only format used in marts, returning null if invalid."""
    return F.when(text.rlike(rf"\A *{_YEAR}-\d\d-\d\d *\z"), text.try_cast("date"))


def split_timestamp(text: Column) -> tuple[Column, Column]:
    """Split a timestamp string into date and time strings. Missing parts are null."""
    tokens = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    return F.get(tokens, 0), F.get(tokens, 1)


def to_seconds(ts: Column) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01, without time zone conversion."""
    return (ts - F.expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a local timestamp. Inverse of `to_seconds`."""
    return F.expr(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def add_seconds(seconds: Column, duration: Column) -> Column:
    """Return `seconds + duration`, capped at the end of year 9999 so extreme durations cannot overflow."""
    return F.least(F.try_add(seconds, duration), F.lit(_MAX_EPOCH_SECONDS))


def floor_seconds(seconds: Column, interval_seconds: int) -> Column:
    """Round `seconds` down to a multiple of `interval_seconds`."""
    return seconds - F.pmod(seconds, F.lit(interval_seconds))


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Return whether `date` is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def date_to_year_month(date: Column) -> Column:
    """Convert a date to a `YYYYMM` integer."""
    return F.year(date) * 100 + F.month(date)


def to_month_index(year_month: Column) -> Column:
    """Convert `YYYYMM` to months since year 0 for month arithmetic; null if the month is not 01 to 12."""
    month = year_month % 100
    return F.when(
        month.between(1, 12), (F.floor(year_month / 100) * 12 + month - 1).cast("int")
    )


def from_month_index(month_index: Column) -> Column:
    """Convert a month index to `YYYYMM`. Inverse of `to_month_index`."""
    return (F.floor(month_index / 12) * 100 + month_index % 12 + 1).cast("int")
