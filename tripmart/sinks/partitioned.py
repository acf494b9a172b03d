"""Partitioned writes that avoid buffering all of a task's rows."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Enough for one task to write both clean and rejected trips for more than twenty years of data.
_MAX_CONCURRENT_WRITERS = 48

_lock = Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str | None] = {}


@contextmanager
def without_partition_sort(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, which stream rows to one open file per partition.

    By default, a task first sorts its rows by partition, buffering them uncompressed at many times the input
    size. An open writer buffers at most one compressed row group. A task falls back to sorting its remaining
    rows only if it reaches the writer limit.

    The setting applies per session, not per write, and must not be reset during an unsorted write. Every such
    write must therefore use this context manager, and the last one to exit restores the previous value. A
    session that already enables concurrent writers keeps its own limit.
    """
    with _lock:
        if not _active_write_counts[spark]:
            previous_limit = _previous_settings[spark] = spark.conf.get(
                MAX_CONCURRENT_WRITERS_KEY, None
            )
            if int(previous_limit or 0) <= 0:
                spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                if (previous_limit := _previous_settings.pop(spark)) is None:
                    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
                else:
                    spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, previous_limit)
