"""Intermediate results, materialized in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from itertools import count
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmart.folders import ManagedFolder
from tripmart.sinks.partitioned import without_partition_sort

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory from `spark.checkpoint.dir` or the SparkContext's checkpoint directory.

    One must be set except in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripmart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique temporary path in the shared directory."""
    return ManagedFolder(spark, get_shared_dir(spark), purpose).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving its partitions and their row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A per-job scratch directory for intermediate tables, deleted on exit when used as a context manager.

    Unlike a checkpoint, a table written to storage has a known size. Spark therefore broadcasts it in
    a join only if it is under the broadcast threshold, and shuffles it otherwise.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, get_shared_dir(spark), purpose)
        self._numbers = count()

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `df` as Parquet and read it back. Filters on `partition_by` can then use partition pruning."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        with without_partition_sort(df.sparkSession) if partition_by else nullcontext():
            df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Save `df` with `Workspace.save`, leaving its files in the shared directory for downstream DataFrames to read."""
    return Workspace(df.sparkSession, purpose).save(df)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
