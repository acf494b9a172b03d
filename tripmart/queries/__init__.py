"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries apply the library's operators and jobs to the tables defined in `tripmart.sources.tables`. A query
that runs a job assigns it a new output folder under the shared folder and returns the job's output.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "files",
    "loads",
    "cleaning",
    "marts",
    "stored_marts",
    "quality",
    "ridership",
    "stations",
    "fleet",
    "network",
    "streams",
    "estimates",
    "predictions",
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL from the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
