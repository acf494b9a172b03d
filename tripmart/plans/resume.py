"""Resumable multi-year loads with per-year checkpoints."""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame

from tripmart import folders
from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.plans.load import load_trips
from tripmart.sinks.mart_store import MartStore


def get_finished_years(store: MartStore) -> set[int]:
    """Return the years that `load_unfinished_years` has checkpointed as complete."""
    return {
        int(name) for name in folders.list_names(store.spark, _checkpoint_path(store))
    }


def load_unfinished_years(
    raw_df: DataFrame,
    store: MartStore,
    years: Iterable[int],
    rules: CleaningRules = DEFAULT_RULES,
    *,
    years_per_step: int = 1,
) -> list[int]:
    """Load the requested `years` that have no checkpoint and return the years loaded.

    A year is checkpointed only after all its marts are written, and a retry overwrites any partial output.
    A higher `years_per_step` makes better use of a large cluster, but loses more work on interruption.
    """
    pending_years = sorted(set(years) - get_finished_years(store))
    for batch in batched(pending_years, years_per_step):
        load_trips(raw_df, store, batch, rules, rebuild_stations=False)
        for year in batch:
            folders.write_text(store.spark, f"{_checkpoint_path(store)}/{year}")
    store.rebuild_station_list()
    return pending_years


def _checkpoint_path(store: MartStore) -> str:
    return f"{store.folder}/_finished_years"
