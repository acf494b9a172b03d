"""Load the seven marts from yearly folders of trip files or from staged trips.

Rows are read and parsed once into a Parquet table in the shared folder. The marts are then built concurrently,
each reading only the columns it needs; the time and rider marts share one scan with the control totals.
Each mart overwrites the years being loaded, so the load is idempotent.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import marts, profiling
from tripmart.operators.cleaning import (
    DEFAULT_RULES,
    TYPED_NAMES,
    CleaningRules,
    finalize_trips,
    parse_trips,
)
from tripmart.operators.mart_checks import control_totals
from tripmart.operators.tally import hours, get_rider_aggregates, preaggregate_trips
from tripmart.schemas import FILE_KEY, TRIP_FIELDS, TRIP_KEY
from tripmart.sinks.mart_store import FINAL_STATIONS_MART, MartStore
from tripmart.sinks.table import Table
from tripmart.sources.landing import (
    NAME_PATTERN,
    read_landing_folder,
    require_trip_files,
    select_trip_files,
)
from tripmart.sources.trip_files import (
    file_report,
    to_raw_trips,
    read_lines,
    exclude_failed_files,
)
from tripmart.workspace import Workspace, run_concurrently

log = logging.getLogger(__name__)

FILE_REPORT_SCHEMA = (
    "batch_year int, source_file string, status string, row_count bigint, ragged_count bigint, "
    "dropped_count bigint, error string"
)


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the marts keyed by name, and a report with one row per file."""

    marts: dict[str, DataFrame]
    file_report: DataFrame


@dataclass(frozen=True)
class DryRunResult(LoadResult):
    """Result of a dry run, with profiling helpers. Marts are evaluated lazily and report durations in seconds."""

    raw: DataFrame
    trips: DataFrame

    def column_types(self) -> DataFrame:
        """Return the inferred type of each raw field."""
        return profiling.profile_column_types(self.raw, TRIP_FIELDS)

    def first_rows(self) -> DataFrame:
        """Return the five earliest clean trips."""
        return profiling.get_top_n_per_group(self.trips, ["start_ts", *TRIP_KEY])

    def value_counts(
        self, columns: Sequence[str] = ("birth_year", "gender")
    ) -> DataFrame:
        """Rank the values of `columns` in the clean trips by frequency."""
        return profiling.rank_values_by_frequency(self.trips, columns)

    def null_counts(self, mart: str | None = None) -> DataFrame:
        """Count nulls per column in the given mart, or in the raw trips by default."""
        return profiling.count_nulls(self.marts[mart] if mart else self.raw)


def build_marts(
    parsed: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    by_station_id: bool = False,
    in_seconds: bool = False,
    tally: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the six yearly marts from parsed trips. With `by_station_id`, departures are grouped without coordinates.

    If `tally`, the materialized pre-aggregation of the same rows, is given, the daily, hourly and rider marts
    read it instead of the trips.
    """
    trips = finalize_trips(parsed, rules)
    is_preaggregated = tally is not None
    by_time, by_rider, all_rows = (
        (hours(tally), get_rider_aggregates(tally), tally)
        if is_preaggregated
        else (trips, trips, parsed)
    )
    if by_station_id:
        departures = {"start_station_daily": marts.start_station_daily(trips)}
    else:
        departures = {"start_station_daily_geo": marts.start_station_daily_geo(trips)}
    return {
        "trips_daily": marts.trips_daily(
            by_time, in_seconds=in_seconds, tallied=is_preaggregated
        ),
        "trips_hourly": marts.trips_hourly(
            by_time, in_seconds=in_seconds, tallied=is_preaggregated
        ),
        "rider_demographics": marts.rider_demographics(
            by_rider, all_rows, tallied=is_preaggregated
        ),
        "stations_by_year": marts.stations_by_year(trips),
        **departures,
        "bike_summary": marts.bike_summary(trips, in_seconds=in_seconds),
    }


def load_folder(
    spark: SparkSession,
    raw_folder: str,
    out_folder: str,
    years: Iterable[int],
    rules: CleaningRules = DEFAULT_RULES,
    *,
    name_pattern: str = NAME_PATTERN,
    allow_empty_years: bool = False,
    **options,
) -> LoadResult:
    """Load `<raw_folder>/<year>/` for each of `years` into the marts under `out_folder`.

    `rules` sets the reference year for ages and the handling of missing end stations. Unless `allow_empty_years`,
    nothing is written if a year's folder has files but no trip files, or if a previously loaded year has no files.
    Remaining options are passed to `load_files`.
    """
    years = list(years)
    landing = read_landing_folder(spark, raw_folder, years)
    if not allow_empty_years:
        existing_daily = MartStore(spark, out_folder).table("trips_daily").read(years)
        require_trip_files(landing, name_pattern, collect_batch_years(existing_daily))
    return load_files(
        landing, out_folder, years, rules, name_pattern=name_pattern, **options
    )


def load_files(
    landing: DataFrame,
    out_folder: str,
    years: Iterable[int],
    rules: CleaningRules = DEFAULT_RULES,
    *,
    name_pattern: str = NAME_PATTERN,
    by_station_id: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Load the trip files for `years` from a DataFrame of landed files into CSV marts under `out_folder`.

    Unreadable files are skipped entirely and listed in the `file_report` table, which also records rows read
    and dropped per file. With `dry_run`, nothing is written and a `DryRunResult` is returned.
    """
    spark, years = landing.sparkSession, list(years)
    files = select_trip_files(landing, years, name_pattern)
    if dry_run:
        lines = read_lines(files)
        parsed_lines = parse_trips(lines, rules)
        parsed = parsed_lines.filter("is_row")
        lazy_marts = build_marts(
            parsed, rules, by_station_id=by_station_id, in_seconds=True
        )
        return DryRunResult(
            lazy_marts,
            build_file_report(parsed_lines),
            to_raw_trips(lines),
            finalize_trips(parsed, rules),
        )

    store = MartStore(spark, out_folder)
    report = Table(
        spark, f"{out_folder}/file_report", FILE_REPORT_SCHEMA, "csv", "batch_year"
    )
    with Workspace(spark, "load") as workspace:
        parsed_lines, parsed = ingest_trip_files(files, workspace, rules)
        yearly_mart_names, _ = run_concurrently(
            spark,
            [
                partial(
                    store_marts,
                    parsed,
                    store,
                    years,
                    rules,
                    by_station_id=by_station_id,
                ),
                partial(
                    _write_file_report, report, build_file_report(parsed_lines), years
                ),
            ],
        )
    return LoadResult(
        {name: store.read(name) for name in (*yearly_mart_names, FINAL_STATIONS_MART)},
        report.read(years),
    )


def load_trips(
    raw: DataFrame,
    store: MartStore,
    years: Sequence[int],
    rules: CleaningRules = DEFAULT_RULES,
    *,
    rebuild_stations: bool = True,
) -> None:
    """Overwrite `years` in the marts from the staged trips in `raw`. Years without staged trips are cleared."""
    with Workspace(raw.sparkSession, "load") as workspace:
        parsed = stage_parsed_trips(
            parse_trips(raw.filter(F.col("batch_year").isin(list(years))), rules),
            workspace,
        )
        store_marts(parsed, store, years, rules, rebuild_stations=rebuild_stations)


def store_marts(
    parsed: DataFrame,
    store: MartStore,
    years: Sequence[int],
    rules: CleaningRules = DEFAULT_RULES,
    *,
    by_station_id: bool = False,
    rebuild_stations: bool = True,
) -> list[str]:
    """Overwrite `years` in the marts and control totals from `parsed`, and return the yearly mart names."""
    with Workspace(store.spark, "tally") as workspace:
        preaggregated = workspace.save(preaggregate_trips(parsed, rules))
        yearly_marts = build_marts(
            parsed, rules, by_station_id=by_station_id, tally=preaggregated
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    store.replace_years,
                    yearly_marts,
                    years,
                    then_rebuild_stations=rebuild_stations,
                ),
                partial(
                    store.control_totals.replace,
                    control_totals(get_rider_aggregates(preaggregated), tallied=True),
                    years,
                ),
            ],
        )
    return list(yearly_marts)


def ingest_trip_files(
    files: DataFrame, workspace: Workspace, rules: CleaningRules
) -> tuple[DataFrame, DataFrame]:
    """Unzip, parse and stage trip files in one pass. Return all lines, and the data rows of the readable files."""
    lines = stage_parsed_trips(
        parse_trips(read_lines(files, workspace, check_first=False), rules), workspace
    )
    return lines, exclude_failed_files(lines, workspace)


def stage_parsed_trips(parsed: DataFrame, workspace: Workspace) -> DataFrame:
    """Stage parsed rows. No mart reads `stop_time`, the largest column, so only its null status is preserved.

    Raises if a typed field of a clean row is null, since mart keys and aggregates assume non-null values.
    """
    observation = Observation()
    null_count_exprs = (
        F.count_if(F.col("is_clean") & F.isnull(name)).alias(name)
        for name in TYPED_NAMES.values()
    )
    pruned = parsed.drop("digest", "header").withColumn(
        "stop_time", F.left("stop_time", F.lit(0))
    )
    staged = workspace.save(pruned.observe(observation, *null_count_exprs))
    if null_counts := {name: count for name, count in observation.get.items() if count}:
        raise ValueError(f"clean trips hold nulls: {null_counts}")
    return staged


def collect_batch_years(df: DataFrame) -> list[int]:
    """Return the distinct `batch_year` values in ascending order."""
    return sorted(
        row.batch_year for row in df.select("batch_year").distinct().collect()
    )


def build_file_report(parsed_lines: DataFrame) -> DataFrame:
    """Summarize parsed lines into a per-file report matching `FILE_REPORT_SCHEMA`."""
    return file_report(
        parsed_lines, by=FILE_KEY, dropped_count=F.col("is_row") & ~F.col("is_clean")
    ).drop("path")


def _write_file_report(table: Table, report: DataFrame, years: Sequence[int]) -> None:
    table.replace(report, years)
    skipped_count = table.read(years).filter(F.col("error").isNotNull()).count()
    if skipped_count:
        log.warning(
            "skipped %d unreadable files; they are named in %s",
            skipped_count,
            table.path,
        )
