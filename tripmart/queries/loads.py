"""Queries that run a load or export job and return its output."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import marts, stored_marts
from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules, parse_trips
from tripmart.operators.deliveries import latest_deliveries, replace_files
from tripmart.operators.mart_checks import summarize_marts
from tripmart.operators.tally import preaggregate_trips
from tripmart.plans import staging
from tripmart.plans.extract import (
    aggregate_departures_by_season_and_gender,
    publish_extract,
)
from tripmart.plans.gate import reload_files
from tripmart.plans.load import (
    LoadResult,
    collect_batch_years,
    build_marts,
    load_files,
    load_trips,
    stage_parsed_trips,
)
from tripmart.plans.migration import export_in_stored_layout
from tripmart.plans.reissues import apply_reissues
from tripmart.plans.releases import diff_releases, publish_release
from tripmart.plans.resume import load_unfinished_years
from tripmart.queries.inputs import (
    LOAD_YEARS,
    TRIP_FILE_PATTERN,
    read_clean,
    read_for_parsing,
    read_raw,
)
from tripmart.queries.marts import RIDER_GRID_CTE
from tripmart.queries.shared_sql import (
    STATION_COLUMNS,
    USAGE_AGGREGATES,
    WITH_CLEAN,
    WITH_ENDS,
    cleaning,
)
from tripmart.sinks.mart_store import FINAL_STATIONS_MART, MartStore
from tripmart.sinks.sorted_export import export_sorted, read_with_position
from tripmart.sources.landing import SAMPLE_YEAR
from tripmart.sources.literal import create_literal_df
from tripmart.sources.mart_files import read_mart_folder, read_mart_lines
from tripmart.sources.tables import read_table
from tripmart.workspace import Workspace, generate_temp_path, run_concurrently

_KNOWN_DESTINATIONS = CleaningRules(drop_unknown_destinations=True)

# The staged trips with each reissued file replaced by its latest delivery.
_CURRENT_ROWS = """
    SELECT * FROM main.trips ANTI JOIN trip_reissues USING (batch_year, source_file)
    UNION ALL
    SELECT * EXCLUDE (delivered_at) FROM trip_reissues
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY batch_year, source_file)
"""


def _load(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int],
    rules: CleaningRules = DEFAULT_RULES,
    **options,
) -> LoadResult:
    landing_df = read_table(spark, data_dir, "trip_files")
    return load_files(
        landing_df,
        generate_temp_path(spark, "marts"),
        years,
        rules,
        name_pattern=TRIP_FILE_PATTERN,
        **options,
    )


def load_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trip files into the seven CSV marts and return totals per mart and year."""
    return summarize_marts(_load(spark, data_dir, LOAD_YEARS).marts)


def load_marts_by_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load with start stations keyed by ID only and return the daily departures mart."""
    return _load(spark, data_dir, LOAD_YEARS, by_station_id=True).marts[
        "start_station_daily"
    ]


def load_marts_known_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load excluding trips with a missing end station ID and return the hourly mart."""
    return _load(spark, data_dir, LOAD_YEARS, _KNOWN_DESTINATIONS).marts["trips_hourly"]


def dry_run_sample_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load on the sample folder and return daily trip counts and total seconds."""
    return _load(
        spark, data_dir, [SAMPLE_YEAR], _KNOWN_DESTINATIONS, dry_run=True
    ).marts["trips_daily"]


def load_years_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged trips one year at a time, rerun the last year, and report mart sizes after each year."""
    raw_df = read_raw(spark, data_dir)
    store = MartStore(spark, generate_temp_path(spark, "marts"), "parquet")
    years = collect_batch_years(raw_df)
    tracked_marts = ("trips_daily", "bike_summary", FINAL_STATIONS_MART)
    counts_by_year = {}
    for year in years + years[-1:]:
        load_trips(raw_df, store, [year])
        totals = summarize_marts(
            {mart: store.read(mart) for mart in tracked_marts}
        ).collect()
        row_counts = (
            sum(row.row_count for row in totals if row.mart == mart)
            for mart in tracked_marts
        )
        counts_by_year[year] = (
            year,
            *row_counts,
            sum(row.trip_count for row in totals if row.mart == "trips_daily"),
        )
    schema = "batch_year int, daily_rows bigint, bike_rows bigint, station_rows bigint, trip_count bigint"
    return create_literal_df(spark, list(counts_by_year.values()), schema)


LOAD_YEARS_INCREMENTALLY_SQL = f"""{WITH_ENDS}
SELECT loaded AS batch_year,
       (SELECT count(DISTINCT (batch_year, start_date)) FROM clean WHERE batch_year <= loaded) AS daily_rows,
       (SELECT count(DISTINCT (batch_year, bike_id)) FROM clean WHERE batch_year <= loaded) AS bike_rows,
       (SELECT count(DISTINCT ({STATION_COLUMNS})) FROM ends WHERE batch_year <= loaded) AS station_rows,
       (SELECT count(*) FROM clean WHERE batch_year <= loaded) AS trip_count
FROM (SELECT DISTINCT batch_year AS loaded FROM trips)
"""


class _FaultInjectingStore(MartStore):
    """Mart store for recovery testing that fails after writing half of the marts for any of `stop_years`."""

    def __init__(self, store: MartStore, stop_years: Sequence[int]) -> None:
        super().__init__(store.spark, store.folder, store.file_format)
        self._stop_years = set(stop_years)

    def replace_years(
        self, marts: Mapping[str, DataFrame], years: Sequence[int], **options
    ) -> None:
        if self._stop_years.isdisjoint(years):
            super().replace_years(marts, years, **options)
            return
        super().replace_years(dict(list(marts.items())[::2]), years)
        raise InterruptedError(f"stopped while writing {years}")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load of staged trips during its last year, resume it, and return totals per mart and year."""
    raw_df = read_raw(spark, data_dir)
    store = MartStore(spark, generate_temp_path(spark, "marts"), "parquet")
    years = collect_batch_years(raw_df)
    with suppress(InterruptedError):
        load_unfinished_years(
            raw_df,
            _FaultInjectingStore(store, years[-1:]),
            years,
            years_per_step=max(len(years) - 1, 1),
        )
    load_unfinished_years(raw_df, store, years)
    return summarize_marts(store.read_all())


RESUME_INTERRUPTED_LOAD_SQL = f"""{WITH_ENDS}, {RIDER_GRID_CTE}
SELECT 'trips_daily' AS mart, batch_year, count(DISTINCT start_date) AS row_count, {USAGE_AGGREGATES} FROM clean GROUP BY ALL
UNION ALL
SELECT 'trips_hourly', batch_year, count(DISTINCT (start_date, start_hour)), {USAGE_AGGREGATES} FROM clean GROUP BY ALL
UNION ALL
SELECT 'bike_summary', batch_year, count(DISTINCT bike_id), {USAGE_AGGREGATES} FROM clean GROUP BY ALL
UNION ALL
SELECT 'start_station_daily_geo', batch_year, count(DISTINCT (start_date, start_station_id, start_lat, start_lon)),
       count(*), NULL FROM clean GROUP BY batch_year
UNION ALL
SELECT 'rider_demographics', batch_year, count(*), sum(trip_count)::BIGINT, NULL FROM rider_grid GROUP BY batch_year
UNION ALL
SELECT 'stations_by_year', batch_year, count(DISTINCT ({STATION_COLUMNS})), NULL, NULL FROM ends GROUP BY batch_year
UNION ALL
SELECT 'stations_final', NULL, count(DISTINCT ({STATION_COLUMNS})), NULL, NULL FROM ends HAVING count(*) > 0
"""


def _load_staged(spark: SparkSession, data_dir: str) -> MartStore:
    raw_df = read_raw(spark, data_dir)
    store = MartStore(spark, generate_temp_path(spark, "marts"))
    load_trips(read_for_parsing(spark, data_dir), store, collect_batch_years(raw_df))
    return store


def validate_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged trips and check all seven marts per year for duplicate keys, nulls, and missing trips or minutes."""
    return _load_staged(spark, data_dir).validate()


VALIDATE_MARTS_SQL = f"""
SELECT mart, batch_year, row_count, 0::BIGINT AS repeated_keys, 0::BIGINT AS rows_with_nulls,
       0 * trip_count AS missing_trips, 0 * total_minutes AS missing_minutes, true AS is_sound
FROM ({RESUME_INTERRUPTED_LOAD_SQL})
"""


def gate_yearly_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged trips, then reload each year from the trip files only if no month would be lost."""
    store = _load_staged(spark, data_dir)
    gate_results_df = reload_files(
        read_table(spark, data_dir, "trip_files"), store, LOAD_YEARS
    ).verdicts.read()
    final_counts_df = (
        store.read("trips_daily")
        .groupBy("batch_year")
        .agg(F.sum("trip_count").alias("final_trips"))
    )
    return gate_results_df.join(final_counts_df, "batch_year", "left").fillna(
        0, ["final_trips"]
    )


def diff_mart_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish releases before (in minutes) and after (in seconds) applying reissued files, and summarize the diff."""
    raw_df = read_for_parsing(spark, data_dir)
    reissues_df = read_table(spark, data_dir, "trip_reissues")
    folder = generate_temp_path(spark, "releases")
    with Workspace(spark, "parsed") as workspace:
        combined_df = replace_files(
            raw_df,
            reissues_df,
            workspace.save(latest_deliveries(reissues_df)),
            keep_replaced=True,
        )
        parsed_df = stage_parsed_trips(parse_trips(combined_df), workspace)
        preaggregated_df = workspace.save(preaggregate_trips(parsed_df, by=["state"]))

        def publish(name: str, excluded_state: str, in_seconds: bool) -> None:
            in_release = F.col("state") != excluded_state
            release = build_marts(
                parsed_df.filter(in_release),
                in_seconds=in_seconds,
                tally=preaggregated_df.filter(in_release),
            )
            publish_release(release, f"{folder}/{name}")

        run_concurrently(
            spark,
            [
                partial(publish, "old", "delivered", False),
                partial(publish, "new", "replaced", True),
            ],
        )
    return diff_releases(
        spark, f"{folder}/old", f"{folder}/new", f"{folder}/diff"
    ).summary.read()


_RELEASE_ROWS = f"""{WITH_ENDS}, {RIDER_GRID_CTE}
SELECT 'trips_daily' AS mart, batch_year, json_array(start_date) AS key, count(*) AS trips,
       sum(trip_duration) AS seconds, NULL AS span FROM clean GROUP BY ALL
UNION ALL
SELECT 'trips_hourly', batch_year, json_array(start_date, start_hour), count(*), sum(trip_duration), NULL
FROM clean GROUP BY ALL
UNION ALL
SELECT 'bike_summary', batch_year, json_array(bike_id), count(*), sum(trip_duration), [min(start_date), max(start_date)]
FROM clean GROUP BY ALL
UNION ALL
SELECT 'start_station_daily_geo', batch_year, json_array(start_date, start_station_id, start_lat, start_lon),
       count(*), NULL, NULL FROM clean GROUP BY batch_year, start_date, start_station_id, start_lat, start_lon
UNION ALL
SELECT 'rider_demographics', batch_year, json_array(start_date, gender, age_bracket, user_type), trip_count, NULL, NULL
FROM rider_grid
UNION ALL
SELECT DISTINCT 'stations_by_year', batch_year, json_array({STATION_COLUMNS}), NULL, NULL, NULL FROM ends
"""

DIFF_MART_RELEASES_SQL = f"""
SELECT mart, batch_year, count(*) FILTER (old.key IS NULL) AS added_rows,
       count(*) FILTER (new.key IS NULL) AS removed_rows,
       count(*) FILTER (old.key = new.key AND old IS DISTINCT FROM new) AS changed_rows,
       count(*) FILTER (old IS NOT DISTINCT FROM new) AS same_rows,
       sum(coalesce(new.trips - old.trips, new.trips, -old.trips))::BIGINT AS trip_change,
       sum(coalesce(new.seconds - old.seconds, new.seconds, -old.seconds))::BIGINT AS seconds_change
FROM ({_RELEASE_ROWS}) old
     FULL JOIN (WITH trips AS ({_CURRENT_ROWS}) FROM ({_RELEASE_ROWS})) new USING (mart, batch_year, key)
GROUP BY ALL
"""


def export_stored_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts with legacy file names and headers, then read back the bike mart."""
    folder = generate_temp_path(spark, "export")
    bike_layout = stored_marts.BIKES
    export_in_stored_layout(_load_staged(spark, data_dir).read_all(), folder)
    lines_df = read_mart_lines(
        read_mart_folder(spark, folder, bike_layout.file_name)
    ).filter("is_row")
    aliased_columns = (
        F.col(column.name).alias(column.header) for column in bike_layout.columns
    )
    return stored_marts.parse_mart_lines(lines_df, bike_layout).select(*aliased_columns)


EXPORT_STORED_LAYOUT_SQL = f"""{WITH_CLEAN}
SELECT bike_id AS bikeid, min(start_date) AS min, max(start_date) AS max, count(*) AS count,
       sum(trip_duration) / 60 AS sum
FROM clean GROUP BY batch_year, bike_id
"""


def reload_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged trips, apply the reissued files, and return the daily mart."""
    raw_df = read_raw(spark, data_dir)
    folder = generate_temp_path(spark, "marts")
    store = MartStore(spark, folder, "parquet")
    stage_trips = partial(
        staging.staged_trips(spark, folder).replace, staging.with_year_month(raw_df)
    )
    run_concurrently(
        spark,
        [stage_trips, partial(load_trips, raw_df, store, collect_batch_years(raw_df))],
    )
    apply_reissues(read_table(spark, data_dir, "trip_reissues"), folder, store)
    return store.read("trips_daily")


RELOAD_REISSUED_FILES_SQL = f"""
WITH current_rows AS ({_CURRENT_ROWS}), {cleaning("current_rows")}
SELECT batch_year, start_date, {USAGE_AGGREGATES} FROM clean GROUP BY ALL
"""


def publish_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fact and dimension tables, then join them to aggregate departures by station, season and gender."""
    master_data = (
        read_table(spark, data_dir, name) for name in ("calendar_days", "gender_labels")
    )
    extract = publish_extract(
        read_clean(spark, data_dir), *master_data, generate_temp_path(spark, "extract")
    )
    return aggregate_departures_by_season_and_gender(extract)


PUBLISH_DASHBOARD_EXTRACT_SQL = f"""{WITH_CLEAN}
SELECT start_station_id AS station_id, start_lat AS station_lat, start_lon AS station_lon,
       start_station_name AS station_name, season, gender_label, {USAGE_AGGREGATES}
FROM clean LEFT JOIN calendar_days ON cal_date = start_date LEFT JOIN gender_labels USING (gender) GROUP BY ALL
"""


def sink_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each year's stations to a new CSV table, append the last year again, and read the table back."""
    table = MartStore(spark, generate_temp_path(spark, "appends")).table(
        "stations_by_year"
    )
    with Workspace(spark, "stations") as workspace:
        stations_df = workspace.save(
            marts.stations_by_year(read_clean(spark, data_dir))
        )
        years = collect_batch_years(stations_df)
        for year in years + years[-1:]:
            table.append(stations_df.filter(F.col("batch_year") == year))
    return table.read()


SINK_CSV_APPEND_SQL = f"""{WITH_ENDS},
yearly AS (SELECT DISTINCT batch_year, {STATION_COLUMNS} FROM ends)
SELECT * FROM yearly UNION ALL SELECT * FROM yearly WHERE batch_year = (SELECT max(batch_year) FROM yearly)
"""


def sort_mart_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily station departures globally sorted by key and return each row with its position in the output."""
    mart_df = marts.start_station_daily(read_clean(spark, data_dir))
    sort_keys = ["start_date", "start_station_id", "batch_year"]
    return read_with_position(
        export_sorted(
            mart_df,
            generate_temp_path(spark, "export"),
            "start_station_daily",
            sort_keys,
        )
    )


SORT_MART_BY_KEY_SQL = f"""{WITH_CLEAN}
SELECT start_date, start_station_id, batch_year, count(*) AS trip_count,
       row_number() OVER (ORDER BY start_date, start_station_id, batch_year) AS position
FROM clean GROUP BY start_date, start_station_id, batch_year
"""


def make_sample_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 1% sample of each staged file to a sample folder and return the sampled rows."""
    return staging.make_sample_folder(
        read_raw(spark, data_dir), f"{generate_temp_path(spark, 'landing')}/raw"
    )
