"""Peak departure hour per station and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import trip_count
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.stations import is_known_station
from tripmart.sinks.table import Table
from tripmart.sinks.updates import update
from tripmart.streaming.base import StreamingJob
from tripmart.streaming.state import BucketedStateLog, compute_cell_id
from tripmart.workspace import Workspace

_QUARTER_HOUR_KEY = ["start_station_id", "quarter_start"]


def _compute_station_cell_id(timestamp: Column) -> Column:
    return compute_cell_id(F.unix_date(timestamp.cast("date")), "start_station_id")


class StationPeaks(StreamingJob):
    """Counts departures in one-hour windows sliding every 15 minutes, and keeps each station's yearly peak.

    Each batch appends its partial counts per 15-minute interval; a window sums four intervals. Counts never
    decrease, so only a window containing a new trip can exceed the current peak. Only the batch's stations and
    surrounding days are therefore re-aggregated.
    """

    @property
    def quarters(self) -> BucketedStateLog:
        schema = (
            "start_station_id bigint, quarter_start timestamp_ntz, trip_count bigint"
        )
        return BucketedStateLog(self.spark, f"{self.folder}/quarter_hours", schema)

    @property
    def records(self) -> Table:
        schema = "start_station_id bigint, window_year int, window_start timestamp_ntz, peak_trips bigint"
        return Table(self.spark, f"{self.folder}/station_peaks", schema)

    @property
    def logs(self) -> list[BucketedStateLog]:
        return [self.quarters]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_trips(stream_df, self.rules)
            .filter(is_known_station("start_station_id"))
            .select(
                "start_station_id",
                F.window("start_ts", "15 minutes")["start"].alias("quarter_start"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quarter_start = F.col("quarter_start")
        window_overlap = F.expr("INTERVAL 45 MINUTES")
        with Workspace(self.spark, "batch") as workspace:
            counts = workspace.save(
                batch_df.groupBy(*_QUARTER_HOUR_KEY).agg(trip_count())
            )
            self.quarters.append(
                counts.select("*", _compute_station_cell_id(quarter_start)), batch_id
            )
            cells = counts.select(
                F.explode(
                    F.array(
                        _compute_station_cell_id(quarter_start - window_overlap),
                        _compute_station_cell_id(quarter_start + window_overlap),
                    )
                ).alias("cell")
            )
            stations = counts.select("start_station_id").distinct()
            # Deduplicate because a replayed batch appends the same rows again.
            affected_counts = (
                self.quarters.read_cells(cells)
                .join(stations, "start_station_id", "left_semi")
                .distinct()
            )
            update(
                self.records,
                lambda existing_peaks: _select_peak_windows(
                    existing_peaks.unionByName(
                        _aggregate_hourly_windows(affected_counts)
                    )
                ),
            )

    def result(self) -> DataFrame:
        return self.records.read()


def _aggregate_hourly_windows(quarter_hour_counts: DataFrame) -> DataFrame:
    """Sum 15-minute counts into sliding one-hour windows.

    Windows at the boundaries of the days read may be undercounted, but this cannot displace a true peak.
    """
    window_start = F.window("quarter_start", "60 minutes", "15 minutes")["start"]
    return (
        quarter_hour_counts.select(
            "start_station_id", window_start.alias("window_start"), "trip_count"
        )
        .groupBy("start_station_id", "window_start")
        .agg(F.sum("trip_count").alias("peak_trips"))
        .withColumn("window_year", F.year("window_start"))
    )


def _select_peak_windows(windows: DataFrame) -> DataFrame:
    """Return the window with the most trips for each station and year.

    Ties are resolved first by keeping the earliest window, which leaves few rows to compare.
    """
    station_year_key = ["start_station_id", "window_year"]
    return (
        windows.groupBy(*station_year_key, "peak_trips")
        .agg(F.min("window_start").alias("window_start"))
        .groupBy(*station_year_key)
        .agg(
            F.max_by("window_start", "peak_trips").alias("window_start"),
            F.max("peak_trips").alias("peak_trips"),
        )
    )
