"""Gap-based sessionization of each bike's rides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import SECONDS_PER_DAY, from_seconds
from tripmart.operators.rides import merge_sessions, with_ride_times
from tripmart.streaming.state import BucketedStateLog, compute_cell_id
from tripmart.streaming.unique import TripDeduplicator
from tripmart.workspace import Workspace

_SESSION_COLUMNS = ("bike_id", "begins", "ends", "ride_count")

# The few sessions longer than a day are stored under this sentinel day, which precedes any valid timestamp.
_LONG_SESSION_SENTINEL_DAY = -1_000_000


def _to_epoch_day(seconds: Column) -> Column:
    return F.floor(seconds / SECONDS_PER_DAY)


def _get_current_sessions(log_entries: DataFrame) -> DataFrame:
    """Return sessions that have not been retracted. Sessions only grow, so a retracted session never reappears."""
    session_status = log_entries.groupBy(*_SESSION_COLUMNS).agg(
        F.bool_or("is_withdrawn").alias("is_withdrawn")
    )
    return session_status.filter(~F.col("is_withdrawn")).select(*_SESSION_COLUMNS)


class BikeSessions(TripDeduplicator):
    """Groups each bike's deduplicated rides into sessions, split by inactivity longer than `gap_seconds`.

    New rides are merged with adjacent stored sessions rather than their underlying rides, so a late ride can
    merge two sessions into one. A batch appends only its changes to the session log: retractions of the
    sessions it supersedes, and the new sessions.
    """

    table_name = "session_rides"
    gap_seconds = 1800

    @property
    def sessions(self) -> BucketedStateLog:
        schema = "bike_id bigint, begins bigint, ends bigint, ride_count bigint, is_withdrawn boolean"
        return BucketedStateLog(self.spark, f"{self.folder}/bike_sessions", schema)

    @property
    def logs(self) -> list[BucketedStateLog]:
        return [self.passed, self.sessions]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(stream_df).filter(F.col("trip_duration") > 0)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        start_seconds = F.col("begins")
        end_seconds = F.col("ends")
        with Workspace(self.spark, "batch") as workspace:
            new_trips = self.append_unseen(
                workspace.save(batch_df.distinct()), batch_id
            )
            rides = (
                with_ride_times(new_trips)
                .withColumn("ride_count", F.lit(1))
                .select(*_SESSION_COLUMNS)
            )
            existing_sessions = workspace.save(self._in_reach(rides, batch_id))
            merged_sessions = merge_sessions(
                workspace.save(existing_sessions.union(rides)), self.gap_seconds
            )

            deltas = existing_sessions.withColumn("change", F.lit(-1)).unionByName(
                merged_sessions.withColumn("change", F.lit(1))
            )
            net_changes = (
                deltas.groupBy(*_SESSION_COLUMNS)
                .agg(F.sum("change").alias("change"))
                .filter(F.col("change") != 0)
            )
            epoch_day = F.when(
                end_seconds - start_seconds > SECONDS_PER_DAY,
                _LONG_SESSION_SENTINEL_DAY,
            ).otherwise(_to_epoch_day(start_seconds))
            log_entries = net_changes.select(
                *_SESSION_COLUMNS,
                (F.col("change") < 0).alias("is_withdrawn"),
                compute_cell_id(epoch_day, "bike_id"),
            )
            self.sessions.append(log_entries, batch_id)

    def _in_reach(self, rides: DataFrame, batch_id: int) -> DataFrame:
        """Return merge candidates for `rides`: sessions as of the previous batch, pruned by bike and day."""
        first_day = _to_epoch_day(F.col("begins") - self.gap_seconds - SECONDS_PER_DAY)
        candidate_days = F.array_append(
            F.sequence(first_day, _to_epoch_day(F.col("ends") + self.gap_seconds)),
            _LONG_SESSION_SENTINEL_DAY,
        )
        cells = rides.select("bike_id", F.explode(candidate_days).alias("day")).select(
            compute_cell_id(F.col("day"), "bike_id")
        )
        prior_entries = self.sessions.read_cells(cells).filter(
            F.col("batch_id") < batch_id
        )
        return _get_current_sessions(
            prior_entries.join(
                rides.select("bike_id").distinct(), "bike_id", "left_semi"
            )
        )

    def result(self) -> DataFrame:
        return _get_current_sessions(self.sessions.read()).select(
            "bike_id",
            from_seconds(F.col("begins")).alias("session_start"),
            from_seconds(F.col("ends")).alias("session_end"),
            "ride_count",
        )
