"""Streaming deduplication of trips, regardless of how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_trips
from tripmart.schemas import TRIP_KEY, TRIP_KEY_SCHEMA
from tripmart.streaming.base import StreamingJob
from tripmart.streaming.state import BucketedStateLog, compute_cell_id
from tripmart.workspace import Workspace


class TripDeduplicator(StreamingJob):
    """Appends each distinct trip in the stream to a table, with the ID of the batch in which it first appeared.

    The table itself serves as the deduplication state. Without a watermark, `dropDuplicates` would also keep
    every trip in the state store indefinitely.
    """

    table_name = "unique_trips"

    @property
    def passed(self) -> BucketedStateLog:
        return BucketedStateLog(
            self.spark, f"{self.folder}/{self.table_name}", TRIP_KEY_SCHEMA
        )

    @property
    def logs(self) -> list[BucketedStateLog]:
        return [self.passed]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_trips(stream_df, self.rules).select(
            *TRIP_KEY, compute_cell_id(F.unix_date("start_date"), "bike_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark, "batch") as workspace:
            self.append_unseen(workspace.save(batch_df.distinct()), batch_id)

    def append_unseen(self, distinct_trips: DataFrame, batch_id: int) -> DataFrame:
        """Append the `distinct_trips` that are not yet stored, and return those not seen in any earlier batch."""
        seen_trips = self.passed.read_cells(distinct_trips)
        self.passed.append(
            distinct_trips.join(seen_trips, list(TRIP_KEY), "left_anti"), batch_id
        )
        return distinct_trips.join(
            seen_trips.filter(F.col("batch_id") < batch_id), list(TRIP_KEY), "left_anti"
        )

    def result(self) -> DataFrame:
        return self.passed.read().select(*TRIP_KEY)
