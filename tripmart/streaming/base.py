"""Base class for streaming jobs.

Trips can arrive months late and must still be counted, so no job uses a watermark. Spark's state store holds
only small state: one entry per hour, bike or station. State that grows with trip volume is kept in append-only
tables, from which each batch reads only the affected days and key buckets.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.streaming.state import BucketedStateLog


class StreamingJob(ABC):
    """A job that incrementally updates tables from a stream. Its tables and checkpoint are stored under `folder`.

    Spark replays a batch if the job stopped before committing it, so `store` must be idempotent.
    The result is then independent of arrival order, batch size and restarts.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @property
    def logs(self) -> list[BucketedStateLog]:
        """The state logs that the job appends to in every batch."""
        return []

    def compact(self) -> None:
        """Compact the small files in `logs`. The job must not be running."""
        for log in self.logs:
            log.compact()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval`, such as `5 minutes`, or with `availableNow` by default."""
        for log in self.logs:
            log.finish_compaction()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option(
                "checkpointLocation", f"{self.folder}/checkpoints/{type(self).__name__}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
