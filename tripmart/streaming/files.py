"""Streaming ingestion of trip files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules, finalize_trips
from tripmart.operators.marts import sum_total_minutes, trips_daily
from tripmart.plans.load import FILE_REPORT_SCHEMA, ingest_trip_files, build_file_report
from tripmart.schemas import FILE_KEY
from tripmart.sinks.mart_store import MartStore
from tripmart.sinks.table import Table
from tripmart.sinks.updates import merge_aggregates
from tripmart.sources.landing import (
    NAME_PATTERN,
    read_landing_folder,
    select_trip_files,
)
from tripmart.streaming.base import StreamingJob
from tripmart.workspace import Workspace


class FileIngest(StreamingJob):
    """Ingests a stream of landed files for `years` into the daily mart, exactly once per file.

    Every file gets a row in `file_report`, so unreadable files are recorded without failing the job. Streams
    emit no rows for zero-byte files, so when streaming from a folder, also pass it as `raw_folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        years: Iterable[int],
        rules: CleaningRules = DEFAULT_RULES,
        *,
        name_pattern: str = NAME_PATTERN,
        raw_folder: str | None = None,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.years = list(years)
        self.name_pattern = name_pattern
        self.raw_folder = raw_folder
        self.daily = MartStore(spark, folder, "parquet").table("trips_daily")
        report_schema = f"{FILE_REPORT_SCHEMA}, batch_id bigint"
        self.file_report = Table(
            spark, f"{folder}/file_report", report_schema, partition_by="batch_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_trip_files(stream_df, self.years, self.name_pattern)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark, "batch") as workspace:
            if self.raw_folder:
                batch_df = batch_df.unionByName(
                    workspace.save(self._unreported_empty_files(batch_id))
                )
            lines, parsed_trips = ingest_trip_files(batch_df, workspace, self.rules)
            self.file_report.replace(
                build_file_report(lines).withColumn("batch_id", F.lit(batch_id)),
                [batch_id],
            )
            daily_totals = workspace.save(
                trips_daily(finalize_trips(parsed_trips, self.rules))
            )
            agg_exprs = [F.sum("trip_count").alias("trip_count"), sum_total_minutes()]
            merge_aggregates(
                self.daily,
                daily_totals,
                ["batch_year", "start_date"],
                agg_exprs,
                change_id=f"batch-{batch_id}",
            )

    def _unreported_empty_files(self, batch_id: int) -> DataFrame:
        empty_files = self.transform(
            read_landing_folder(self.spark, self.raw_folder, self.years)
        ).filter(F.col("size") == 0)
        return empty_files.join(
            self.file_report.read().filter(F.col("batch_id") < batch_id),
            list(FILE_KEY),
            "left_anti",
        )

    def result(self) -> DataFrame:
        return self.daily.read()
