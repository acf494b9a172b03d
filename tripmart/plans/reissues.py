"""Apply republished source files to the staged trips and the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.operators.deliveries import latest_deliveries, replace_files
from tripmart.plans.load import collect_batch_years, load_trips
from tripmart.plans.staging import staged_trips, with_year_month
from tripmart.schemas import FILE_KEY
from tripmart.sinks.mart_store import MartStore
from tripmart.sinks.table import Table
from tripmart.sinks.updates import update
from tripmart.workspace import Workspace


def applied_deliveries(spark: SparkSession, folder: str) -> Table:
    """Return the log table of deliveries applied to the staged trips under `folder`."""
    schema = "batch_year int, source_file string, delivered_at timestamp_ntz"
    return Table(spark, f"{folder}/applied_deliveries", schema)


def apply_reissues(
    reissues: DataFrame,
    folder: str,
    store: MartStore,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[int]:
    """Apply each file's latest delivery to the trips staged under `folder`, and reload the affected years.

    Deliveries no newer than the last one applied are ignored, so duplicate and out-of-order deliveries are safe.
    The delivery log is written last, so an interrupted run can be retried. Returns the reloaded years.
    """
    spark = reissues.sparkSession
    staged = staged_trips(spark, folder)
    delivery_log = applied_deliveries(spark, folder)
    last_applied = (
        delivery_log.read()
        .groupBy(*FILE_KEY)
        .agg(F.max("delivered_at").alias("applied_at"))
    )
    is_newer = F.col("applied_at").isNull() | (
        F.col("delivered_at") > F.col("applied_at")
    )
    with Workspace(spark, "reissues") as workspace:
        new_deliveries = workspace.save(
            latest_deliveries(reissues)
            .join(last_applied, list(FILE_KEY), "left")
            .filter(is_newer)
        )
        years = collect_batch_years(new_deliveries)
        if years:
            update(
                staged,
                lambda df: with_year_month(
                    replace_files(df.drop("year_month"), reissues, new_deliveries)
                ),
                partitions=years,
            )
            load_trips(staged.read(years), store, years, rules)
            delivery_log.append(new_deliveries)
    return years
