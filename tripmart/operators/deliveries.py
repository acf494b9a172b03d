"""Handle republished files. A delivery is a full new version of a file: its rows that share one `delivered_at`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripmart.schemas import FILE_KEY, RAW_TRIPS_SCHEMA, TRIP_KEY
from tripmart.workspace import materialize

_FILE_KEY_COLUMNS = list(FILE_KEY)


def latest_deliveries(reissues: DataFrame) -> DataFrame:
    """Return the latest `delivered_at` and the `delivery_count` for each republished file."""
    return reissues.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count_distinct("delivered_at").alias("delivery_count"),
    )


def delivered_rows(reissues: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the raw trips that belong to the given deliveries."""
    return reissues.join(
        deliveries, [*_FILE_KEY_COLUMNS, "delivered_at"], "left_semi"
    ).select(*RAW_TRIPS_SCHEMA.names)


def replace_files(
    staged: DataFrame,
    reissues: DataFrame,
    deliveries: DataFrame,
    *,
    keep_replaced: bool = False
) -> DataFrame:
    """Upsert delivered files into `staged`, replacing existing files in full and appending new ones.

    `deliveries` must have one row per file. With `keep_replaced`, superseded rows are retained and a `state`
    column marks each row as `kept`, `replaced` or `delivered`.
    """
    delivered_trips = delivered_rows(reissues, deliveries)
    if not keep_replaced:
        return staged.join(deliveries, _FILE_KEY_COLUMNS, "left_anti").unionByName(
            delivered_trips
        )
    replaced_files = deliveries.select(
        *_FILE_KEY_COLUMNS, F.lit("replaced").alias("state")
    )
    staged_with_state = staged.join(replaced_files, _FILE_KEY_COLUMNS, "left").fillna(
        "kept", ["state"]
    )
    return staged_with_state.unionByName(
        delivered_trips.withColumn("state", F.lit("delivered"))
    )


def reissue_changes(
    staged: DataFrame, reissues: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the clean trips left unchanged, added and removed by each republished file's latest delivery.

    Duplicates are matched one to one by comparing each trip's old and new counts, which avoids a row-level join.
    """
    deliveries = materialize(latest_deliveries(reissues), "deliveries")

    def clean_and_tag(raw_trips: DataFrame, is_new: bool) -> DataFrame:
        return clean_trips(raw_trips, rules).select(
            *_FILE_KEY_COLUMNS, *TRIP_KEY, F.lit(is_new).alias("is_new")
        )

    old_count, new_count = F.col("old"), F.col("new")
    unchanged_count = F.least(old_count, new_count)
    changes = (
        clean_and_tag(staged.join(deliveries, _FILE_KEY_COLUMNS, "left_semi"), False)
        .unionByName(clean_and_tag(delivered_rows(reissues, deliveries), True))
        .groupBy(*_FILE_KEY_COLUMNS, *TRIP_KEY)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.sum(unchanged_count).alias("unchanged_count"),
            F.sum(new_count - unchanged_count).alias("added_count"),
            F.sum(old_count - unchanged_count).alias("removed_count"),
        )
    )
    return (
        deliveries.drop("delivered_at")
        .join(changes, _FILE_KEY_COLUMNS, "left")
        .fillna(0)
    )
