"""Time-ordered analysis of bike rides.

A ride is a deduplicated trip with a positive duration, active over the half-open interval [start, end).
The operators handle skew by never requiring all of a bike's rides in one task. A hot key, such as a default id
that a faulty dock writes on a third of all trips, is split into equal-sized ranges even if it spans only one week.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    SECONDS_PER_DAY,
    floor_seconds,
    from_seconds,
    add_seconds,
    to_seconds,
)
from tripmart.operators.ordering import (
    build_range_chunk_id,
    with_preceding_aggregates,
    with_previous_row,
)
from tripmart.operators.quantiles import MEDIAN, compute_exact_quantiles
from tripmart.operators.stations import is_known_station
from tripmart.schemas import TRIP_KEY
from tripmart.workspace import materialize

_RIDE_ORDER = TRIP_KEY[1:]

# Each task aggregates, sorts and totals its station-days, so give it only a fraction of a normal shuffle partition.
_BALANCE_TASKS_PER_PARTITION = 4


def _week(seconds_col: str) -> Column:
    return floor_seconds(F.col(seconds_col), 7 * SECONDS_PER_DAY)


def _date(seconds_col: str) -> Column:
    return from_seconds(F.col(seconds_col)).cast("date")


def with_ride_times(trips: DataFrame) -> DataFrame:
    """Filter to trips with a positive duration and add `begins` and `ends` times in seconds."""
    start_seconds = to_seconds(F.col("start_ts"))
    return trips.filter(F.col("trip_duration") > 0).withColumns(
        {
            "begins": start_seconds,
            "ends": add_seconds(start_seconds, F.col("trip_duration")),
        }
    )


def get_distinct_rides(trips: DataFrame) -> DataFrame:
    """Deduplicate clean trips into rides, the input to the other functions in this module."""
    return with_ride_times(trips.select(*TRIP_KEY).distinct())


def _explode_ride_events(rides: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each ride into a start (`change` = +1) and an end (-1) event, each with its `second` and station."""

    def build_event(seconds_col: str, station_id_col: str, change: int) -> Column:
        return F.struct(
            F.col(seconds_col).alias("second"),
            F.col(station_id_col).alias("station_id"),
            F.lit(change).alias("change"),
        )

    events = F.array(
        build_event("begins", "start_station_id", 1),
        build_event("ends", "end_station_id", -1),
    )
    return rides.select(*passthrough_cols, F.inline(events))


def _count_events_per_second(events: DataFrame, *keys: str) -> DataFrame:
    change = F.col("change")
    return events.groupBy(*keys, "second").agg(
        F.count_if(change > 0).alias("departures"),
        F.count_if(change < 0).alias("arrivals"),
    )


def find_overlapping_rides(rides: DataFrame) -> DataFrame:
    """Find rides that start while their bike is still in use, with the active rides' count and latest end time.

    A running sum over start and end events gives the number of active rides, which avoids a self-join.
    """
    events = _explode_ride_events(materialize(rides, "rides"), *TRIP_KEY, "ends")
    order_cols = ["second", "change", *_RIDE_ORDER]
    running_totals = with_preceding_aggregates(
        events,
        keys=["bike_id"],
        order=order_cols,
        chunk=build_range_chunk_id(events, ["bike_id", *order_cols]),
        sums={"overlap_count": F.col("change")},
        maxima={"latest_end": F.col("ends")},
    )
    return running_totals.filter(
        (F.col("change") > 0) & (F.col("overlap_count") > 0)
    ).select(
        *TRIP_KEY,
        "overlap_count",
        from_seconds(F.col("latest_end")).alias("busy_until"),
    )


def compute_peak_bikes_in_use(rides: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent rides, measured at ride starts, and the first time it is reached."""
    net_change = F.col("departures") - F.col("arrivals")
    running_totals = with_preceding_aggregates(
        _count_events_per_second(_explode_ride_events(rides)),
        keys=[],
        order=["second"],
        chunk=_week("second"),
        sums={"before": net_change},
    )
    peak = F.max(
        F.struct(
            (F.col("before") + net_change).alias("rides"),
            (-F.col("second")).alias("earliness"),
        )
    )
    return (
        running_totals.filter(F.col("departures") > 0)
        .groupBy(_date("second").alias("start_date"))
        .agg(
            peak["rides"].alias("peak_rides"),
            from_seconds(-peak["earliness"]).alias("peak_ts"),
        )
    )


def compute_station_daily_balance(rides: DataFrame) -> DataFrame:
    """Compute each station's daily flow and the bikes and free docks it needed at midnight to avoid rebalancing.

    Events are shuffled once, by station and day, which spreads a busy station across partitions. Each task
    aggregates events per second as it reads, so it buffers and sorts at most 86,400 rows per station-day. Daily
    totals are computed from the sorted rows to avoid a second hash aggregation.
    """
    partition_cols = ["station_id", "event_date"]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_partitions = _BALANCE_TASKS_PER_PARTITION * int(
        rides.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    events = (
        _explode_ride_events(rides)
        .filter(is_known_station())
        .repartition(num_partitions, "station_id", _date("second"))
    )
    return (
        _count_events_per_second(
            events.withColumn("event_date", _date("second")), *partition_cols
        )
        .withColumn(
            "balance",
            F.sum(F.col("arrivals") - F.col("departures")).over(running_window),
        )
        .select(
            *partition_cols,
            F.sum("departures").over(full_day_window).alias("departures"),
            F.sum("arrivals").over(full_day_window).alias("arrivals"),
            F.greatest(-F.min("balance").over(full_day_window), F.lit(0)).alias(
                "bikes_needed"
            ),
            F.greatest(F.max("balance").over(full_day_window), F.lit(0)).alias(
                "docks_needed"
            ),
            F.row_number().over(running_window).alias("step"),
        )
        .filter(F.col("step") == 1)
        .drop("step")
    )


def simulate_station_availability(rides: DataFrame, stock: DataFrame) -> DataFrame:
    """Simulate each station's daily availability by replaying rides against the validated midnight `stock`.

    Returns missed departures, missed returns, and time spent empty and full. The stock level is clamped between
    0 and the dock count, and any excess counts as missed. A running sum cannot express this, so each station-day
    is folded in time order. Events are pre-aggregated per second, which limits a day to 86,400 steps.
    """
    net_event = F.struct(
        F.pmod("second", F.lit(SECONDS_PER_DAY)).alias("at"),
        (F.col("arrivals") - F.col("departures")).alias("net"),
    )
    daily_events = (
        _count_events_per_second(
            _explode_ride_events(rides).filter(is_known_station()), "station_id"
        )
        .groupBy("station_id", _date("second").alias("stock_date"))
        .agg(F.sort_array(F.collect_list(net_event)).alias("steps"))
    )
    docks = F.col("docks").cast("bigint")
    zero = F.lit(0).cast("bigint")
    metric_cols = (
        "missed_departures",
        "missed_returns",
        "empty_seconds",
        "full_seconds",
    )

    def build_state(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(
                    ("level", "since", *metric_cols), values, strict=True
                )
            )
        )

    def update_state(state: Column, event: Column) -> Column:
        unclamped_level = state["level"] + event["net"]
        elapsed = event["at"] - state["since"]
        return build_state(
            F.least(F.greatest(unclamped_level, zero), docks),
            event["at"],
            state["missed_departures"] + F.greatest(-unclamped_level, zero),
            state["missed_returns"] + F.greatest(unclamped_level - docks, zero),
            state["empty_seconds"]
            + F.when(state["level"] == 0, elapsed).otherwise(zero),
            state["full_seconds"]
            + F.when(state["level"] == docks, elapsed).otherwise(zero),
        )

    end_of_day = F.array(
        F.struct((zero + SECONDS_PER_DAY).alias("at"), zero.alias("net"))
    )
    events = F.coalesce(F.concat("steps", end_of_day), end_of_day)
    final_state = F.aggregate(
        events, build_state(F.least("bikes", docks), *[zero] * 5), update_state
    )
    join_keys = ["station_id", "stock_date"]
    return (
        stock.join(daily_events, join_keys, "left")
        .select(*join_keys, F.inline(F.array(final_state)))
        .select(*join_keys, *metric_cols)
    )


def _get_idle_intervals(rides: DataFrame) -> DataFrame:
    """Return the gaps between a bike's consecutive rides: previous end station, next start station and duration."""
    rides = materialize(rides, "rides")
    rides_with_previous = with_previous_row(
        rides,
        ["bike_id"],
        _RIDE_ORDER,
        build_range_chunk_id(rides, TRIP_KEY),
        ["end_station_id", "ends"],
    )
    return rides_with_previous.select(
        "bike_id",
        "start_ts",
        F.col("previous.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        (F.col("begins") - F.col("previous.ends")).alias("seconds"),
    ).filter(
        (F.col("seconds") >= 0)
        & is_known_station("from_station_id")
        & is_known_station("to_station_id")
    )


def count_bike_relocations(rides: DataFrame) -> DataFrame:
    """Count bikes that changed station between consecutive rides, per month and station pair."""
    month_start = F.trunc(F.col("start_ts").cast("date"), "month").alias("month_start")
    return (
        _get_idle_intervals(rides)
        .filter(F.col("from_station_id") != F.col("to_station_id"))
        .groupBy(month_start, "from_station_id", "to_station_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("bike_id").alias("bike_count"),
        )
    )


def summarize_bike_idle_time(rides: DataFrame) -> DataFrame:
    """Count the idle intervals between rides at each station, with their median and maximum duration."""
    idle_intervals = _get_idle_intervals(rides).filter(
        F.col("from_station_id") == F.col("to_station_id")
    )
    quantiles = {"median_seconds": MEDIAN, "max_seconds": Fraction(1)}
    return compute_exact_quantiles(
        idle_intervals, ["to_station_id"], "seconds", quantiles
    ).select(
        F.col("to_station_id").alias("station_id"),
        F.col("size").alias("wait_count"),
        *quantiles,
    )


def merge_sessions(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each bike's materialized usage intervals (`begins`, `ends`, `ride_count`) at most `gap_seconds` apart.

    The output has the same columns as the input, so individual rides and previously merged sessions can be mixed.
    """
    window_args = {
        "keys": ["bike_id"],
        "order": ["begins"],
        "chunk": build_range_chunk_id(intervals, ["bike_id", "begins"]),
    }
    session_aggs = (
        F.max("ends").alias("ends"),
        F.sum("ride_count").alias("ride_count"),
    )
    intervals = intervals.groupBy("bike_id", "begins").agg(*session_aggs)
    intervals = with_preceding_aggregates(
        intervals, **window_args, maxima={"busy_until": F.col("ends")}
    )
    continues_session = F.col("begins") <= F.col("busy_until") + gap_seconds
    intervals = intervals.withColumn(
        "opens_at", F.when(continues_session, F.lit(None)).otherwise(F.col("begins"))
    )
    intervals = with_preceding_aggregates(
        intervals.drop("busy_until"),
        **window_args,
        maxima={"opened_at": F.col("opens_at")},
    )
    return intervals.groupBy(
        "bike_id", F.coalesce("opens_at", "opened_at").alias("begins")
    ).agg(*session_aggs)
