"""Ridership metrics over time and by rider segment, computed from clean trips.

Each analysis pre-aggregates trips by day, hour or month. Window functions run over those aggregates, so their
input size is bounded by the date range regardless of trip volume.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import is_weekend, iso_weekday
from tripmart.functions.measures import summed_seconds, to_minutes, trip_count
from tripmart.operators.marts import trips_daily
from tripmart.operators.ordering import fill_gaps
from tripmart.operators.quantiles import MEDIAN, compute_exact_quantiles
from tripmart.operators.reuse import with_optimizer_barrier


def aggregate_daily_ridership(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and minutes by date, zero-filling gaps between the first and last date."""
    return fill_gaps(
        trips_daily(trips, by_batch=False),
        "start_date",
        ["trip_count", "total_minutes"],
    )


def with_calendar(
    df: DataFrame, calendar_days: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the `season` and `holiday_name` of each row's `start_date`."""
    return df.join(
        calendar_days.withColumnRenamed("cal_date", "start_date"), "start_date", how
    )


def build_calendar_dimension(trips: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Build a contiguous calendar dimension with date parts, seasons, holidays and daily ridership."""
    date = F.col("start_date")
    return with_calendar(aggregate_daily_ridership(trips), calendar_days).select(
        date.alias("cal_date"),
        F.year(date).alias("cal_year"),
        F.month(date).alias("cal_month"),
        iso_weekday(date).alias("weekday"),
        "season",
        "holiday_name",
        "trip_count",
        "total_minutes",
    )


def detect_daily_anomalies(
    trips: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare each day's trip count with the median for the same weekday in the `weeks` before and after it.

    `verdict` is `high` above `factor` times that median, and `low` below the median divided by `factor`.
    """
    weekday_window = Window.partitionBy(F.weekday("start_date")).orderBy("start_date")
    offsets = (offset for offset in range(-weeks, weeks + 1) if offset)
    nearby_counts = F.array(
        *(F.lag("trip_count", offset).over(weekday_window) for offset in offsets)
    )
    count = F.col("trip_count")
    baseline = F.col("usual_trips")
    return (
        aggregate_daily_ridership(trips)
        .withColumn("nearby", F.sort_array(F.array_compact(nearby_counts)))
        .select(
            "start_date", count, _median_of_sorted(F.col("nearby")).alias("usual_trips")
        )
        .withColumn(
            "verdict",
            F.when(count > baseline * factor, "high")
            .when(count < baseline / factor, "low")
            .otherwise("normal"),
        )
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.array_size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def _month_index() -> Column:
    """Convert `start_date` to a sequential month index."""
    return (F.year("start_date") * 12 + F.month("start_date") - 1).alias("month")


def _month_start() -> Column:
    month = F.col("month")
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias(
        "month_start"
    )


def compute_ridership_growth(trips: DataFrame) -> DataFrame:
    """Compute gap-filled monthly trip counts, their running total, and month-over-month and year-over-year growth."""
    month_window = Window.orderBy("month")

    def growth_rate(lag_months: int) -> Column:
        return (
            F.try_divide(
                "trip_count", F.lag("trip_count", lag_months).over(month_window)
            )
            - 1
        )

    return fill_gaps(
        trips.groupBy(_month_index()).agg(trip_count()), "month", ["trip_count"]
    ).select(
        _month_start(),
        "trip_count",
        F.sum("trip_count").over(month_window).alias("cumulative_trips"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def compute_monthly_rider_mix(trips: DataFrame) -> DataFrame:
    """Compute the share of monthly trips by user type and gender, along with the share twelve months earlier."""
    prior_year_window = (
        Window.partitionBy("user_type", "gender")
        .orderBy("month")
        .rangeBetween(-12, -12)
    )
    return (
        trips.groupBy(_month_index(), "user_type", "gender")
        .agg(trip_count())
        .withColumn(
            "share",
            F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("month")),
        )
        .select(
            _month_start(),
            "user_type",
            "gender",
            "trip_count",
            "share",
            F.max("share").over(prior_year_window).alias("share_year_before"),
        )
    )


def build_ridership_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trips, minutes and distinct bikes over year, user type, gender and age bracket.

    `rolled_up` is the grouping id: one bit is set per rolled-up dimension, with year as the most significant bit.
    Trips are pre-aggregated to one row per cell and bike to reduce the number of rows that the cube expands.
    """
    rider_cols = ["user_type", "gender", "age_bracket"]
    return (
        trips.groupBy(F.year("start_date").alias("trip_year"), *rider_cols, "bike_id")
        .agg(trip_count(), summed_seconds().alias("seconds"))
        .cube("trip_year", *rider_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("trip_count").alias("trip_count"),
            to_minutes(F.sum("seconds")).alias("total_minutes"),
            F.count_distinct("bike_id").alias("bike_count"),
        )
        .select(
            "rolled_up",
            "trip_year",
            *rider_cols,
            "trip_count",
            "total_minutes",
            "bike_count",
        )
    )


def rank_hours_by_season(trips: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Rank hours of the day by trip count within each season and day type (weekday, weekend or holiday)."""
    day_type = (
        F.when(F.col("holiday_name").isNotNull(), "holiday")
        .when(is_weekend(F.col("start_date")), "weekend")
        .otherwise("weekday")
    )
    hourly = with_optimizer_barrier(
        trips.groupBy("start_date", "start_hour").agg(trip_count())
    )
    hourly = with_calendar(hourly, calendar_days, "inner").withColumn(
        "day_type", day_type
    )
    group_cols = ["season", "day_type"]
    day_counts = hourly.groupBy(*group_cols).agg(
        F.count_distinct("start_date").alias("days")
    )
    return (
        hourly.groupBy(*group_cols, "start_hour")
        .agg(F.sum("trip_count").alias("trip_count"))
        .join(day_counts, group_cols)
        .select(
            *group_cols,
            "start_hour",
            "trip_count",
            (F.col("trip_count") / F.col("days")).alias("trips_per_day"),
            F.rank()
            .over(Window.partitionBy(*group_cols).orderBy(F.desc("trip_count")))
            .alias("hour_rank"),
        )
    )


def summarize_duration_by_age(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of trip duration by age bracket and user type."""
    group_cols = ["age_bracket", "user_type"]
    quantiles = {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    return compute_exact_quantiles(
        trips, group_cols, "trip_duration", quantiles
    ).select(
        *group_cols,
        F.col("size").alias("trip_count"),
        to_minutes(F.col("mean")).alias("mean_minutes"),
        *quantiles,
    )
