"""Ridership queries by time period and rider segment."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import ridership
from tripmart.queries.inputs import read_clean
from tripmart.queries.shared_sql import USAGE_AGGREGATES, WITH_CLEAN
from tripmart.sources.tables import read_table

_WITH_DAYS = f"""{WITH_CLEAN},
days AS (
    SELECT start_date, count(bike_id) AS trip_count, coalesce(sum(trip_duration), 0) / 60 AS total_minutes
    FROM (SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS start_date
          FROM clean)
    LEFT JOIN clean USING (start_date) GROUP BY ALL
)"""
_MONTH_START = "date_trunc('month', start_date)::DATE"


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ridership on a continuous date spine, with seasons and holidays."""
    return ridership.build_calendar_dimension(
        read_clean(spark, data_dir), read_table(spark, data_dir, "calendar_days")
    )


CALENDAR_DIMENSION_SQL = f"""{_WITH_DAYS}
SELECT start_date AS cal_date, year(start_date)::INT AS cal_year, month(start_date)::INT AS cal_month,
       isodow(start_date)::INT AS weekday, season, holiday_name, trip_count, total_minutes
FROM days LEFT JOIN calendar_days ON calendar_days.cal_date = start_date
"""


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily trip count anomalies (shutdowns, festivals, data loss) against the same weekday in nearby weeks."""
    return ridership.detect_daily_anomalies(read_clean(spark, data_dir))


UNUSUAL_DAYS_SQL = f"""{_WITH_DAYS}
SELECT today.start_date, today.trip_count, median(other.trip_count)::DOUBLE AS usual_trips,
       CASE WHEN today.trip_count > 2 * usual_trips THEN 'high' WHEN today.trip_count < usual_trips / 2 THEN 'low'
            ELSE 'normal' END AS verdict
FROM (SELECT *, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS shift FROM days) today
LEFT JOIN days other ON other.start_date = today.start_date + shift
GROUP BY today.start_date, today.trip_count
"""


def ridership_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ridership with its running total and month-over-month and year-over-year growth."""
    return ridership.compute_ridership_growth(read_clean(spark, data_dir))


RIDERSHIP_GROWTH_SQL = f"""{_WITH_DAYS}
SELECT *, (sum(trip_count) OVER in_time)::BIGINT AS cumulative_trips,
       trip_count / nullif(lag(trip_count) OVER in_time, 0) - 1 AS month_growth,
       trip_count / nullif(lag(trip_count, 12) OVER in_time, 0) - 1 AS year_growth
FROM (SELECT {_MONTH_START} AS month_start, sum(trip_count)::BIGINT AS trip_count FROM days GROUP BY ALL)
WINDOW in_time AS (ORDER BY month_start)
"""


def ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trip count, total minutes and distinct bikes over the dashboard's four filter dimensions."""
    return ridership.build_ridership_cube(read_clean(spark, data_dir))


RIDERSHIP_CUBE_SQL = f"""{WITH_CLEAN}
SELECT grouping(trip_year, user_type, gender, age_bracket)::INT AS rolled_up, trip_year, user_type, gender, age_bracket,
       {USAGE_AGGREGATES}, count(DISTINCT bike_id) AS bike_count
FROM (SELECT *, year(start_date)::INT AS trip_year FROM clean)
GROUP BY CUBE (trip_year, user_type, gender, age_bracket) HAVING count(*) > 0
"""


def peak_hours_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by ridership within each season and day type."""
    return ridership.rank_hours_by_season(
        read_clean(spark, data_dir), read_table(spark, data_dir, "calendar_days")
    )


PEAK_HOURS_BY_SEASON_SQL = f"""{WITH_CLEAN},
dated AS (
    SELECT season, start_date, start_hour, CASE WHEN holiday_name IS NOT NULL THEN 'holiday'
           WHEN isodow(start_date) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM clean JOIN calendar_days ON cal_date = start_date
)
SELECT season, day_type, start_hour, trip_count, trip_count / dates AS trips_per_day,
       rank() OVER (PARTITION BY season, day_type ORDER BY trip_count DESC)::INT AS hour_rank
FROM (SELECT season, day_type, start_hour, count(*) AS trip_count FROM dated GROUP BY ALL)
JOIN (SELECT season, day_type, count(DISTINCT start_date) AS dates FROM dated GROUP BY ALL) USING (season, day_type)
"""


def rider_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trip share by user type and gender, with the prior-year share."""
    return ridership.compute_monthly_rider_mix(read_clean(spark, data_dir))


RIDER_MIX_MONTHLY_SQL = f"""{WITH_CLEAN},
shares AS (
    SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY month_start) AS share
    FROM (SELECT {_MONTH_START} AS month_start, user_type, gender, count(*) AS trip_count FROM clean GROUP BY ALL)
)
SELECT shares.*, earlier.share AS share_year_before
FROM shares LEFT JOIN shares earlier ON earlier.month_start = shares.month_start - INTERVAL 12 MONTH
     AND earlier.user_type = shares.user_type AND earlier.gender = shares.gender
"""


def duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of trip duration by age bracket and user type."""
    return ridership.summarize_duration_by_age(read_clean(spark, data_dir))


DURATION_BY_AGE_SQL = f"""{WITH_CLEAN}
SELECT age_bracket, user_type, count(*) AS trip_count, avg(trip_duration) / 60 AS mean_minutes,
       list_sort(list(trip_duration))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(trip_duration))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM clean GROUP BY ALL
"""
