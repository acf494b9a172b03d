"""Station traffic metrics, name and position history, and neighbour search.

Trips are pre-aggregated per station and day, route or state. This limits skew: the rows a busy station contributes
to a window are bounded by the number of calendar days or the number of stations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.geo import cartesian_m, distance_m, is_valid_position
from tripmart.functions.measures import summed_seconds, to_minutes, trip_count
from tripmart.operators.marts import explode_trip_ends
from tripmart.operators.ordering import fill_gaps
from tripmart.operators.reuse import with_optimizer_barrier
from tripmart.schemas import STATION_KEY, UNKNOWN_STATION_ID

# Station attributes that can change over time, in tie-breaking order.
STATION_STATE_COLUMNS = ("station_name", "station_lat", "station_lon")

# Number of salt buckets used to spread each grid cell's station comparisons across tasks.
_CELL_SALT_BUCKETS = 8


def is_known_station(station_id_col: str = "station_id") -> Column:
    """Return a predicate that excludes the placeholder id assigned to trips with a missing station id."""
    return F.col(station_id_col) != UNKNOWN_STATION_ID


def filter_known_station_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose start and end stations are both known."""
    return trips.filter(
        is_known_station("start_station_id") & is_known_station("end_station_id")
    )


def filter_valid_stock(stock: DataFrame) -> DataFrame:
    """Keep midnight stock records with no nulls, non-negative dock and bike counts, and in-range coordinates."""
    return stock.dropna().filter(
        (F.least("docks", "bikes") >= 0) & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    )


def classify_station_roles(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per year and station, and classify it as an origin, a destination or both."""
    side = F.col("side")
    role = (
        F.when(F.col("arrivals") == 0, "origin")
        .when(F.col("departures") == 0, "destination")
        .otherwise("both")
    )
    return (
        explode_trip_ends(trips, "batch_year")
        .groupBy("batch_year", *STATION_KEY)
        .agg(
            F.count_if(side == "start").alias("departures"),
            F.count_if(side == "end").alias("arrivals"),
        )
        .withColumn("role", role)
    )


def rank_stations(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's `top_n` busiest and quietest start and end stations, with their most frequent names."""
    group_cols = ["trip_year", "side"]
    most_frequent_name = F.min(F.struct(-F.col("trip_count"), "station_name"))[
        "station_name"
    ]
    sort_key = F.when(F.col("ranking") == "top", -F.col("trip_count")).otherwise(
        F.col("trip_count")
    )
    position = F.row_number().over(
        Window.partitionBy(*group_cols, "ranking").orderBy(sort_key, "station_id")
    )
    return (
        explode_trip_ends(trips, F.year("start_date").alias("trip_year"))
        .filter(is_known_station())
        .groupBy(*group_cols, "station_id", "station_name")
        .agg(trip_count())
        .groupBy(*group_cols, "station_id")
        .agg(
            most_frequent_name.alias("station_name"),
            F.sum("trip_count").alias("trip_count"),
        )
        .withColumn("ranking", F.explode(F.lit(["top", "bottom"])))
        .select(
            *group_cols,
            "ranking",
            position.alias("position"),
            "station_id",
            "station_name",
            "trip_count",
        )
        .filter(F.col("position") <= top_n)
    )


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, mean duration, share and rank within its origin, and reverse trip count."""
    start = F.col("start_station_id")
    end = F.col("end_station_id")
    count = F.col("trip_count")
    origin_window = Window.partitionBy(start)
    bidirectional_count = F.sum(count).over(
        Window.partitionBy(F.least(start, end), F.greatest(start, end))
    )
    return (
        filter_known_station_trips(trips)
        .groupBy(start, end)
        .agg(
            trip_count(),
            to_minutes(summed_seconds() / F.count("*")).alias("mean_minutes"),
        )
        .withColumns(
            {
                "origin_share": count / F.sum(count).over(origin_window),
                "origin_rank": F.row_number().over(
                    origin_window.orderBy(count.desc(), end)
                ),
                "return_count": F.when(start == end, count).otherwise(
                    bidirectional_count - count
                ),
            }
        )
    )


def compute_station_rolling_demand(
    trips: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily departures per station and a rolling total for each calendar-day length in `window_days`."""
    station_window = Window.partitionBy("start_station_id").orderBy(
        F.unix_date("start_date")
    )
    rolling_totals = {
        f"trips_{days}d": F.sum("trip_count").over(
            station_window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    }
    return (
        trips.groupBy("start_station_id", "start_date")
        .agg(trip_count())
        .withColumns(rolling_totals)
    )


def station_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge station summaries, taking attributes from the latest observation."""
    latest = F.max(F.struct("last_seen", *STATION_STATE_COLUMNS))
    return [
        *(latest[name].alias(name) for name in STATION_STATE_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sighting_count").alias("sighting_count"),
    ]


def get_latest_stations(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest name and position, and the observation range and count, per station id and `group_cols`."""
    return (
        explode_trip_ends(trips, *group_cols, "start_ts")
        .filter(is_known_station())
        .groupBy(*group_cols, *STATION_KEY)
        .agg(
            F.min("start_ts").alias("first_seen"),
            F.max("start_ts").alias("last_seen"),
            F.count("*").alias("sighting_count"),
        )
        .groupBy(*group_cols, "station_id")
        .agg(*station_merge_aggregates())
    )


def build_station_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names and positions, with each version valid until the next starts.

    Each day uses its most frequent state, so an occasional misspelling on a busy day does not create a version.
    """
    state = F.struct(*STATION_STATE_COLUMNS).alias("state")
    station_window = Window.partitionBy("station_id").orderBy("start_date")
    return (
        explode_trip_ends(trips, "start_date")
        .filter(is_known_station())
        .groupBy("start_date", *STATION_KEY)
        .agg(trip_count())
        .groupBy("station_id", "start_date")
        .agg(F.min(F.struct(-F.col("trip_count"), state))["state"].alias("state"))
        .withColumn(
            "unchanged", F.col("state").eqNullSafe(F.lag("state").over(station_window))
        )
        .filter(~F.col("unchanged"))
        .select(
            "station_id",
            F.row_number().over(station_window).alias("version"),
            "state.*",
            F.col("start_date").alias("valid_from"),
            F.lead("start_date").over(station_window).alias("valid_to"),
        )
    )


def compute_station_churn(trips: DataFrame) -> DataFrame:
    """Count active, retained, gained and lost station ids per year."""
    year = F.col("trip_year")
    active_count = F.col("active_count")
    retained_count = F.col("kept_count")
    yearly_counts = (
        explode_trip_ends(trips, F.year("start_date").alias("trip_year"))
        .select(year, "station_id")
        .distinct()
        .withColumn(
            "stayed",
            F.lag(year).over(Window.partitionBy("station_id").orderBy(year))
            == year - 1,
        )
        .groupBy(year)
        .agg(
            F.count_if(is_known_station()).alias("active_count"),
            F.count_if(is_known_station() & F.col("stayed")).alias("kept_count"),
        )
    )
    previous_active_count = F.lag(active_count, default=0).over(Window.orderBy(year))
    return fill_gaps(
        yearly_counts, "trip_year", ["active_count", "kept_count"]
    ).withColumns(
        {
            "gained_count": active_count - retained_count,
            "lost_count": previous_active_count - retained_count,
        }
    )


def detect_station_outages(
    trips: DataFrame, min_expected_trips: float = 15.0, lookback_days: int = 28
) -> DataFrame:
    """Find runs of consecutive days on which a station had no trips but at least `min_expected_trips` were expected.

    Expected trips are the station's share of system-wide departures and arrivals in the `lookback_days` before the
    gap, multiplied by the system-wide total during it. This avoids false positives for low-traffic stations or a
    snowy week, while still flagging a one-day outage at a busy station.
    `silent_until` is null if the outage is ongoing on the last date in the input.
    """
    day = F.col("start_date")
    count = F.col("trip_count")
    station_daily = with_optimizer_barrier(
        explode_trip_ends(trips, day)
        .filter(is_known_station())
        .groupBy("station_id", day)
        .agg(trip_count())
    )
    system_window = Window.orderBy(F.unix_date(day))
    station_window = system_window.partitionBy("station_id")
    system_daily = station_daily.groupBy(day).agg(F.sum(count).alias("trip_count"))
    system_daily = system_daily.select(
        day,
        F.sum(count)
        .over(system_window.rangeBetween(1 - lookback_days, 0))
        .alias("all_recently"),
        F.sum(count).over(system_window).alias("all_through"),
        (F.sum(count).over(system_window) - count).alias("all_before"),
        F.sum(count).over(Window.partitionBy()).alias("all_ever"),
    )
    station_recent_count = (
        F.sum(count)
        .over(station_window.rangeBetween(1 - lookback_days, 0))
        .cast("double")
    )
    system_count_during_gap = F.coalesce(
        F.lead("all_before").over(station_window), "all_ever"
    ) - F.col("all_through")
    return (
        station_daily.join(system_daily, "start_date")
        .select(
            "station_id",
            F.date_add(day, 1).alias("silent_from"),
            F.date_sub(F.lead(day).over(station_window), 1).alias("silent_until"),
            (
                station_recent_count * system_count_during_gap / F.col("all_recently")
            ).alias("expected_trips"),
        )
        .filter(F.col("expected_trips") >= min_expected_trips)
    )


def find_station_neighbours(stations: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Find all pairs of `stations` (one row per id) at most `radius_m` apart, with the smaller id first.

    Stations are bucketed into a 3D grid with cells twice as wide as the radius. A station's neighbours lie in the
    eight cells that intersect its bounding box, so an equi-join on the cell finds them all without a cross join.
    """
    lat = F.col("station_lat")
    lon = F.col("station_lon")
    valid_stations = stations.filter(is_valid_position(lat, lon)).select(
        "station_id", lat, lon
    )
    axes = dict(zip(("cube_x", "cube_y", "cube_z"), cartesian_m(lat, lon)))

    def to_cell_index(coordinate_m: Column) -> Column:
        return F.floor(coordinate_m / (2 * radius_m))

    neighbours = valid_stations.select(
        *(to_cell_index(axis).alias(name) for name, axis in axes.items()),
        F.pmod(F.hash("station_id"), F.lit(_CELL_SALT_BUCKETS)).alias("salt"),
        F.col("station_id").alias("neighbour_id"),
        lat.alias("neighbour_lat"),
        lon.alias("neighbour_lon"),
    )
    probes = valid_stations.withColumn(
        "salt", F.explode(F.lit(list(range(_CELL_SALT_BUCKETS))))
    )
    for name, axis in axes.items():
        probes = probes.withColumn(
            name,
            F.explode(
                F.sequence(
                    to_cell_index(axis - radius_m), to_cell_index(axis + radius_m)
                )
            ),
        )
    distance = distance_m(lat, lon, F.col("neighbour_lat"), F.col("neighbour_lon"))
    return (
        probes.join(neighbours, [*axes, "salt"])
        .filter((F.col("station_id") < F.col("neighbour_id")) & (distance <= radius_m))
        .select("station_id", "neighbour_id", distance.alias("distance_m"))
    )
