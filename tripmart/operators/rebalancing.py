"""Plan overnight van tours that move bikes from surplus stations to deficit stations.

Full van loads are allocated within each neighbourhood first. The remainder is pooled by district, and then by
service zone. All nights and areas are planned in parallel without a pairwise station join: cumulative sums of
pickups and drop-offs along each area's route are split into van-sized loads, and each van is assigned one of each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.geo import distance_m, is_valid_position
from tripmart.operators.reuse import with_optimizer_barrier


@dataclass(frozen=True)
class Grid:
    """A spatial grid that divides each zone into square cells (areas) within which bikes are rebalanced.

    Attributes:
        width: Cell width in degrees; 0.01 is about a kilometre.
        full_loads_only: Whether to defer partial van loads to the next grid level.
        shift: Offset of the cell boundaries, as a fraction of the width.
    """

    width: float
    full_loads_only: bool = False
    shift: float = 0.0

    def area(self) -> Column:
        """Return the key of the grid cell that contains the station."""
        row, column = (
            F.floor(F.col(name) / self.width + self.shift)
            for name in ("station_lat", "station_lon")
        )
        return F.struct("zone_id", row.alias("row"), column.alias("column"))


# Grid levels: neighbourhood, district, and a single cell covering all coordinates.
GRIDS = (
    Grid(0.02, full_loads_only=True),
    Grid(0.08, full_loads_only=True),
    Grid(720, shift=0.5),
)

# Lane width in degrees. Routes traverse an area in serpentine order, alternating eastward and westward.
_LANE_WIDTH = 0.01


def compute_nightly_surplus(
    balance: DataFrame, stock: DataFrame, lookback_days: int = 7, safety_stock: int = 2
) -> DataFrame:
    """Compute the midnight bike surplus per station and `service_date`. Negative values are deficits.

    A station's target stock is its maximum daily requirement over the previous `lookback_days` plus
    `safety_stock`, capped at its dock count. Trips on the service date are not used, so the upcoming night can be
    planned like any other. `balance` is the daily station balance and `stock` is the validated midnight stock.
    Stations without valid coordinates cannot be routed and are excluded.
    """
    following_dates = F.sequence(
        F.date_add("event_date", 1), F.date_add("event_date", lookback_days)
    )
    peak_demand = (
        balance.select(
            "station_id", F.explode(following_dates).alias("stock_date"), "bikes_needed"
        )
        .groupBy("station_id", "stock_date")
        .agg(F.max("bikes_needed").alias("need"))
    )
    target_stock = F.least(F.coalesce("need", F.lit(0)) + safety_stock, "docks")
    stations = stock.filter(is_valid_position(F.col("lat"), F.col("lon"))).join(
        peak_demand, ["station_id", "stock_date"], "left"
    )
    return stations.select(
        F.col("stock_date").alias("service_date"),
        "station_id",
        (F.col("bikes") - target_stock).alias("surplus"),
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lon"),
        "zone_id",
    ).filter(F.col("surplus") != 0)


def plan_tours(
    surplus: DataFrame, van_capacity: int = 20, grids: Sequence[Grid] = GRIDS
) -> DataFrame:
    """Plan each night's tours from the output of `compute_nightly_surplus`, returning one row per stop.

    Each van stays in one zone, starts empty, picks up at most `van_capacity` bikes, and drops them all off.
    Pickups never exceed a station's surplus and drop-offs never exceed its deficit. If an area cannot meet its
    demand, the largest deficits are served first. Any remaining deficit is returned as a row with no tour and
    the action `left short`.
    """
    stations, allocations = surplus, []
    for level, grid in enumerate(grids):
        stations = _allocate_surplus(stations, grid, van_capacity, f"bikes_{level}")
        area = F.struct(F.lit(level).alias("level"), grid.area().alias("square"))
        allocations.append(
            F.struct(area.alias("area"), F.col(f"bikes_{level}").alias("bikes"))
        )
    stations = with_optimizer_barrier(stations)
    stops = _split_into_van_loads(
        stations.select("*", F.inline(F.array(*allocations))), van_capacity
    )

    night_window = Window.partitionBy("service_date")
    tour_window = Window.partitionBy("service_date", "tour_number").orderBy(
        "route_place"
    )
    lat = F.col("station_lat")
    lon = F.col("station_lon")
    leg_m = distance_m(
        F.lag(lat).over(tour_window), F.lag(lon).over(tour_window), lat, lon
    )
    stop_number = F.row_number().over(tour_window)
    tours = stops.withColumn(
        "tour_number", F.dense_rank().over(night_window.orderBy("area", "van"))
    ).select(
        "service_date",
        "tour_number",
        stop_number.alias("stop_number"),
        "station_id",
        F.when(F.col("bikes") > 0, "pick up").otherwise("drop off").alias("action"),
        F.abs("bikes").alias("bike_count"),
        F.sum("bikes").over(tour_window).alias("load_after"),
        F.when(stop_number > 1, leg_m / 1000).otherwise(0.0).alias("leg_km"),
    )
    unmet_demand = stations.filter(F.col("surplus") < 0).select(
        "service_date",
        "station_id",
        F.lit("left short").alias("action"),
        (-F.col("surplus")).alias("bike_count"),
    )
    return tours.unionByName(unmet_demand, allowMissingColumns=True)


def _allocate_surplus(
    stations: DataFrame, grid: Grid, van_capacity: int, output_col: str
) -> DataFrame:
    """Match surpluses to deficits per area, moving each station's allocation from `surplus` to `output_col`."""
    surplus = F.col("surplus")
    area_window = Window.partitionBy("service_date", "area")
    transfer_total = F.least(
        *(
            F.sum(F.greatest(imbalance, F.lit(0))).over(area_window)
            for imbalance in (surplus, -surplus)
        )
    )
    if grid.full_loads_only:
        transfer_total -= transfer_total % van_capacity
    priority_window = area_window.orderBy(F.abs(surplus).desc(), "station_id")

    def allocate(amount: Column) -> Column:
        amount = F.greatest(amount, F.lit(0))
        preceding_total = F.sum(amount).over(priority_window) - amount
        return F.greatest(F.least(amount, transfer_total - preceding_total), F.lit(0))

    return (
        stations.withColumn("area", grid.area())
        .withColumn(output_col, allocate(surplus) - allocate(-surplus))
        .withColumn("surplus", surplus - F.col(output_col))
        .drop("area")
    )


def _split_into_van_loads(stations: DataFrame, van_capacity: int) -> DataFrame:
    """Return one stop per station and van, with pickups in route order and then drop-offs in reverse order."""
    bike_count = F.abs("bikes")
    sign = F.signum("bikes").cast("bigint")
    lane = F.floor(F.col("station_lat") / _LANE_WIDTH)
    lane_position = F.when(lane % 2 == 0, F.col("station_lon")).otherwise(
        -F.col("station_lon")
    )
    route_window = Window.partitionBy("service_date", "area", sign).orderBy(
        lane, lane_position, "station_id"
    )
    start_offset = F.col("last") - bike_count
    end_offset = F.col("last")
    van = F.col("van")
    van_indices = F.sequence(
        F.floor(start_offset / van_capacity), F.floor((end_offset - 1) / van_capacity)
    )
    van_bike_count = F.least(end_offset, (van + 1) * van_capacity) - F.greatest(
        start_offset, van * van_capacity
    )
    return (
        stations.filter(bike_count > 0)
        .withColumn("last", F.sum(bike_count).over(route_window))
        .withColumn("van", F.explode(van_indices))
        .select(
            "service_date",
            "area",
            van,
            F.struct((-sign).alias("phase"), (sign * end_offset).alias("step")).alias(
                "route_place"
            ),
            "station_id",
            "station_lat",
            "station_lon",
            (sign * van_bike_count).alias("bikes"),
        )
    )
