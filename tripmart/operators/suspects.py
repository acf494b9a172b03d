"""Anomaly scoring for trips, to detect thefts, docking faults and test rides."""

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import trip_distance_m
from tripmart.operators.quality import duration_mismatch_seconds
from tripmart.operators.quantiles import MEDIAN, compute_exact_quantiles
from tripmart.schemas import TRIP_KEY
from tripmart.workspace import Workspace, materialize

# Signals are scaled like z-scores; trips scoring at or above this threshold are flagged for review.
SUSPECT_SCORE_THRESHOLD = 4.0

_QUARTILES = {"low": Fraction(1, 4), "usual_seconds": MEDIAN, "high": Fraction(3, 4)}
_IQR_PER_STDDEV = 1.349
_MIN_SPREAD = 0.25

_MAX_SPEED_KMH = 35.0
_MIN_RIDE_SECONDS = 60
_MAX_RIDE_SECONDS = 6 * 3600
_CLOCK_TOLERANCE_SECONDS = 300
_MAX_ARRIVALS_PER_DEPARTURE = 10


def score_suspect_trips(trips: DataFrame) -> DataFrame:
    """Compute a `suspect_score` for each clean trip, with the strongest signal as `reason` for flagged trips.

    Baselines come from the input trips: duration quartiles per user type and distance band, which are robust
    to outliers, and each station's ratio of arrivals to departures. The score is the L2 norm of the signals,
    so several weak anomalies add up.
    """
    with Workspace(trips.sparkSession, "suspects") as workspace:
        return materialize(_score_trips(trips, workspace), "scores")


def compute_incident_recall(scored_trips: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute recall per incident `kind`: the share of trips with a confirmed incident that were flagged.

    Incidents are joined to trips on bike id and start time. Those matching no clean trip are excluded.
    """
    join_keys = ["bike_id", "start_ts"]
    confirmed = (
        incidents.filter(F.col("status") == "confirmed")
        .select("kind", *join_keys)
        .distinct()
    )
    return (
        scored_trips.join(confirmed, join_keys)
        .groupBy("kind", *join_keys)
        .agg(F.bool_or("is_suspect").alias("is_suspect"))
        .groupBy("kind")
        .agg(
            F.count("*").alias("confirmed_count"),
            F.count_if("is_suspect").alias("suspect_count"),
        )
        .withColumn("recall", F.col("suspect_count") / F.col("confirmed_count"))
    )


def _score_trips(trips: DataFrame, workspace: Workspace) -> DataFrame:
    km = F.col("km")
    distance_band = (
        F.when(km.isNull(), -2)
        .when(km == 0, -1)
        .otherwise(F.floor(4 * F.log1p(4 * km)))
    )
    trips = workspace.save(
        trips.select(
            *TRIP_KEY,
            "user_type",
            (trip_distance_m() / 1000).alias("km"),
            duration_mismatch_seconds().alias("gap"),
        )
    ).withColumn("distance_band", distance_band)

    group_cols = ["user_type", "distance_band"]
    baselines = compute_exact_quantiles(
        trips.filter(F.col("trip_duration") > 0),
        group_cols,
        "trip_duration",
        _QUARTILES,
    )
    features = trips.join(workspace.save(baselines), group_cols, "left").join(
        workspace.save(_compute_station_flow_ratio(trips)), "end_station_id"
    )

    signals = _build_anomaly_signals()
    score = F.sqrt(reduce(operator.add, (F.col(name) ** 2 for name in signals)))
    strongest_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("signal"), F.lit(name).alias("name"))
            for name in signals
        )
    )
    return (
        features.withColumns(
            {name: F.greatest(signal, F.lit(0.0)) for name, signal in signals.items()}
        )
        .withColumn("suspect_score", score)
        .withColumn("is_suspect", F.col("suspect_score") >= SUSPECT_SCORE_THRESHOLD)
        .select(
            *TRIP_KEY,
            "usual_seconds",
            "suspect_score",
            "is_suspect",
            F.when(F.col("is_suspect"), strongest_signal["name"]).alias("reason"),
        )
    )


def _compute_station_flow_ratio(trips: DataFrame) -> DataFrame:
    """Compute arrivals per departure for each station. The ratio is high where bikes leave service, e.g. depots."""
    trip_ends = trips.select(
        F.posexplode(F.array("start_station_id", "end_station_id")).alias(
            "arrives", "station"
        )
    )
    arrivals = F.sum("arrives")
    return trip_ends.groupBy(F.col("station").alias("end_station_id")).agg(
        (arrivals / (F.count("*") - arrivals + 0.5)).alias("arrivals_per_departure")
    )


def _build_anomaly_signals() -> dict[str, Column]:
    """Build the anomaly signals on a common scale. Null or negative signals are scored as zero."""
    duration, km = F.col("trip_duration"), F.col("km")
    spread = F.greatest(
        F.log(F.col("high") / F.col("low")) / _IQR_PER_STDDEV, F.lit(_MIN_SPREAD)
    )
    z_score = F.log(duration / F.col("usual_seconds")) / spread
    return {
        "impossible_duration": F.when(duration <= 0, 3 * SUSPECT_SCORE_THRESHOLD),
        "kept_too_long": F.greatest(
            z_score, _threshold_signal(duration, _MAX_RIDE_SECONDS)
        ),
        "too_fast": F.when(
            km > 0,
            F.greatest(
                -z_score,
                _threshold_signal(F.try_divide(km * 3600, duration), _MAX_SPEED_KMH),
            ),
        ),
        "docked_at_once": F.when(
            km == 0,
            _threshold_signal(F.try_divide(F.lit(_MIN_RIDE_SECONDS), duration), 1),
        ),
        "clock_mismatch": _threshold_signal(
            F.col("gap").cast("double"), _CLOCK_TOLERANCE_SECONDS
        ),
        "left_the_network": F.greatest(
            F.when(km.isNull(), SUSPECT_SCORE_THRESHOLD),
            _threshold_signal(
                F.col("arrivals_per_departure"), _MAX_ARRIVALS_PER_DEPARTURE
            ),
        ),
    }


def _threshold_signal(value: Column, limit: float) -> Column:
    """Return a signal that starts at the suspect threshold at `limit` and grows by one each time `value` doubles."""
    return F.when(value >= limit, SUSPECT_SCORE_THRESHOLD + F.log2(value / limit))
