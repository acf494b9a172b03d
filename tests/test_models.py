"""Test that models outperform naive baselines on holdout trips and can predict after being reloaded."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, connect, collect_rows
from tests.support.rows import make_clean_df, make_trip
from tripmart.models.birth_year import BirthYearModel
from tripmart.models.destinations import DestinationModel
from tripmart.models.duration import TripDurationModel
from tripmart.models.forecasts import DailyRidershipForecast, StationDemandForecast
from tripmart.models.station_profiles import cluster_means, cluster_stations
from tripmart.models.user_type import UserTypeClassifier
from tripmart.queries import predictions
from tripmart.queries.inputs import read_clean
from tripmart.queries.predictions import FIRST_HOLDOUT_MONDAY, HOLDOUT_START_DATE
from tripmart.queries.shared_sql import TRIP_KEY_COLUMNS, WITH_CLEAN
from tripmart.sources.literal import create_literal_df
from tripmart.sources.tables import read_table

HOLDOUT_FILTER = f"start_date >= '{HOLDOUT_START_DATE}'"
KNOWN_STATIONS_FILTER = "start_station_id <> 0 AND end_station_id <> 0"

# Maps each query to SQL for its expected rows (without the trailing prediction column) and the valid prediction range.
PREDICTED_ROWS = {
    predictions.forecast_daily_ridership: (
        f"""SELECT day, (SELECT count(*) FROM clean WHERE start_date = day)
            FROM (SELECT unnest(generate_series(DATE '{HOLDOUT_START_DATE}', max(start_date), INTERVAL 1 DAY))::DATE AS day
                  FROM clean)""",
        (0, 1e6),
    ),
    predictions.forecast_station_demand: (
        f"""SELECT station, monday, (SELECT count(*) FROM clean
                                     WHERE start_station_id = station AND date_trunc('week', start_date) = monday)
            FROM (SELECT DISTINCT start_station_id AS station FROM clean
                  WHERE station <> 0 AND start_date < '{FIRST_HOLDOUT_MONDAY}'),
                 (SELECT unnest(generate_series(DATE '{FIRST_HOLDOUT_MONDAY}', max(start_date), INTERVAL 7 DAY))::DATE
                  AS monday FROM clean)""",
        (0, 1e6),
    ),
    predictions.predict_trip_duration: (
        f"SELECT DISTINCT {TRIP_KEY_COLUMNS}, user_type FROM clean WHERE {HOLDOUT_FILTER} AND trip_duration > 0",
        (1, 1e6),
    ),
    predictions.classify_user_type: (
        f"SELECT DISTINCT {TRIP_KEY_COLUMNS}, user_type FROM clean WHERE {HOLDOUT_FILTER} AND user_type IN ('Customer', 'Subscriber')",
        (0, 1),
    ),
    predictions.impute_birth_year: (
        f"""SELECT DISTINCT bike_id, start_ts, start_station_id, birth_year, rider_age BETWEEN 2 AND 100 AS usable
            FROM clean WHERE {HOLDOUT_FILTER} OR NOT usable""",
        (1920, 2018),
    ),
    predictions.predict_destination: (
        f"""SELECT DISTINCT start_station_id, half, place
            FROM clean, unnest(['am', 'pm']) halves(half), range(1, 6) places(place)
            WHERE NOT {HOLDOUT_FILTER} AND {KNOWN_STATIONS_FILTER}""",
        (-(2**63), 2**63),
    ),
}


def select(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(f"{WITH_CLEAN} {statement}").fetchall()


def scores(model) -> tuple[float, float]:
    report = model.report.read().first()
    return report.model_score, report.baseline_score


@pytest.fixture
def trips(spark, data_dir):
    return read_clean(spark, data_dir)


@pytest.fixture
def stranger(spark):
    return make_clean_df(
        spark,
        [
            make_trip(
                start_station_id=-1,
                end_station_id=-2,
                user_type="Staff",
                end_lat=0,
                end_lon=0,
            )
        ],
    )


@pytest.mark.parametrize("query", PREDICTED_ROWS)
def test_predictions_are_complete_and_in_range_on_edge_case_data(
    spark, awkward_dir, query
):
    statement, (lower_bound, upper_bound) = PREDICTED_ROWS[query]
    rows = collect_rows(query(spark, awkward_dir))
    assert_same_rows([row[:-1] for row in rows], select(awkward_dir, statement))
    assert rows and all(lower_bound <= row[-1] <= upper_bound for row in rows)


def test_daily_forecast_beats_last_week_baseline_without_data_leakage(
    spark, data_dir, trips, tmp_path
):
    model = DailyRidershipForecast(
        spark, str(tmp_path), read_table(spark, data_dir, "calendar_days")
    )
    results = sorted(collect_rows(model.backtest(trips, HOLDOUT_START_DATE)))
    mae, baseline = scores(model)
    assert mae == pytest.approx(
        np.mean([abs(actual - predicted) for _, actual, predicted in results])
    )
    assert mae <= 0.85 * baseline

    recent_counts = [(day, count) for day, count, _ in results[-29:-1]] + [
        (results[-1][0], None)
    ]
    reloaded = DailyRidershipForecast(
        spark, str(tmp_path), read_table(spark, data_dir, "calendar_days")
    )
    next_day_forecast = max(
        collect_rows(
            reloaded.predict(
                create_literal_df(
                    spark, recent_counts, "start_date date, trip_count bigint"
                )
            )
        )
    )
    assert next_day_forecast[2] == pytest.approx(results[-1][2])

    change_date = date(2019, 6, 20)
    perturbed_results = model.backtest(
        trips.union(trips.where(F.col("start_date") >= change_date)), HOLDOUT_START_DATE
    )
    assert [
        row[2] for row in sorted(collect_rows(perturbed_results))[:20]
    ] == pytest.approx([row[2] for row in results[:20]])


def test_station_forecast_beats_last_week_baseline(spark, trips, tmp_path):
    model = StationDemandForecast(spark, str(tmp_path))
    results = model.backtest(trips, FIRST_HOLDOUT_MONDAY).toPandas()
    rmse, baseline = scores(model)
    assert rmse == pytest.approx(
        np.sqrt(((results.trip_count - results.predicted_trips) ** 2).mean())
    )
    assert rmse <= 0.9 * baseline


def test_duration_model_beats_median_baseline(spark, trips, stranger, tmp_path):
    model = TripDurationModel(spark, str(tmp_path))
    results = model.backtest(trips, HOLDOUT_START_DATE).toPandas()
    log_mae, baseline = scores(model)
    assert log_mae == pytest.approx(
        np.log(results.predicted_seconds / results.trip_duration).abs().mean()
    )
    assert log_mae <= 0.5 * baseline
    assert (
        TripDurationModel(spark, str(tmp_path))
        .predict(stranger)
        .first()
        .predicted_seconds
        > 0
    )


def test_user_type_classifier_meets_auc_threshold(spark, trips, stranger, tmp_path):
    model = UserTypeClassifier(spark, str(tmp_path))
    results = model.backtest(trips, HOLDOUT_START_DATE).toPandas()
    probabilities = results.customer_probability.to_numpy()
    is_customer = results.user_type == "Customer"
    auc = (probabilities[is_customer][:, None] > probabilities[~is_customer]).mean()
    assert auc >= 0.9
    assert scores(model)[0] == pytest.approx(auc, abs=0.005)
    assert (
        0
        <= UserTypeClassifier(spark, str(tmp_path))
        .predict(stranger)
        .first()
        .customer_probability
        <= 1
    )


def test_classifier_predicts_after_session_collects_observed_metrics(spark, tmp_path):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    riders = [
        {"user_type": "Subscriber", "trip_duration": 300},
        {"user_type": "Customer", "trip_duration": 3000},
    ]
    trips = [
        make_trip(start_time=start, **rider)
        for rider in riders
        for start in ("1/1/2019 8:00", "7/1/2019 8:00")
    ]
    results = (
        UserTypeClassifier(spark, str(tmp_path))
        .backtest(make_clean_df(spark, trips), HOLDOUT_START_DATE)
        .collect()
    )
    probabilities = {row.user_type: row.customer_probability for row in results}
    assert (
        len(results) == 2
        and probabilities["Subscriber"] < 0.5 < probabilities["Customer"]
    )


def test_single_class_training_data_yields_no_predictions(spark, tmp_path):
    trips = make_clean_df(
        spark, [make_trip(start_time="1/1/2019 8:00"), make_trip(user_type="Customer")]
    )
    assert (
        UserTypeClassifier(spark, str(tmp_path))
        .backtest(trips, HOLDOUT_START_DATE)
        .isEmpty()
    )


def test_birth_year_model_beats_median_baseline(spark, trips, stranger, tmp_path):
    model = BirthYearModel(spark, str(tmp_path))
    results = model.backtest(trips, HOLDOUT_START_DATE).where("is_usable").toPandas()
    mae, baseline = scores(model)
    assert mae == pytest.approx(
        (results.estimated_birth_year - results.birth_year).abs().mean()
    )
    assert mae <= 0.9 * baseline
    assert (
        1920
        <= BirthYearModel(spark, str(tmp_path))
        .predict(stranger)
        .first()
        .estimated_birth_year
        <= 2018
    )


def test_destination_model_beats_popularity_baseline(spark, data_dir, trips, tmp_path):
    model = DestinationModel(spark, str(tmp_path))
    results = collect_rows(model.backtest(trips, HOLDOUT_START_DATE).drop("position"))
    predicted_routes = set(results)
    covered_stations = {station for station, *_ in results}
    assert len(predicted_routes) == len(results)
    holdout_sql = f"SELECT start_station_id, if(start_hour < 12, 'am', 'pm'), end_station_id FROM clean WHERE {HOLDOUT_FILTER}"
    hits = [
        route in predicted_routes
        for route in select(data_dir, f"{holdout_sql} AND {KNOWN_STATIONS_FILTER}")
        if route[0] in covered_stations
    ]
    hit_rate, baseline = scores(model)
    assert hit_rate == pytest.approx(np.mean(hits))
    assert hit_rate >= 1.5 * baseline


def test_clusters_are_compact_and_stations_are_assigned_to_nearest_centroid(
    spark, data_dir, trips, tmp_path
):
    stations = (
        cluster_stations(trips, str(tmp_path)).orderBy("start_station_id").toPandas()
    )
    hours_sql = "SELECT list(start_hour) FROM clean WHERE start_station_id <> 0 GROUP BY start_station_id"
    departures = select(
        data_dir, f"{hours_sql} HAVING count(*) >= 20 ORDER BY start_station_id"
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for (hours,) in departures]
    )
    centroids = {
        cluster_id: profiles[stations.cluster_id == cluster_id].mean(axis=0)
        for cluster_id in set(stations.cluster_id)
    }
    assert len(centroids) == 4
    assert (
        stations.groupby("cluster_id").start_station_id.transform("min")
        == stations.cluster_id
    ).all()
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert stations.distance.tolist() == pytest.approx(min_distances.tolist())
    assert (min_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for row in cluster_means(spark, str(tmp_path)).read().collect():
        assert row.mean_profile == pytest.approx(centroids[row.cluster_id].tolist())


@pytest.mark.parametrize("hours", [[8, 8], [8, 8, 17], [8] * 40 + [9, 10, 11]])
def test_cluster_count_matches_distinct_profile_count_up_to_k(spark, tmp_path, hours):
    trips = [
        make_trip(start_station_id=station, start_time=f"6/1/2019 {hour}:00")
        for station, hour in enumerate(hours, 1)
    ]
    stations = cluster_stations(
        make_clean_df(spark, trips * 20), str(tmp_path)
    ).collect()
    assert len({station.cluster_id for station in stations}) == len(set(hours))
    assert {station.distance for station in stations} == {0}
