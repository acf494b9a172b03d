"""Trip destination recommendations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import trip_count
from tripmart.models.base import BacktestedModel
from tripmart.operators.stations import filter_known_station_trips
from tripmart.workspace import Workspace

_DAY_HALVES = ["am", "pm"]

# Weight of trips from the other half of the day. Including them stabilises rankings for low-traffic stations.
_OTHER_HALF_WEIGHT = 0.3


class DestinationModel(BacktestedModel):
    """Recommends the most frequent destinations for each start station and half of the day.

    Short lists are padded with the most popular destinations overall. The saved rankings serve as the model.
    """

    prediction_columns = (
        "start_station_id bigint, half_day string, position int, end_station_id bigint"
    )
    list_length = 5

    def backtest(self, trips: DataFrame, cutoff: date) -> DataFrame:
        half_day = (
            F.when(F.col("start_hour") < 12, "am").otherwise("pm").alias("half_day")
        )
        is_training = (F.col("start_date") < cutoff).alias("is_earlier")
        routes = filter_known_station_trips(trips).groupBy(
            is_training, "start_station_id", half_day, "end_station_id"
        )
        with Workspace(self.spark, "destinations") as workspace:
            routes = workspace.save(routes.agg(trip_count()))
            training = routes.filter("is_earlier")
            popularity = training.groupBy("end_station_id").agg(
                F.sum("trip_count").alias("popularity")
            )
            most_popular = popularity.orderBy(
                F.desc("popularity"), "end_station_id"
            ).take(self.list_length)
            if not most_popular:
                return self._no_predictions()
            top_station_ids = [row.end_station_id for row in most_popular]
            rankings = self._keep(self._rank(training, popularity, top_station_ids))
            self._report_hits(
                rankings, routes.filter(~F.col("is_earlier")), top_station_ids
            )
        return rankings

    def _rank(
        self, routes: DataFrame, popularity: DataFrame, top_station_ids: list[int]
    ) -> DataFrame:
        stations = routes.select("start_station_id").distinct()
        fallback_routes = stations.withColumn(
            "end_station_id", F.explode(F.lit(top_station_ids))
        )
        weight = F.when(F.col("seen_in") == F.col("half_day"), 1.0).otherwise(
            _OTHER_HALF_WEIGHT
        )
        rank_window = Window.partitionBy("start_station_id", "half_day").orderBy(
            F.desc_nulls_last("evidence"), F.desc("popularity"), "end_station_id"
        )
        return (
            routes.withColumnRenamed("half_day", "seen_in")
            .unionByName(fallback_routes, allowMissingColumns=True)
            .withColumn("half_day", F.explode(F.lit(_DAY_HALVES)))
            .groupBy("start_station_id", "half_day", "end_station_id")
            .agg(F.sum(F.col("trip_count") * weight).alias("evidence"))
            .join(popularity, "end_station_id")
            .withColumn("position", F.row_number().over(rank_window))
            .filter(F.col("position") <= self.list_length)
        )

    def _report_hits(
        self, rankings: DataFrame, holdout: DataFrame, top_station_ids: list[int]
    ) -> None:
        def hit_rate(is_hit: Column) -> Column:
            return F.sum(F.when(is_hit, F.col("trip_count")).otherwise(0)) / F.sum(
                "trip_count"
            )

        eligible_routes = holdout.join(rankings, "start_station_id", "left_semi")
        ranked_routes = eligible_routes.join(
            rankings, ["start_station_id", "half_day", "end_station_id"], "left"
        )
        hit_conditions = (
            F.col("position").isNotNull(),
            F.col("end_station_id").isin(top_station_ids),
        )
        self._report(ranked_routes, "hit rate", *map(hit_rate, hit_conditions))
