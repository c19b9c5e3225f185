"""Jobs that train models on trip and weather data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from mobility.functions.dates import dates_in_month, extract_month_key
from mobility.models import clusters
from mobility.models.demand import DemandForecaster, fit_weather_effects
from mobility.models.fare_estimates import FareEstimator
from mobility.models.fare_index import hourly_fare_index
from mobility.models.fares import FareModel, filter_usable_trips
from mobility.operators import fallbacks, questions
from mobility.operators.trip_weather import (
    get_weather_by_pickup_date,
    classify_wet_days,
)
from mobility.operators.trips import DailyTripCounts, filter_has_pickup_zone
from mobility.schemas import PICKUP_TIME, ROUTE_KEYS
from mobility.session import run_concurrently, materialize
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each zone's daily trip count on temperature, rainfall, wind and a weekend flag.

    Uses ordinary least squares over all days with trips in the city and usable weather data.
    The coefficients are null if the regression has no unique solution.
    """
    inputs = InputTables(spark, data_dir)
    daily_counts = DailyTripCounts(inputs.trips(), "pulocationid").counts()
    return fit_weather_effects(
        daily_counts, get_weather_by_pickup_date(inputs.daily_weather())
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_month: int,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast each zone's daily pickups for a held-out month, training on earlier months.

    The model is saved to the ``demand_model`` tables and reloaded for prediction. Error metrics
    for the model and a baseline (the zone's daily mean) are written to ``demand_model_errors``.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    weather = get_weather_by_pickup_date(inputs.daily_weather())
    join_keys = ["pulocationid", "pickup_date"]
    trips = inputs.trips().filter(col("file_month") <= held_out_month)
    daily_counts = DailyTripCounts(trips, "pulocationid").counts()
    training = daily_counts.filter(extract_month_key("pickup_date") < held_out_month)
    DemandForecaster.fit(filter_has_pickup_zone(training), weather).save(warehouse)

    forecast_dates = explode(dates_in_month(lit(held_out_month))).alias("pickup_date")
    forecast = materialize(
        DemandForecaster.load(warehouse)
        .predict(spark.range(1, numPartitions=1).select(forecast_dates), weather)
        .join(daily_counts, join_keys, "left")
        .select(
            *join_keys,
            coalesce("trip_count", lit(0)).alias("actual_trips"),
            "predicted_trips",
        )
    )
    training_day_count = training.agg(count_distinct("pickup_date")).scalar()
    baselines = (
        training.groupBy("pulocationid")
        .agg(F.sum("trip_count").alias("total"))
        .withColumn("baseline", col("total") / training_day_count)
    )
    evaluation = forecast.join(baselines, "pulocationid")
    _report_error_metrics(
        warehouse, "demand_model_errors", evaluation, "actual_trips", "predicted_trips"
    )
    return forecast


def fare_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_month: int,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train a fare model on route, distance, time and rain, and score the held-out trips.

    The model is trained on trips before ``held_out_month``, saved to the ``fare_model`` tables and
    reloaded to score the remaining trips into ``fare_predictions``. Error metrics for the model
    and a baseline (the mean amount) are written to ``fare_model_errors``.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    wet_days = materialize(classify_wet_days(inputs.daily_weather()))
    usable_trips = filter_usable_trips(inputs.trips())
    is_held_out = col("file_month") >= held_out_month
    FareModel.fit(usable_trips.filter(~is_held_out), wet_days).save(warehouse)

    model = FareModel.load(warehouse)
    predictions = model.quote(usable_trips.filter(is_held_out), wet_days).select(
        PICKUP_TIME, *ROUTE_KEYS, "trip_distance", "total_amount", "predicted_fare"
    )
    stored_predictions = warehouse.save("fare_predictions", predictions)
    evaluation = stored_predictions.withColumn("baseline", model.mean_amount())
    _report_error_metrics(
        warehouse, "fare_model_errors", evaluation, "total_amount", "predicted_fare"
    )
    return stored_predictions


def request_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fares for all 24 hours for zone requests with no matching trips.

    ``is_cheapest`` flags the likely cheapest hour, and ``low_fare`` to ``high_fare`` is the
    interval that covered 80% of held-out fares. The model is trained on all months. ``basis`` is
    the source of ``assumed_distance``: the ``route``, the ``map`` or the ``city`` as a whole.
    """
    inputs = InputTables(spark, data_dir)
    trips = inputs.trips()
    wet_days = materialize(classify_wet_days(inputs.daily_weather()))

    def find_unmatched() -> DataFrame:
        requests = questions.parse_zone_requests(inputs.requests())
        return fallbacks.find_unmatched_requests(requests, trips)

    unmatched_requests, estimator = run_concurrently(
        spark,
        find_unmatched,
        lambda: FareEstimator.fit(trips, inputs.zones(), wet_days),
    )
    return estimator.estimate(unmatched_requests)


def hour_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly fare index that controls for differences in route mix.

    An hour with a ``fare_index`` of 0.9 is 10% cheaper than usual on the same routes.
    """
    return hourly_fare_index(InputTables(spark, data_dir).trips())


def zone_hour_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = 4,
    min_trips: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster pickup zones by hourly demand profile, e.g. commuter, office and nightlife zones.

    A zone's profile is its share of pickups in each of the 24 hours. ``distance`` is the distance
    from that profile to its cluster centroid.
    """
    trips = InputTables(spark, data_dir).trips()
    return clusters.cluster_zone_profiles(trips, cluster_count, min_trips, seed)


def weather_day_types(
    spark: SparkSession, data_dir: str, *, type_count: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster daily weather across all locations and label each stored day with its cluster."""
    return clusters.cluster_weather_days(
        InputTables(spark, data_dir).location_weather(), type_count, seed
    )


def _report_error_metrics(
    warehouse: Warehouse, name: str, rows: DataFrame, actual: str, predicted: str
) -> None:
    """Save and log the mean absolute and summed squared errors of the model and ``baseline``."""
    metrics = []
    for predictor, column in (("model", predicted), ("baseline", "baseline")):
        error = col(column) - col(actual)
        metrics += [
            avg(F.abs(error)).alias(f"{predictor}_mean_absolute_error"),
            F.sum(error * error).alias(f"{predictor}_summed_squared_error"),
        ]
    report = warehouse.save(name, rows.agg(count("*").alias("held_out_rows"), *metrics))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, report.first().asDict())
