"""Hourly fare estimates for dates and routes with no recorded trips."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    cos,
    greatest,
    hypot,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    radians,
    try_divide,
    when,
    xxhash64,
)

from mobility.functions.dates import format_hour
from mobility.functions.numbers import is_finite
from mobility.models.fares import FareModel
from mobility.operators.joins import broadcast_if_small
from mobility.operators.trips import get_trips_with_route
from mobility.schemas import PICKUP_TIME, ROUTE_KEYS
from mobility.session import run_concurrently, materialize

# Quantiles that bound the 80% prediction interval.
_INTERVAL_QUANTILES = [0.1, 0.9]
_QUANTILE_ACCURACY = 1000
_FOLDS = 5

# Minimum effective trip count to use a route's own distance. A single meter fault is well below it.
_MIN_EVIDENCE = 0.25


@dataclass(frozen=True)
class DistanceEstimator:
    """Estimates the trip distance between two zones and reports the method used as ``basis``.

    The basis is ``route`` if trips were observed between them in either direction, ``map`` if both
    zones have coordinates, and otherwise ``city``, the mean distance of all trips.
    """

    routes: DataFrame
    centres: DataFrame
    miles_per_degree: float | None
    city_miles: float | None

    @classmethod
    def fit(cls, route_stats: DataFrame, zones: DataFrame) -> DistanceEstimator:
        """Fit the estimator on the ``trips`` and total ``miles`` of each route."""
        directed_routes = route_stats.select(*ROUTE_KEYS, "trips", "miles")
        mean_miles = F.sum("miles") / F.sum("trips")
        routes = (
            directed_routes.union(
                directed_routes.select(*reversed(ROUTE_KEYS), "trips", "miles")
            )
            .groupBy(*ROUTE_KEYS)
            .agg(mean_miles.alias("route_miles"), F.sum("trips").alias("evidence"))
            .filter(col("evidence") >= _MIN_EVIDENCE)
        )
        valid_zones = zones.filter(
            (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
        )
        centroids = broadcast_if_small(
            valid_zones.select("zone_id", "latitude", "longitude")
        )
        mapped_miles = F.sum(when(col("degrees") > 0, col("miles")))
        miles_per_degree = try_divide(
            mapped_miles, F.sum(col("degrees") * col("trips"))
        )
        rates = (
            _with_centroid_distance(directed_routes, centroids)
            .agg(miles_per_degree, mean_miles)
            .first()
        )
        return cls(broadcast_if_small(materialize(routes)), centroids, *rates)

    def guess(self, trips: DataFrame) -> DataFrame:
        """Add ``likely_miles`` and ``basis``, which are null only if there was no training data."""
        estimates = {
            "route": col("route_miles"),
            "map": when(col("degrees") > 0, col("degrees") * self.miles_per_degree),
            "city": lit(self.city_miles).cast("double"),
        }
        miles = coalesce(*estimates.values()).alias("likely_miles")
        basis = coalesce(
            *[when(value.isNotNull(), name) for name, value in estimates.items()]
        )
        joined = _with_centroid_distance(
            trips.join(self.routes, list(ROUTE_KEYS), "left"), self.centres
        )
        return joined.select(*trips.columns, miles, basis.alias("basis"))


@dataclass(frozen=True)
class FareEstimator:
    """Estimates fares and prediction intervals for trips of unknown distance."""

    model: FareModel
    distances: DistanceEstimator
    wet_days: DataFrame
    ranges: dict[str, list[float]]

    @classmethod
    def fit(
        cls, trips: DataFrame, zones: DataFrame, wet_days: DataFrame
    ) -> FareEstimator:
        """Fit the estimator on all trips with a route and a positive, finite distance and amount.

        Prediction intervals are calibrated with a separate model on an 80/20 train/holdout split
        by pickup time hash. The intervals are null if the split leaves nothing to evaluate.
        """
        positive_trips = trips.filter("trip_distance > 0 AND total_amount > 0")
        paid_trips = get_trips_with_route(
            positive_trips.filter(
                is_finite("trip_distance") & is_finite("total_amount")
            )
        )
        is_held_out = pmod(xxhash64(PICKUP_TIME), lit(_FOLDS)) == 0

        def fit_models(
            training_trips: DataFrame,
        ) -> tuple[FareModel, DistanceEstimator]:
            model = FareModel.fit_robustly(training_trips, wet_days)
            return model, DistanceEstimator.fit(model.routes, zones)

        def calibrate_intervals() -> dict[str, list[float]]:
            model, distance_estimator = fit_models(paid_trips.filter(~is_held_out))
            holdout = distance_estimator.guess(paid_trips.filter(is_held_out))
            ratio = try_divide("total_amount", "predicted_fare")
            intervals = (
                model.quote(
                    holdout.withColumn("trip_distance", col("likely_miles")), wet_days
                )
                .groupBy("basis")
                .agg(percentile_approx(ratio, _INTERVAL_QUANTILES, _QUANTILE_ACCURACY))
            )
            return {basis: bounds for basis, bounds in intervals.collect() if bounds}

        models, intervals = run_concurrently(
            trips.sparkSession, lambda: fit_models(paid_trips), calibrate_intervals
        )
        return cls(*models, wet_days, intervals)

    def estimate(self, zone_requests: DataFrame) -> DataFrame:
        """Return 24 hourly estimates per request without a shuffle, applying any distance cap."""
        assumed_distance = greatest(least("likely_miles", "reach"), lit(0.0))
        trips = self.distances.guess(zone_requests).dropna(subset="basis")
        fares = col("predicted_fares")
        fare = col("estimated_fare")
        return (
            self.model.quote_every_hour(
                trips.withColumn("trip_distance", assumed_distance), self.wet_days
            )
            .withColumn("cheapest_hour", array_position(fares, array_min(fares)) - 1)
            .select("*", posexplode_outer(fares).alias("hour", "estimated_fare"))
            .select(
                "request_id",
                format_hour("hour").alias("hour"),
                fare,
                (fare * self._range_factor(min)).alias("low_fare"),
                (fare * self._range_factor(max)).alias("high_fare"),
                (col("hour") == col("cheapest_hour")).alias("is_cheapest"),
                col("trip_distance").alias("assumed_distance"),
                "basis",
            )
        )

    def _range_factor(self, bound_fn: Callable) -> Column:
        """Return an interval bound's multiplier for a row's basis, or the widest if uncalibrated."""
        factors = {
            basis: bound_fn(1.0, *ratios) for basis, ratios in self.ranges.items()
        }
        cases = [
            when(col("basis") == basis, factor) for basis, factor in factors.items()
        ]
        return coalesce(
            *cases, lit(bound_fn(factors.values(), default=None)).cast("double")
        )


def _with_centroid_distance(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the straight-line distance between the zone centroids, in ``degrees`` of latitude."""
    origin, destination = ROUTE_KEYS
    delta_north = col("to_latitude") - col("from_latitude")
    delta_east = (col("to_longitude") - col("from_longitude")) * cos(
        radians("from_latitude")
    )
    return (
        df.join(
            centroids.toDF(origin, "from_latitude", "from_longitude"), origin, "left"
        )
        .join(
            centroids.toDF(destination, "to_latitude", "to_longitude"),
            destination,
            "left",
        )
        .withColumn("degrees", hypot(delta_north, delta_east))
    )
