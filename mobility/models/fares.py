"""Fare prediction model trained on historical trips."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    percentile_approx,
    transform,
    try_divide,
)

from mobility.functions.dates import HOURS_PER_DAY, is_weekend
from mobility.operators.joins import fits_broadcast
from mobility.operators.trips import get_trips_with_route
from mobility.schemas import ROUTE_KEYS
from mobility.session import run_concurrently, materialize
from mobility.sources.warehouse import Warehouse

# Upper bounds on the trips used to train and evaluate quotes for a known distance.
MAX_MILES, MAX_DOLLARS = 100, 500

# Shrinkage priors: a route's surcharge gets half weight at this many trips, and a zone's at this
# many fully weighted routes.
_ROUTE_PRIOR_TRIPS = 8.0
_ZONE_PRIOR_ROUTES = 2.0

# A trip gets half weight if it is above or below the expected fare for its distance by this factor.
_HALF_WEIGHT_RESIDUAL = 3.0

# Medians have a relative rank error of at most 1 / accuracy. This keeps shuffled sketches small.
_MEDIAN_ACCURACY = 100

# The tariff has a price for each slot: a combination of an hour and one of four day types.
_DAY_TYPE_COLUMNS = ["is_weekend", "is_wet"]
_DAY_TYPES = list(itertools.product([False, True], repeat=2))
_SLOTS = [(*day_type, hour) for day_type in _DAY_TYPES for hour in range(HOURS_PER_DAY)]


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips that have a route and a plausible distance and amount."""
    miles = col("trip_distance")
    amount = col("total_amount")
    is_in_range = (
        (miles > 0) & (miles <= MAX_MILES) & (amount > 0) & (amount <= MAX_DOLLARS)
    )
    return get_trips_with_route(trips.filter(is_in_range))


@dataclass(frozen=True)
class FareModel:
    """Predicts fares as a citywide tariff plus zone and route surcharges.

    ``tariff`` holds 24 hourly ``per_ride`` and ``per_mile`` prices for each day type. Tolls,
    airport fees and flat fares appear as per-route residuals. Each residual is decomposed into
    pickup zone, drop-off zone and route effects, so an unseen route still gets its zone effects.
    Effects are shrunk towards zero, more strongly for small samples. ``routes`` holds these
    effects and each route's ``trips``, ``miles`` and ``takings`` (revenue).
    """

    tariff: DataFrame
    routes: DataFrame

    @classmethod
    def fit(cls, usable_trips: DataFrame, wet_days: DataFrame) -> FareModel:
        """Fit in two passes over the trips. ``wet_days`` has ``is_wet`` per ``pickup_date``."""
        trips = _with_day_type(usable_trips, wet_days)
        tariff = _fit_tariff(trips, lit(1.0))
        residual = col("total_amount") - _tariff_fare(col("hour"))
        routes = (
            trips.join(broadcast(tariff), _DAY_TYPE_COLUMNS)
            .groupBy(*ROUTE_KEYS)
            .agg(
                F.count("*").alias("trips"),
                F.sum("trip_distance").alias("miles"),
                F.sum("total_amount").alias("takings"),
                avg(residual).alias("unexplained"),
            )
        )
        return cls(tariff, materialize(_decompose_residuals(routes)))

    @classmethod
    def fit_robustly(cls, paid_trips: DataFrame, wet_days: DataFrame) -> FareModel:
        """Fit on trips of any positive distance and amount, tolerating outliers like meter faults.

        The tariff is fitted twice, smoothly downweighting trips by their error: first against a
        line through the median trip, then against the initial tariff. Routes are summarized by
        medians, and those with larger residuals need more trips to reach the same weight.
        ``trips`` holds that effective trip count, and ``takings`` is omitted.
        """
        trips = _with_day_type(paid_trips, wet_days)
        miles = col("trip_distance")
        amount = col("total_amount")
        medians = paid_trips.agg(_median(miles), _median(amount)).first()
        median_miles, median_fare = (value or 1.0 for value in medians)
        fare_scale = (1 + miles / median_miles) / 2

        def compute_weight(expected: Column) -> Column:
            error_ratio = greatest(try_divide(amount, expected), expected / amount)
            # Errors grow with the fare, so rescale to avoid giving long trips extra leverage.
            return 1 / (1 + (error_ratio / _HALF_WEIGHT_RESIDUAL) ** 8) / fare_scale**2

        initial_tariff = broadcast(
            _fit_tariff(trips, compute_weight(fare_scale * median_fare))
        )
        tariff = _fit_tariff(
            trips.join(initial_tariff, _DAY_TYPE_COLUMNS),
            compute_weight(_tariff_fare(col("hour"))),
        )

        count = F.count("*")
        residual = _median(amount - _tariff_fare(col("hour")))
        effective_count = count / (1 + (residual / median_fare / count) ** 2)
        routes = (
            trips.join(broadcast(tariff), _DAY_TYPE_COLUMNS)
            .groupBy(*ROUTE_KEYS)
            .agg(
                effective_count.alias("trips"),
                (effective_count * _median(miles)).alias("miles"),
                residual.alias("unexplained"),
            )
            .filter(col("trips") > 0)
        )
        return cls(tariff, materialize(_decompose_residuals(routes)))

    @classmethod
    def load(cls, warehouse: Warehouse) -> FareModel:
        return cls(
            warehouse.load("fare_model_tariff"), warehouse.load("fare_model_routes")
        )

    def save(self, warehouse: Warehouse) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.save("fare_model_tariff", self.tariff),
            lambda: warehouse.save("fare_model_routes", self.routes),
        )

    def mean_amount(self) -> Column:
        """Return the mean total amount of the training trips."""
        return self.routes.agg(F.sum("takings") / F.sum("trips")).scalar()

    def quote(self, trips: DataFrame, wet_days: DataFrame) -> DataFrame:
        """Add ``predicted_fare`` from route, ``trip_distance``, ``pickup_date`` and ``hour``."""
        fare = _quoted_fare(col("hour")).alias("predicted_fare")
        return self._with_prices(trips, wet_days).select(*trips.columns, fare)

    def quote_every_hour(self, trips: DataFrame, wet_days: DataFrame) -> DataFrame:
        """Add an array of 24 hourly ``predicted_fares``. Like ``quote``, but needs no ``hour``."""
        fares = transform("per_ride", lambda _, hour: _quoted_fare(hour)).alias(
            "predicted_fares"
        )
        return self._with_prices(trips, wet_days).select(*trips.columns, fares)

    def _with_prices(self, trips: DataFrame, wet_days: DataFrame) -> DataFrame:
        """Add the tariff for each trip's day type and its total zone and route ``surcharge``."""
        effect_keys = {
            "pickup_part": ROUTE_KEYS[:1],
            "dropoff_part": ROUTE_KEYS[1:],
            "route_part": ROUTE_KEYS,
        }
        can_broadcast = fits_broadcast(self.routes.count(), len(ROUTE_KEYS) + 1)
        joined = _with_day_type(trips, wet_days).join(
            broadcast(self.tariff), _DAY_TYPE_COLUMNS
        )
        for effect, keys in effect_keys.items():
            lookup = self.routes.groupBy(*keys).agg(F.max(effect).alias(effect))
            joined = joined.join(
                broadcast(lookup) if can_broadcast else lookup, list(keys), "left"
            )
        return joined.withColumn(
            "surcharge", sum(coalesce(effect, lit(0.0)) for effect in effect_keys)
        )


def _with_day_type(trips: DataFrame, wet_days: DataFrame) -> DataFrame:
    """Add ``is_weekend`` and ``is_wet`` (false if unknown). Broadcasts only one row per day."""
    joined = trips.join(broadcast(wet_days), "pickup_date", "left").fillna(
        {"is_wet": False}
    )
    return joined.withColumn("is_weekend", is_weekend("pickup_date"))


def _tariff_fare(hour: Column) -> Column:
    return get("per_ride", hour) + get("per_mile", hour) * col("trip_distance")


def _quoted_fare(hour: Column) -> Column:
    return greatest(_tariff_fare(hour) + col("surcharge"), lit(0.0))


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _fit_tariff(trips: DataFrame, weight: Column) -> DataFrame:
    """Fit a weighted ridge regression of the amount on per-ride and per-mile slot features.

    Only the distance varies within a slot, so five sums per slot are sufficient statistics.
    """
    miles = col("trip_distance")
    amount = col("total_amount")
    terms = [
        weight,
        weight * miles,
        weight * miles * miles,
        weight * amount,
        weight * amount * miles,
    ]
    sums = np.zeros((len(_SLOTS), len(terms)))
    for row in (
        trips.groupBy(*_DAY_TYPE_COLUMNS, "hour").agg(*map(F.sum, terms)).collect()
    ):
        sums[_SLOTS.index(row[:3])] = row[3:]
    count, distance, distance_squared, revenue, revenue_times_distance = sums.T

    x_ride, x_mile = _slot_features()
    cross_terms = (x_ride.T * distance) @ x_mile
    gram = np.block(
        [
            [(x_ride.T * count) @ x_ride, cross_terms],
            [cross_terms.T, (x_mile.T * distance_squared) @ x_mile],
        ]
    )
    rhs = np.concatenate([x_ride.T @ revenue, x_mile.T @ revenue_times_distance])
    # The first feature is the intercept (base fare), which is left almost unregularized.
    penalty = np.diag([1e-6] + [1.0] * (len(gram) - 1))
    ride_coefs, mile_coefs = np.split(
        np.linalg.solve(gram + penalty, rhs), [x_ride.shape[1]]
    )

    prices = {
        "per_ride": (x_ride @ ride_coefs).reshape(-1, HOURS_PER_DAY).tolist(),
        "per_mile": (x_mile @ mile_coefs).reshape(-1, HOURS_PER_DAY).tolist(),
    }
    day_types = dict(zip(_DAY_TYPE_COLUMNS, zip(*_DAY_TYPES)))
    return trips.sparkSession.createDataFrame(pa.table(day_types | prices))


def _slot_features() -> tuple[np.ndarray, np.ndarray]:
    """Build per-ride (night, rush hour) and per-mile (weekend, rain, traffic) design matrices."""
    weekend, wet, hour = (np.array(column) for column in zip(*_SLOTS))
    intercept = np.ones(len(_SLOTS))
    angle = 2 * np.pi * hour / HOURS_PER_DAY
    night = (hour < 6) | (hour >= 20)
    rush_hour = (hour >= 16) & (hour < 20) & ~weekend
    fourier_terms = [
        trig_fn(order * angle) for order in (1, 2) for trig_fn in (np.sin, np.cos)
    ]
    per_ride = [intercept, night, rush_hour]
    per_mile = [intercept, weekend, wet, *fourier_terms]
    return np.column_stack(per_ride), np.column_stack(per_mile)


def _decompose_residuals(routes: DataFrame) -> DataFrame:
    """Split each route's ``unexplained`` residual into pickup, drop-off and route effects."""
    route_weight = col("trips") / (col("trips") + _ROUTE_PRIOR_TRIPS)

    def compute_zone_effect(zone_col: str, residual: Column) -> Column:
        zone_window = Window.partitionBy(zone_col)
        total_weight = F.sum(route_weight).over(zone_window) + _ZONE_PRIOR_ROUTES
        return F.sum(route_weight * residual).over(zone_window) / total_weight

    residual_after_pickup = col("unexplained") - col("pickup_part")
    return (
        routes.withColumn(
            "pickup_part", compute_zone_effect("pulocationid", col("unexplained"))
        )
        .withColumn(
            "dropoff_part", compute_zone_effect("dolocationid", residual_after_pickup)
        )
        .withColumn(
            "route_part", route_weight * (residual_after_pickup - col("dropoff_part"))
        )
        .drop("unexplained")
    )
