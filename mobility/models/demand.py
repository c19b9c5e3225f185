"""Models of daily pickups per zone based on calendar and weather features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    get,
    lit,
    log1p,
    posexplode,
    struct,
    tanh,
    when,
)

from mobility.functions.dates import is_holiday, is_weekend, iso_weekday
from mobility.functions.numbers import finite_or_null
from mobility.functions.readings import clean_reading, clean_non_negative_reading
from mobility.models.linear import LinearModel, Moments
from mobility.session import run_concurrently, materialize
from mobility.sources.warehouse import Warehouse

# Features count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12

# Minimum gust speed, in km/h, that counts as a storm. Storms suppress demand.
_STORM_GUSTS = 75.0

# Shrinkage prior: a zone's weekday share and overall share are weighted equally when this many
# of its trips are expected on that weekday.
_SHARE_PRIOR_TRIPS = 150.0

_RIDGE_PENALTY = 0.3

_WEEKDAYS = range(1, 8)


def fit_weather_effects(daily_zone_counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit an OLS regression of each zone's daily pickups on temperature, rain, wind and weekend.

    All zones share the same days and design matrix, so only one inversion is needed. A zone's
    coefficients are then weighted sums of its counts, so days with zero trips need no rows.
    ``daily_zone_counts`` includes trips with a null zone, because their dates count as observed.
    """
    features = {
        "per_degree": finite_or_null(col("temperature_2m_mean")),
        "per_mm": clean_non_negative_reading("precipitation_sum"),
        "per_kmh": clean_non_negative_reading("wind_speed_10m_max"),
        "weekend_effect": is_weekend("pickup_date"),
    }
    names = list(features)
    feature_cols = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    valid_weather = weather.select("pickup_date", *feature_cols).dropna()
    days = materialize(
        valid_weather.join(
            daily_zone_counts.select("pickup_date").distinct(), "pickup_date"
        )
    )
    moments = Moments.of(days, names)
    coefficients = [
        F.sum(col("trip_count") * weight).alias(name)
        for name, weight in _ols_weights(moments, names).items()
    ]
    # Safe to broadcast: one row per calendar day.
    return (
        daily_zone_counts.dropna(subset="pulocationid")
        .join(broadcast(days), "pickup_date")
        .groupBy("pulocationid")
        .agg(lit(moments.count).alias("day_count"), *coefficients)
    )


def _ols_weights(moments: Moments, names: list[str]) -> dict[str, Column]:
    """Return each coefficient's per-trip weight for a row's day; null if features are collinear."""
    if _is_collinear(moments.scatter):
        return dict.fromkeys(["intercept", *names], lit(None).cast("double"))
    inverse = np.linalg.inv(moments.scatter)
    intercept = LinearModel(
        names, moments.means, -moments.means @ inverse, 1 / moments.count
    )
    slopes = {
        name: LinearModel(names, moments.means, row, 0.0)
        for name, row in zip(names, inverse)
    }
    return {
        name: model.prediction()
        for name, model in {"intercept": intercept, **slopes}.items()
    }


def _is_collinear(scatter: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(scatter))
    return (
        not scale.all()
        or np.linalg.eigvalsh(scatter / np.outer(scale, scale))[0]
        < _COLLINEARITY_TOLERANCE
    )


@dataclass(frozen=True)
class DemandForecaster:
    """Forecasts daily citywide trips and allocates them to zones by weekday share.

    Most zones have too few trips to separate weather effects from noise, so a single citywide
    log-linear model estimates the weekday, holiday and weather effects for all zones.
    """

    city: LinearModel
    shares: DataFrame

    @classmethod
    def fit(cls, daily_zone_counts: DataFrame, weather: DataFrame) -> DemandForecaster:
        """Fit the model on ``trip_count`` per ``pulocationid`` and ``pickup_date``.

        The citywide model is a Huber regression, which downweights days with large residuals.
        The zone shares use the same per-day weights, regardless of each day's trip volume.
        """
        features = _day_features()
        # Safe to collect: one row per calendar day.
        table = (
            daily_zone_counts.groupBy("pickup_date")
            .agg(F.sum("trip_count").alias("trips"))
            .join(weather, "pickup_date", "left")
            .withColumns(features)
            .toArrow()
            .sort_by("pickup_date")
        )
        trips = table["trips"].to_numpy()
        feature_matrix = np.column_stack([table[name].to_numpy() for name in features])
        city_model, day_weights = LinearModel.fit_robustly(
            features, feature_matrix, np.log(trips), _RIDGE_PENALTY
        )
        effective_trips = day_weights * np.exp(city_model.level)
        columns = {
            "pickup_date": table["pickup_date"],
            "trips": effective_trips,
            "weight": effective_trips / trips,
        }
        days = daily_zone_counts.sparkSession.createDataFrame(pa.table(columns))
        # Safe to broadcast: one row per calendar day.
        weighted_counts = daily_zone_counts.join(
            broadcast(days), "pickup_date"
        ).withColumn("trip_count", col("trip_count") * col("weight"))
        return cls(city_model, _weekday_shares(weighted_counts, days))

    @classmethod
    def load(cls, warehouse: Warehouse) -> DemandForecaster:
        city_model = LinearModel.from_table(warehouse.load("demand_model_city"))
        return cls(city_model, warehouse.load("demand_model_shares"))

    def save(self, warehouse: Warehouse) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.save(
                "demand_model_city", self.city.to_table(warehouse.spark)
            ),
            lambda: warehouse.save("demand_model_shares", self.shares),
        )

    def predict(self, days: DataFrame, weather: DataFrame) -> DataFrame:
        """Return ``predicted_trips`` for every known zone on each ``pickup_date`` in ``days``.

        Missing weather features are imputed with their training means.
        """
        city_trips = (
            days.join(weather, "pickup_date", "left")
            .withColumns(_day_features())
            .select("pickup_date", exp(self.city.prediction()).alias("trips"))
            .withColumn("weekday", iso_weekday("pickup_date"))
        )
        predicted_trips = (col("trips") * col("share")).alias("predicted_trips")
        # Safe to broadcast: one row per calendar day.
        zone_days = self.shares.join(broadcast(city_trips), "weekday")
        return zone_days.select("pulocationid", "pickup_date", predicted_trips)


def _day_features() -> dict[str, Column]:
    """Build daily features. Weather terms are near-linear in normal ranges and saturate beyond."""
    weekday = iso_weekday("pickup_date")
    temperature = clean_reading("temperature_2m_mean")
    rain = clean_non_negative_reading("precipitation_sum")
    features = {
        **{f"weekday_{day}": weekday == day for day in _WEEKDAYS},
        "holiday": is_holiday("pickup_date"),
        "temperature": 5 * tanh(temperature / 50),
        "rain": 8 * tanh(log1p(rain) / 8),
        "storm": clean_non_negative_reading("wind_gusts_10m_max") >= _STORM_GUSTS,
    }
    return {name: value.cast("double") for name, value in features.items()}


def _weekday_shares(daily_zone_counts: DataFrame, days: DataFrame) -> DataFrame:
    """Compute each zone's ``share`` of trips per ``weekday``, shrunk towards its overall share."""
    weekday = iso_weekday("pickup_date")

    def build_total_aggs(count_col: str) -> list[Column]:
        sums = [
            F.sum(when(weekday == day, col(count_col)).otherwise(0))
            for day in _WEEKDAYS
        ]
        return [array(sums).alias("by_weekday"), F.sum(count_col).alias("total")]

    city_totals = days.agg(struct(build_total_aggs("trips")))
    overall_share = col("total") / col("city.total")
    expected_trips = overall_share * get("city.by_weekday", "place")
    lift = (col("trips") + _SHARE_PRIOR_TRIPS) / (expected_trips + _SHARE_PRIOR_TRIPS)
    return (
        daily_zone_counts.groupBy("pulocationid")
        .agg(*build_total_aggs("trip_count"))
        .withColumn("city", city_totals.scalar())
        .select("*", posexplode("by_weekday").alias("place", "trips"))
        .select(
            "pulocationid",
            (col("place") + 1).alias("weekday"),
            (overall_share * lift).alias("share"),
        )
    )
