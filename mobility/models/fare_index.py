"""Hourly fare index, adjusted for route mix.

A trip's amount is modelled as its route's base fare times its hour's index, such that the model
reproduces the total revenue of every route and every hour. Given the indexes, a route's base fare
has a closed form, which leaves a convex problem in 24 unknowns. Newton's method solves it in a
few passes over the routes, whereas alternating between route and hour fits can take hundreds.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, get, inline, lit, struct

from mobility.functions.dates import HOURS_PER_DAY, format_hour
from mobility.functions.numbers import is_finite
from mobility.operators.trips import get_trips_with_route
from mobility.schemas import ROUTE_KEYS
from mobility.session import materialize

# Convergence is quadratic, so the remaining error is roughly the square of this step size.
_STEP_TOLERANCE = 1e-6
_MAX_STEP_SIZE = 2.0
_MAX_ITERATIONS = 1000


class _Pass(NamedTuple):
    """Solver statistics evaluated at given index values. All fields are additive across routes."""

    loss: float
    trips: np.ndarray
    takings: np.ndarray
    shortfall: np.ndarray
    coupling: np.ndarray

    @classmethod
    def from_flat(cls, sums: np.ndarray) -> "_Pass":
        per_hour = sums[1:].reshape(-1, HOURS_PER_DAY)
        return cls(sums[0], *per_hour[:3], per_hour[3:])


_FLAT_SIZE = 1 + (3 + HOURS_PER_DAY) * HOURS_PER_DAY


def hourly_fare_index(trips: DataFrame) -> DataFrame:
    """Compute the paid trip count, unadjusted mean fare and ``fare_index`` for each hour.

    The index is normalized to a trip-weighted mean of 1. Groups of hours that share no routes
    are normalized separately.
    """
    paid_trips = get_trips_with_route(
        trips.filter(is_finite("total_amount") & (col("total_amount") > 0))
    )
    route_hour_totals = paid_trips.groupBy(*ROUTE_KEYS, "hour").agg(
        count("*").alias("trips"), F.sum("total_amount").alias("takings")
    )
    routes = materialize(
        route_hour_totals.groupBy(*ROUTE_KEYS)
        .agg(collect_list(struct("hour", "trips", "takings")).alias("hours"))
        .select("hours")
    )
    index = lit(_solve(routes).tolist())
    return (
        routes.select(inline("hours"))
        .groupBy("hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            (F.sum("takings") / F.sum("trips")).alias("average_fare"),
        )
        .withColumns({"fare_index": get(index, "hour"), "hour": format_hour("hour")})
    )


def _solve(routes: DataFrame) -> np.ndarray:
    log_index = np.zeros(HOURS_PER_DAY)
    current = _compute_iteration_stats(routes, log_index)
    components = _find_connected_hours(current.coupling)
    step = _newton_step(current, components)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return _normalize_to_unit_mean(
                np.exp(log_index + step), current.trips, components
            )
        candidate = _compute_iteration_stats(routes, log_index + step)
        # Tolerate floating-point summation error, which dominates loss changes near the optimum.
        if candidate.loss <= current.loss + 1e-12 * (
            abs(current.loss) + current.takings.sum()
        ):
            log_index, current = log_index + step, candidate
            step = _newton_step(current, components)
        else:
            step /= 2
    raise RuntimeError(f"the fare index did not converge in {_MAX_ITERATIONS} passes")


def _compute_iteration_stats(routes: DataFrame, log_index: np.ndarray) -> _Pass:
    hours_per_day = HOURS_PER_DAY

    # Keep this closure self-contained so that executors do not need this package installed.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch["hours"].flatten()
            indices = (
                batch["hours"].value_parent_indices().to_numpy(),
                totals.field("hour").to_numpy(),
            )
            trips, revenue = np.zeros((2, batch.num_rows, hours_per_day))
            trips[indices] = totals.field("trips").to_numpy()
            revenue[indices] = totals.field("takings").to_numpy()

            weights = trips * np.exp(log_index)
            route_weight = weights.sum(axis=1)
            route_revenue = revenue.sum(axis=1)
            shares = weights / route_weight[:, None]
            predicted = shares * route_revenue[:, None]
            loss = (
                route_revenue @ np.log(route_weight) - revenue.sum(axis=0) @ log_index
            )
            per_hour = [
                metric.sum(axis=0) for metric in (trips, revenue, revenue - predicted)
            ]
            sums = np.concatenate([[loss], *per_hour, (predicted.T @ shares).ravel()])
            yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

    sums = np.zeros(_FLAT_SIZE)
    partial_sums = routes.mapInArrow(compute_partial_sums, "slot bigint, value double")
    for position, value in partial_sums.groupBy("slot").sum("value").collect():
        sums[position] = value
    return _Pass.from_flat(sums)


def _find_connected_hours(coupling: np.ndarray) -> np.ndarray:
    """Label each hour with the earliest hour in its connected component, via shared routes."""
    adjacency = (coupling > 0) | np.eye(HOURS_PER_DAY, dtype=bool)
    return np.linalg.matrix_power(adjacency, HOURS_PER_DAY).argmax(axis=1)


def _newton_step(stats: _Pass, components: np.ndarray) -> np.ndarray:
    """Compute a capped Newton step, fixing each component's earliest hour as only ratios matter."""
    edge_weights = stats.coupling * (1 - np.eye(HOURS_PER_DAY))
    hessian = np.diag(edge_weights.sum(axis=1)) - edge_weights
    is_free = components != np.arange(HOURS_PER_DAY)
    step = np.zeros(HOURS_PER_DAY)
    step[is_free] = np.linalg.solve(
        hessian[np.ix_(is_free, is_free)], stats.shortfall[is_free]
    )
    return step * _MAX_STEP_SIZE / max(np.abs(step).max(), _MAX_STEP_SIZE)


def _normalize_to_unit_mean(
    index: np.ndarray, trips: np.ndarray, components: np.ndarray
) -> np.ndarray:
    weights = np.maximum(trips, 1)
    return (
        index
        * np.bincount(components, weights)[components]
        / np.bincount(components, weights * index)[components]
    )
