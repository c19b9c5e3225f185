"""Tests for model accuracy on held-out data and for clustering quality."""

import datetime as dt
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from mobility.models.clusters import assign_clusters
from mobility.plans import examples, learning
from mobility.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    moment,
    query_duckdb,
    make_request,
    rows,
    trip,
)


def squared_distances_to_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    means = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, labels.max() + 1)]
    )
    return ((points[:, None, :] - means) ** 2).sum(axis=2)


@pytest.mark.parametrize(("scale", "most"), [("sf0.001", 1.1), ("sf0.1", 0.8)])
def test_demand_forecast_error_is_bounded_relative_to_baseline(
    spark, data_root, warehouse, scale, most
):
    data_dir = str(data_root / scale)
    query = """-- uses: zone_counts, daily_counts
        SELECT pulocationid,
               sum(trip_count) / (SELECT count(*) FROM daily_counts WHERE date < '2024-07-01')
        FROM zone_counts WHERE date < '2024-07-01' GROUP BY pulocationid"""
    baseline = dict(rows(query_duckdb(data_dir, query)))
    counts = {
        (zone, date): count
        for zone, date, count in rows(
            query_duckdb(data_dir, "-- uses: zone_counts\nFROM zone_counts")
        )
    }

    forecast = rows(
        examples.zone_demand_forecast(spark, data_dir, warehouse_dir=warehouse)
    )
    assert len({row[:2] for row in forecast}) == len(forecast) == 31 * len(baseline)
    assert all(
        actual == counts.get((zone, date), 0) and predicted >= 0
        for zone, date, actual, predicted in forecast
    )
    model_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in forecast)
    baseline_error = sum(
        (actual - baseline[zone]) ** 2 for zone, _, actual, _ in forecast
    )
    assert model_error <= most * baseline_error

    metrics = Warehouse(spark, warehouse).load("demand_model_errors")
    assert_same_rows(
        rows(metrics, "model_summed_squared_error", "baseline_summed_squared_error"),
        [(model_error, baseline_error)],
    )


def test_forecast_is_robust_to_single_demand_spike(spark, data):
    dates = [
        moment("2024-01-01 10:00") + dt.timedelta(days=offset) for offset in range(182)
    ]
    regular_trips = [
        trip(date, route=(zone, 1)) for date in dates for zone in (1, 2)
    ] * 10
    spike_trips = [trip("2024-03-16 20:00", route=(1, 1))] * 5000
    forecast = examples.zone_demand_forecast(
        spark, data(trips=regular_trips + spike_trips)
    )
    assert all(
        8.5 < predicted < 11.5 for (predicted,) in rows(forecast, "predicted_trips")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fare_model_halves_baseline_error(spark, data_root, warehouse, scale):
    data_dir = str(data_root / scale)
    query = """-- uses: routed
        SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, total_amount
        FROM routed
        WHERE trip_distance > 0 AND trip_distance <= 100
          AND total_amount > 0 AND total_amount <= 500"""
    valid_trips = rows(query_duckdb(data_dir, query))
    cutoff = moment("2024-07-01")
    train_mean = np.mean(
        [actual for pickup, *_, actual in valid_trips if pickup < cutoff]
    )
    held_out = [row for row in valid_trips if row[0] >= cutoff]

    scored = rows(examples.fare_prediction(spark, data_dir, warehouse_dir=warehouse))
    assert [row[:5] for row in scored] == held_out
    model_error = np.mean([abs(actual - predicted) for *_, actual, predicted in scored])
    baseline_error = np.mean([abs(actual - train_mean) for *_, actual in held_out])
    assert model_error <= baseline_error / 2

    metrics = Warehouse(spark, warehouse).load("fare_model_errors")
    assert_same_rows(
        rows(metrics, "model_mean_absolute_error", "baseline_mean_absolute_error"),
        [(model_error, baseline_error)],
    )


def test_held_out_trips_do_not_leak_into_predictions(spark, awkward_data, data):
    tables = {
        name: pq.read_table(f"{awkward_data}/{name}.parquet").to_pylist()
        for name in ("trips", "daily_weather")
    }
    train_trips = [row for row in tables["trips"] if row["file_month"] < 202407]
    predictions = []
    for held_out in (
        [trip("2024-07-02 10:00", 10.0)],
        [trip("2024-07-02 10:00", 400.0)] * 50,
    ):
        data_dir = data(
            trips=train_trips + held_out, daily_weather=tables["daily_weather"]
        )
        demand = rows(
            examples.zone_demand_forecast(spark, data_dir),
            "pulocationid",
            "pickup_date",
            "predicted_trips",
        )
        fares = rows(examples.fare_prediction(spark, data_dir), "predicted_fare")[:1]
        assert all(math.isfinite(row[-1]) for row in demand + fares)
        predictions.append((demand, fares))
    for first_run, second_run in zip(*predictions):
        assert_same_rows(first_run, second_run)


def test_every_request_without_data_gets_24_estimates(spark, any_data):
    query = """-- uses: checked, fare_answers
        SELECT request_id, distance_cap FROM checked ANTI JOIN fare_answers USING (request_id)
        WHERE pickup_id IS NOT NULL"""
    distance_caps = dict(rows(query_duckdb(any_data, query)))
    estimates = learning.request_fare_estimates(spark, any_data).toArrow().to_pandas()

    by_request = estimates.groupby("request_id")
    assert by_request.size().to_dict() == dict.fromkeys(distance_caps, 24)
    assert (by_request.hour.nunique() == 24).all()
    cheapest = estimates[estimates.is_cheapest]
    min_fares = by_request.estimated_fare.min()
    assert sorted(zip(cheapest.request_id, cheapest.estimated_fare)) == list(
        min_fares.items()
    )
    assert estimates.estimated_fare.between(
        estimates.low_fare, estimates.high_fare
    ).all()
    for request_id, miles in by_request.assumed_distance.max().items():
        assert distance_caps[request_id] is None or miles <= max(
            distance_caps[request_id], 0
        )


@pytest.mark.parametrize("large", [False, True])
def test_estimates_use_latest_month_and_long_trips_but_ignore_outliers(
    spark, data, as_if_large, large
):
    if large:
        as_if_large()

    def make_trips(month: str, count: int, *trip_args) -> list[dict]:
        start = moment(f"2024-{month}-01")
        return [
            trip(start + dt.timedelta(minutes=17 * n), *trip_args) for n in range(count)
        ]

    trips = make_trips("01", 1000, 10.0, (1, 2), 2.0) + make_trips(
        "02", 1000, 22.0, (1, 3), 6.0
    )
    trips += make_trips("03", 500, 80.0, (7, 8), 2.0) + make_trips(
        "01", 200, 700.0, (9, 10), 150.0
    )
    trips += make_trips("01", 9, 1e9, (1, 2), 2.0) + make_trips(
        "02", 9, 10.0, (1, 2), 1e5
    )
    trips += make_trips("02", 1, 1e300, (1, 4), 2.0) + make_trips(
        "02", 1, 12.0, (5, 2), 1e308
    )
    routes = [("1", "2"), ("7", "8"), ("9", "10")]
    requests = [make_request(i, "20240510", *route) for i, route in enumerate(routes)]
    estimates = learning.request_fare_estimates(
        spark, data(trips=trips, requests=requests)
    )
    for request_id, fare, basis in rows(
        estimates, "request_id", "estimated_fare", "basis"
    ):
        assert (fare, basis) == (
            pytest.approx([10, 80, 700][request_id], rel=0.05, abs=1),
            "route",
        )


def test_fare_estimates_are_accurate_on_held_out_days(spark, sample_data, data):
    trips = pq.read_table(f"{sample_data}/trips.parquet").to_pylist()
    april_trips = [row for row in trips if row["file_month"] == 202404]
    held_out = [
        row
        for row in random.Random(1).sample(april_trips, 1500)
        if str(row["tpep_pickup_datetime"]).startswith("2024-04")
        and (row["total_amount"] or 0) > 0
    ]
    data_dir = data(
        trips=[row for row in trips if row["file_month"] != 202404],
        requests=[
            make_request(
                request_id,
                f"{row['tpep_pickup_datetime']:%Y%m%d}",
                str(row["pulocationid"]),
                str(row["dolocationid"]),
            )
            for request_id, row in enumerate(held_out)
        ],
        **{
            name: pq.read_table(f"{sample_data}/{name}.parquet").to_pylist()
            for name in ("zones", "daily_weather")
        },
    )
    estimates = rows(
        learning.request_fare_estimates(spark, data_dir),
        "request_id",
        "hour",
        "estimated_fare",
        "low_fare",
        "high_fare",
    )
    actual, predicted, low, high = np.array(
        [
            (held_out[request_id]["total_amount"], *fares)
            for request_id, hour, *fares in estimates
            if hour == f"{held_out[request_id]['tpep_pickup_datetime']:%H:00}"
        ]
    ).T
    assert len(actual) > 1000
    assert (
        np.abs(actual - predicted).mean() < 0.5 * np.abs(actual - actual.mean()).mean()
    )
    assert 0.73 < ((low <= actual) & (actual <= high)).mean() < 0.87


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    query = """-- uses: counted
        SELECT pulocationid, list(hour(tpep_pickup_datetime))
        FROM counted WHERE pulocationid IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    zones = rows(query_duckdb(data_dir, query))
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zones]
    )

    result = rows(learning.zone_hour_profile_clusters(spark, data_dir))
    assert [row[:2] for row in result] == [(zone, len(hours)) for zone, hours in zones]
    labels = np.array([row[2] for row in result])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    distances = np.sqrt(squared_distances_to_means(profiles, labels))
    assigned_distances = distances[np.arange(len(labels)), labels - 1]
    assert np.allclose([row[3] for row in result], assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_weather_clusters_are_compact_and_converged(spark, data_root, scale):
    query = """-- uses: local_weather
        SELECT location_id, date,
               temperature_2m_mean, sunshine_duration, precipitation_sum, wind_speed_10m_max
        FROM local_weather
        WHERE isfinite(temperature_2m_mean + sunshine_duration)
          AND isfinite(precipitation_sum + wind_speed_10m_max)
          AND least(sunshine_duration, precipitation_sum, wind_speed_10m_max) >= 0"""
    days = rows(query_duckdb(data_root / scale, query))
    points = np.array([row[2:] for row in days])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    result = rows(learning.weather_day_types(spark, data_root / scale))
    assert [row[:2] for row in result] == [row[:2] for row in days]
    labels = np.array([row[2] for row in result])
    assert set(labels) == {1, 2, 3, 4, 5, 6}
    distances = squared_distances_to_means(points, labels)
    assert (distances.argmin(axis=1) == labels - 1).mean() >= 0.98
    assert (
        distances[np.arange(len(labels)), labels - 1].sum() <= 0.45 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    """Cluster mostly identical points plus a few outliers of very different magnitudes."""
    position = when(col("id") < distinct - 1, F.pow(100.0, "id")).otherwise(0.0)
    points = spark.range(200).select(array(position).alias("point"))
    assert assign_clusters(points, 4, tolerance=1e-9, seed=0).select(
        "label"
    ).distinct().count() == min(distinct, 4)


@pytest.mark.parametrize(
    "job",
    [
        examples.zone_demand_forecast,
        examples.fare_prediction,
        learning.zone_hour_profile_clusters,
        learning.weather_day_types,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).count() == 0
