"""Compare jobs that cannot be expressed in SQL with brute-force Python implementations."""

import heapq
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from mobility.plans.fares import cheapest_zone_chains, route_clipped_mean_fares
from mobility.plans.learning import demand_weather_regression, hour_fare_index
from mobility.plans.trip_store import month_store_read_through
from tests.support import assert_same_rows, query_duckdb, make_reading, rows, trip


def reference_month_loads(data_dir: str, capacity: int) -> list[tuple]:
    sizes = dict(
        rows(
            query_duckdb(
                data_dir, "SELECT file_month, count(*) FROM trips GROUP BY ALL"
            )
        )
    )
    query = """-- uses: checked
        SELECT received_at, request_id, trip_date FROM checked WHERE status = 'VALID'"""
    requests = query_duckdb(data_dir, query)
    cached, loads = [], []
    for _, request_id, date in rows(requests):
        month = date.year * 100 + date.month
        if month in sizes and month not in cached:
            evicted = cached.pop(0) if len(cached) == capacity else None
            cached = sorted([*cached, month])
            loads.append(
                (request_id, month, evicted, sizes[month], ",".join(map(str, cached)))
            )
    return loads


def test_month_loads_match_sequential_replay(spark, any_data):
    assert_same_rows(
        rows(month_store_read_through(spark, any_data)),
        reference_month_loads(any_data, 3),
    )


@pytest.mark.parametrize("capacity", [1, 2, 4])
def test_month_loads_preserve_state_across_partitions(
    spark, awkward_data, settings, capacity
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loads = month_store_read_through(spark, awkward_data, capacity=capacity)
    assert_same_rows(rows(loads), reference_month_loads(awkward_data, capacity))


def collect_fares_by_route(
    data_dir: str, condition: str = "true"
) -> dict[tuple, list[int]]:
    query = f"""-- uses: routed
        SELECT pulocationid, dolocationid, list(CAST(cents AS BIGINT))
        FROM routed WHERE cents IS NOT NULL AND {condition} GROUP BY ALL"""
    return {
        (origin, destination): cents
        for origin, destination, cents in rows(query_duckdb(data_dir, query))
    }


def reference_clipped_means(data_dir: str) -> list[tuple]:
    results = []
    for route, fares in collect_fares_by_route(data_dir).items():
        inliers, passes = fares, 0
        while len(inliers) > 1:
            mean = Fraction(sum(inliers), len(inliers))
            variance = sum((fare - mean) ** 2 for fare in inliers) / (len(inliers) - 1)
            next_inliers = [
                fare for fare in inliers if (fare - mean) ** 2 <= 9 * variance
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, passes = next_inliers, passes + 1
        results.append(
            (
                *route,
                len(fares),
                len(inliers),
                sum(inliers) / len(inliers) / 100,
                passes,
            )
        )
    return results


def test_clipped_means_match_exact_arithmetic(spark, any_data):
    assert_same_rows(
        rows(route_clipped_mean_fares(spark, any_data)),
        reference_clipped_means(any_data),
    )


def test_clipping_runs_to_convergence_and_keeps_boundary_fares(spark, data):
    skewed_fares = [10.0] * 40 + [10.0 + 4.0**exponent for exponent in range(14)]
    # Mean 10, sample standard deviation 1: fares 7 and 13 are exactly on the 3-sigma boundary.
    boundary_fares = [10.0] * 17 + [7.0, 13.0]
    data_dir = data(
        trips=[trip("2024-03-16 10:00", fare, (1, 2)) for fare in skewed_fares]
        + [trip("2024-03-16 10:00", fare, (1, 3)) for fare in boundary_fares]
    )
    assert rows(route_clipped_mean_fares(spark, data_dir)) == [
        (1, 2, 54, 40, 10.0, 14),
        (1, 3, 19, 19, 10.0, 0),
    ]


def reference_cheapest_paths(data_dir: str) -> list[tuple]:
    edges = defaultdict(dict)
    for (origin, destination), fares in collect_fares_by_route(
        data_dir, "total_amount >= 0.01"
    ).items():
        has_valid_zones = 1 <= origin <= 265 and 1 <= destination <= 265
        if has_valid_zones and origin != destination and len(fares) >= 3:
            edges[origin][destination] = sum(fares) // len(fares)
    results = []
    for origin in list(edges):
        visited, queue = {}, [(0, 0, origin)]
        while queue:
            cents, hops, zone = heapq.heappop(queue)
            if zone not in visited:
                visited[zone] = (cents, hops)
                for neighbor, price in edges[zone].items():
                    heapq.heappush(queue, (cents + price, hops + 1, neighbor))
        del visited[origin]
        results += [
            (origin, zone, *best, edges[origin].get(zone))
            for zone, best in visited.items()
        ]
    return results


def test_cheapest_paths_match_dijkstra(spark, any_data):
    assert_same_rows(
        rows(cheapest_zone_chains(spark, any_data)), reference_cheapest_paths(any_data)
    )


def test_cheapest_path_can_visit_every_zone(spark, data):
    cycle = [
        trip("2024-03-16 10:00", 1.0, (zone, zone % 265 + 1)) for zone in range(1, 266)
    ]
    equal_cost_shortcut = [trip("2024-03-16 10:00", 2.0, (1, 3))]
    data_dir = data(trips=(cycle + equal_cost_shortcut) * 3)
    paths = rows(cheapest_zone_chains(spark, data_dir))
    assert {(2, 1, 26400, 264, None), (1, 3, 200, 1, 200)} <= set(paths)
    assert_same_rows(paths, reference_cheapest_paths(data_dir))


def reference_fare_index(data_dir: str) -> list[tuple]:
    query = """-- uses: routed
        SELECT dense_rank() OVER (ORDER BY pulocationid, dolocationid) - 1,
               hour(tpep_pickup_datetime), total_amount
        FROM routed WHERE isfinite(total_amount) AND total_amount > 0"""
    route, hour, amount = (
        column.to_numpy() for column in query_duckdb(data_dir, query).columns
    )
    hours, hour = np.unique(hour, return_inverse=True)
    fare_index = np.ones(len(hours))
    for _ in range(500 if len(hours) else 0):
        base_fare = np.bincount(route, amount) / np.bincount(route, fare_index[hour])
        fare_index = np.bincount(hour, amount) / np.bincount(hour, base_fare[route])
        fare_index /= fare_index[hour].mean()
    return [
        (f"{label:02d}:00", (hour == i).sum(), amount[hour == i].mean(), fare_index[i])
        for i, label in enumerate(hours)
    ]


def test_fare_index_matches_iterative_proportional_fitting(spark, any_data):
    assert_same_rows(
        rows(hour_fare_index(spark, any_data)), reference_fare_index(any_data)
    )


def test_fare_index_is_normalized_per_connected_component(spark, data):
    trip_specs = [
        (1, 10.0, (1, 2)),
        (2, 30.0, (1, 2)),
        (5, 0.01, (3, 4)),
        (6, 9999.99, (3, 4)),
        (9, 7.0, (5, 6)),
    ]
    data_dir = data(
        trips=[
            trip(f"2024-03-16 0{hour}:00", fare, route)
            for hour, fare, route in trip_specs
        ]
    )
    assert_same_rows(
        rows(hour_fare_index(spark, data_dir), "hour", "fare_index"),
        [
            ("01:00", 0.5),
            ("02:00", 1.5),
            ("05:00", 0.000002),
            ("06:00", 1.999998),
            ("09:00", 1.0),
        ],
    )


def reference_zone_regression(data_dir: str) -> list[tuple]:
    query = """-- uses: daily_counts, city_weather
        SELECT date, 1, temperature_2m_mean, precipitation_sum, wind_speed_10m_max,
               isodow(date) >= 6
        FROM daily_counts JOIN city_weather USING (date)
        WHERE isfinite(temperature_2m_mean + precipitation_sum + wind_speed_10m_max)
          AND precipitation_sum >= 0 AND wind_speed_10m_max >= 0"""
    features_by_date = {
        date: features for date, *features in rows(query_duckdb(data_dir, query))
    }
    pickups = defaultdict(Counter)
    for zone, date, count in rows(
        query_duckdb(data_dir, "-- uses: zone_counts\nFROM zone_counts")
    ):
        if date in features_by_date:
            pickups[zone][date] = count
    design = np.array(list(features_by_date.values()), dtype=float)
    results = []
    for zone, counts in pickups.items():
        coefs, _, rank, _ = np.linalg.lstsq(
            design, [counts[date] for date in features_by_date]
        )
        results.append(
            (zone, len(features_by_date), *(coefs if rank == 5 else [None] * 5))
        )
    return results


def test_regression_matches_least_squares_per_zone(spark, any_data):
    assert_same_rows(
        rows(demand_weather_regression(spark, any_data)),
        reference_zone_regression(any_data),
    )


@pytest.mark.parametrize(
    "wind", [lambda day: 7.3, lambda day: 2.0 * day + 1], ids=["constant", "collinear"]
)
def test_regression_returns_null_when_rank_deficient(spark, data, wind):
    days = range(10, 24)
    data_dir = data(
        trips=[trip(f"2024-03-{day} 10:00") for day in days],
        daily_weather=[
            make_reading(
                day,
                f"2024-03-{day}",
                float(day),
                precipitation_sum=day % 3,
                wind_speed_10m_max=wind(day),
            )
            for day in days
        ],
    )
    assert rows(demand_weather_regression(spark, data_dir)) == [
        (1, 14, None, None, None, None, None)
    ]
