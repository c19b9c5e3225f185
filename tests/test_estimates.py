"""Check that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql.functions import col, xxhash64

from mobility.operators import estimates
from mobility.plans.estimates import (
    approx_fare_cube_size,
    approx_fare_quantiles,
    sampled_hourly_fares,
)
from mobility.schemas import TRIPS
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse
from tests.support import day, query_duckdb, rows, trip

CUBE_SIZE_SQL = """count(*), count(DISTINCT (pulocationid, dolocationid)),
               count(DISTINCT (pulocationid, dolocationid, pickup_date, hour))"""


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_quantiles_are_observed_fares_within_rank_error(spark, any_data):
    query = """-- uses: counted
        SELECT pulocationid, hour, list(cents / 100 ORDER BY cents)
        FROM counted WHERE pulocationid IS NOT NULL AND cents IS NOT NULL GROUP BY ALL"""
    pairs = zip(
        rows(approx_fare_quantiles(spark, any_data)),
        rows(query_duckdb(any_data, query)),
        strict=True,
    )
    for (zone, hour, count, *quantiles), (*group, fares) in pairs:
        assert [zone, hour, count] == [*group, len(fares)]
        assert quantiles == sorted(quantiles)
        for prob, fare in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((prob - 0.005) * count)
            max_rank = math.ceil((prob + 0.005) * count)
            assert fare in fares[max(min_rank, 1) - 1 : max_rank]


def test_cube_size_estimate_is_within_tolerance(spark, any_data):
    query = f"""-- uses: routed
        SELECT period, {CUBE_SIZE_SQL}
        FROM (
            SELECT *, CAST(pickup_date AS VARCHAR) AS iso, unnest([iso, iso[:7], 'all']) AS period
            FROM routed
        )
        GROUP BY period"""
    pairs = zip(
        rows(approx_fare_cube_size(spark, any_data)),
        rows(query_duckdb(any_data, query)),
        strict=True,
    )
    for estimated, exact in pairs:
        assert estimated[:2] == exact[:2]
        assert is_near(estimated[2], exact[2]) and is_near(estimated[3], exact[3])


def test_stored_sketches_support_date_range_queries(spark, sample_data, warehouse):
    approx_fare_cube_size(spark, sample_data, warehouse_dir=warehouse)
    sketches = Warehouse(spark, warehouse).load("fare_cube_sketches")
    [estimated] = rows(
        estimates.estimate_cube_size_between(
            sketches, day("2024-01-20"), day("2024-03-05")
        )
    )
    query = f"""-- uses: routed
        SELECT {CUBE_SIZE_SQL} FROM routed WHERE pickup_date BETWEEN '2024-01-20' AND '2024-03-05'"""
    [exact] = rows(query_duckdb(sample_data, query))
    assert estimated[0] == exact[0] and all(map(is_near, estimated, exact))


def test_cube_size_ignores_duplicates_and_row_order(spark, data_root):
    trips = (
        InputTables(spark, data_root / "sf0.1").trips().filter("file_month = 202403")
    )
    duplicated_trips = (
        trips.union(trips)
        .repartition(5, "total_amount")
        .sortWithinPartitions("trip_distance")
    )
    original_sizes, duplicated_sizes = (
        rows(
            estimates.estimate_cube_size_per_period(
                estimates.build_daily_cube_sketches(df)
            ),
            "period",
            "routes",
            "cells",
        )
        for df in (trips, duplicated_trips)
    )
    assert original_sizes == duplicated_sizes


def test_sample_takes_ten_percent_per_stratum_and_approximates_mean(spark, any_data):
    query = """-- uses: counted
        SELECT file_month, hour, count(*), avg(cents) / 100, stddev_pop(cents) / 100
        FROM counted WHERE cents IS NOT NULL GROUP BY ALL"""
    pairs = list(
        zip(
            rows(sampled_hourly_fares(spark, any_data)),
            rows(query_duckdb(any_data, query)),
            strict=True,
        )
    )
    outlier_count = 0
    for (*group, sample_size, sample_mean), (*exact_group, mean, stddev) in pairs:
        assert group == exact_group and sample_size == math.ceil(group[2] / 10)
        outlier_count += (
            abs(sample_mean - mean) > 6 * stddev / math.sqrt(sample_size) + 0.005
        )
    assert outlier_count <= 0.03 * len(pairs)


def test_sample_stores_full_rows_and_is_deterministic_per_seed(
    spark, sample_data, warehouse, settings
):
    def draw_sample(seed: int) -> list[tuple]:
        sampled_hourly_fares(spark, sample_data, warehouse_dir=warehouse, seed=seed)
        return rows(Warehouse(spark, warehouse).load("trip_sample"), *TRIPS.names)

    first_sample = draw_sample(seed=1)
    assert not Counter(first_sample) - Counter(
        rows(InputTables(spark, sample_data).trips())
    )
    assert draw_sample(seed=2) != first_sample
    settings("spark.sql.shuffle.partitions", "3")
    assert draw_sample(seed=1) == first_sample


def test_duplicate_trips_are_sampled_independently(spark, data):
    data_dir = data(
        trips=[trip("2024-03-16 10:00", 10.0), trip("2024-03-16 10:00", 30.0)] * 5000
    )
    [(_, _, fare_count, sample_count, fare)] = rows(
        sampled_hourly_fares(spark, data_dir)
    )
    assert (fare_count, sample_count) == (10000, 1000) and 18.5 < fare < 21.5


def test_sampling_thresholds_select_lowest_hashes_per_stratum(spark):
    population = spark.range(30011).select(
        (col("id") % 3).alias("stratum"), xxhash64("id").alias("ticket")
    )
    all_rows = rows(population)
    expected = []
    for stratum in range(3):
        stratum_rows = [row for row in all_rows if row[0] == stratum]
        expected.append(stratum_rows[math.ceil(len(stratum_rows) / 10) - 1])
    thresholds = estimates.compute_sampling_thresholds(population, ["stratum"], 10)
    assert rows(thresholds, "stratum", "last_ticket") == expected


def test_sample_is_independent_of_file_names_and_order(spark, sample_data, tmp_path):
    trips = InputTables(spark, sample_data).trips()
    trips.repartition(3, "total_amount").write.parquet(str(tmp_path / "trips.parquet"))
    first, second = (
        rows(sampled_hourly_fares(spark, path)) for path in (sample_data, tmp_path)
    )
    assert first == second
