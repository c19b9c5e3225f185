"""Approximate summaries: quantile sketches, distinct-count sketches and stratified sampling."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    shiftright,
    substring_index,
    xxhash64,
)

from mobility.functions.dates import format_hour
from mobility.functions.money import to_dollars
from mobility.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from mobility.operators.joins import look_up, materialize_and_measure
from mobility.operators.trips import (
    get_in_month_trips,
    get_trips_with_route,
    filter_has_fare,
    filter_has_pickup_zone,
)
from mobility.schemas import ROUTE_KEYS
from mobility.session import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Maximum length of the arrays used to number a row's duplicates.
_MAX_COPIES_PER_CHUNK = 100_000

# Sampling hashes are grouped into 2**10 buckets by their leading bits.
_BUCKET_BITS = 10


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate fare quantiles per pickup zone and hour. Each quantile is an observed fare."""
    quantiles = percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        to_dollars(quantiles[i]).alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return (
        filter_has_fare(get_in_month_trips(filter_has_pickup_zone(trips)))
        .groupBy("pulocationid", "hour")
        .agg(count("*").alias("fare_count"), *quantile_columns)
        .withColumn("hour", format_hour("hour"))
    )


def build_daily_cube_sketches(trips: DataFrame) -> DataFrame:
    """Build daily trip counts and HyperLogLog sketches of routes and fare cube cells."""
    route_hash = xxhash64(*ROUTE_KEYS)
    cell_hash = xxhash64(route_hash, "pickup_date", "hour")
    return (
        get_trips_with_route(trips)
        .groupBy("file_month", "pickup_date")
        .agg(
            count("*").alias("trip_count"),
            hll_sketch_agg(route_hash, _HLL_LG_CONFIG_K).alias("routes"),
            hll_sketch_agg(cell_hash, _HLL_LG_CONFIG_K).alias("cells"),
        )
    )


def estimate_cube_size_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes and cube cells per day, per month and overall (``all``)."""
    day = col("pickup_date").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*_cube_size_aggregates())
    )


def estimate_cube_size_between(
    sketches: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Estimate distinct routes and cube cells for a date range without rescanning the trips."""
    return sketches.filter(col("pickup_date").between(start_date, end_date)).agg(
        *_cube_size_aggregates()
    )


def find_frequent_queries(validated_requests: DataFrame, one_in: int) -> DataFrame:
    """Return the date and route combinations making up at least ``1 / one_in`` of valid requests.

    Cardinality is bounded by days times routes, and partial aggregation handles hot keys, so
    exact counts cost no more than a sketch would. Date-only requests have zone 0.
    """
    query_keys = ["trip_date", "pickup_id", "dropoff_id"]
    counts = materialize(
        validated_requests.groupBy(*query_keys).agg(count("*").alias("request_count"))
    )
    counts = counts.dropna(subset="trip_date").fillna(0)
    total = counts.agg(F.sum("request_count")).scalar()
    return counts.filter(col("request_count") * one_in >= total)


def stratified_sample(
    df: DataFrame,
    content_columns: Sequence[str],
    strata: Sequence[str],
    one_in: int,
    seed: int,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, adding n as ``population``.

    Each copy of a row is hashed from the seed, its ``content_columns`` and its copy number, and the
    lowest hashes are selected. The sample is therefore independent of file layout, row order and
    task retries. Only fingerprints and the few sampled rows that have duplicates are shuffled.
    """
    df = df.select("*", *fingerprint(content_columns))
    copy_counts = materialize(
        df.groupBy(*strata, *FINGERPRINT_COLUMNS).agg(count("*").alias("copies"))
    )

    def sampling_hash(copy_number: Column) -> Column:
        return xxhash64(lit(seed), *FINGERPRINT_COLUMNS, copy_number.cast("long"))

    last_copy = least("copies", col("first_copy") + _MAX_COPIES_PER_CHUNK - 1)
    hashes = (
        copy_counts.withColumn(
            "first_copy",
            explode(sequence(lit(1), "copies", lit(_MAX_COPIES_PER_CHUNK))),
        )
        .withColumn("copy", explode(sequence("first_copy", last_copy)))
        .withColumn("ticket", sampling_hash(col("copy")))
    )
    thresholds, thresholds_size = materialize_and_measure(
        compute_sampling_thresholds(hashes, strata, one_in)
    )
    # A row absent from this table is sampled once if its first copy's hash is within the threshold.
    sampled_copy_counts, counts_size = materialize_and_measure(
        look_up(hashes.filter("copies > 1"), thresholds, strata, size=thresholds_size)
        .filter("ticket <= last_ticket")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(count("*").cast("int").alias("wins"))
    )
    candidates = look_up(df, thresholds, strata, size=thresholds_size)
    candidates = look_up(
        candidates, sampled_copy_counts, FINGERPRINT_COLUMNS, "left", size=counts_size
    )
    sampled_unique = candidates.filter(
        isnull("wins") & (sampling_hash(lit(1)) <= col("last_ticket"))
    )
    sampled_duplicates = (
        candidates.filter(isnotnull("wins"))
        .distinct()
        .withColumn("wins", explode(array_repeat("wins", col("wins"))))
    )
    return sampled_unique.unionByName(sampled_duplicates).drop(
        *FINGERPRINT_COLUMNS, "wins", "last_ticket"
    )


def compute_sampling_thresholds(
    hashes: DataFrame, strata: Sequence[str], one_in: int
) -> DataFrame:
    """Return each stratum's ``population`` n and its hash threshold, ``last_ticket``.

    The threshold is the ``ceil(n / one_in)``-th lowest hash. To avoid sorting a whole stratum, the
    first pass counts hashes per bucket to locate the threshold, and the second ranks only the
    bucket that contains it.
    """
    hashes = hashes.withColumn("lot", shiftright("ticket", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("lot")) - col("count")
    threshold_buckets, size = materialize_and_measure(
        hashes.groupBy(*strata, "lot")
        .count()
        .withColumn("population", F.sum("count").over(stratum_window))
        .withColumn("places_left", ceil(col("population") / one_in) - preceding_count)
        .filter(col("places_left").between(1, col("count")))
    )
    return (
        look_up(hashes, threshold_buckets, [*strata, "lot"], size=size)
        .withColumn("place", row_number().over(stratum_window.orderBy("ticket")))
        .filter("place = places_left")
        .select(*strata, "population", col("ticket").alias("last_ticket"))
    )


def _cube_size_aggregates() -> list[Column]:
    def estimate_distinct(name: str) -> Column:
        # An unmerged sketch's estimate depends on insertion order. Merging it with itself makes
        # the estimate depend only on the distinct values.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    return [
        F.sum("trip_count").alias("trip_count"),
        estimate_distinct("routes"),
        estimate_distinct("cells"),
    ]
