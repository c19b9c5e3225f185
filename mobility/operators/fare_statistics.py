"""Fare statistics that are robust to meter errors and refunds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from mobility.functions.dates import format_hour
from mobility.functions.money import (
    fare_total_aggs,
    mean_fare,
    fare_rollup_aggs,
    to_dollars,
)
from mobility.operators.histograms import (
    fare_at_rank,
    build_fare_histogram,
    median_fare,
    with_cumulative_counts,
)
from mobility.operators.joins import look_up, bloom_semi_join
from mobility.operators.trips import (
    get_in_month_trips,
    get_trips_with_route,
    with_district,
    filter_has_fare,
    filter_has_pickup_zone,
)
from mobility.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from mobility.session import materialize

# Number of clipping passes that share one shuffle before converged routes are removed.
_PASSES_PER_JOB = 4


def compute_fare_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and median fare at zone, district, month and overall level."""
    levels = ["file_month", "district", "pulocationid"]
    zone_histogram = build_fare_histogram(
        get_in_month_trips(filter_has_pickup_zone(trips)),
        ["file_month", "pulocationid"],
    )
    grouping_sets = [[*levels[:depth], "cents"] for depth in range(len(levels) + 1)]
    rollup_histogram = (
        with_district(zone_histogram, zones)
        .groupingSets(grouping_sets, *levels, "cents")
        .agg(F.sum("trips").alias("trips"))
    )
    level = (
        when(isnotnull("pulocationid"), "zone")
        .when(isnotnull("district"), "district")
        .when(isnotnull("file_month"), "month")
        .otherwise("all")
    )
    return (
        with_cumulative_counts(rollup_histogram, levels)
        .groupBy(*levels)
        .agg(
            F.sum("trips").alias("trip_count"),
            mean_fare(_total_cents(), F.max("fares")).alias("average_fare"),
            to_dollars(median_fare()).alias("median_fare"),
        )
        .select(level.alias("level"), "*")
    )


def find_outliers(trips: DataFrame, min_fares: int, iqr_multiplier: float) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` IQRs outside the route's quartiles."""
    fares = filter_has_fare(get_trips_with_route(trips)).select(
        PICKUP_TIME, *ROUTE_KEYS, "cents"
    )
    quartiles = (
        with_cumulative_counts(build_fare_histogram(fares, ROUTE_KEYS), ROUTE_KEYS)
        .filter(col("fares") >= min_fares)
        .groupBy(*ROUTE_KEYS)
        .agg(
            fare_at_rank(ceil(col("fares") / 4)).alias("q1"),
            fare_at_rank(ceil(col("fares") * 3 / 4)).alias("q3"),
        )
    )
    cents = col("cents")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return (
        look_up(fares, materialize(quartiles), ROUTE_KEYS)
        .filter((cents < q1 - margin) | (cents > q3 + margin))
        .select(
            PICKUP_TIME,
            *ROUTE_KEYS,
            to_dollars(cents).alias("fare"),
            to_dollars(q1).alias("q1"),
            to_dollars(q3).alias("q3"),
            when(cents < q1, "low").otherwise("high").alias("side"),
        )
    )


def compute_clipped_means(trips: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each route's mean fare after sigma clipping to convergence.

    The histogram is clipped a few passes at a time. A route whose last pass discarded nothing
    has converged and is excluded from later jobs.
    """
    if num_stddevs < 1:
        raise ValueError("less than one deviation could discard all fares of a route")
    remaining = build_fare_histogram(
        filter_has_fare(get_trips_with_route(trips)), ROUTE_KEYS
    ).withColumns(
        {
            "fare_count": F.sum("trips").over(Window.partitionBy(*ROUTE_KEYS)),
            "rounds": lit(0),
        }
    )
    converged, num_passes = [], 0
    while not converged or not remaining.isEmpty():
        num_passes += _PASSES_PER_JOB
        still_clipping = col("rounds") == num_passes
        # A converged route no longer needs its histogram, so collapse it to one row.
        price = when(still_clipping, col("cents")).alias("price")
        state = materialize(
            _sigma_clip(remaining, num_stddevs, _PASSES_PER_JOB)
            .groupBy(*ROUTE_KEYS, "fare_count", "rounds", price)
            .agg(F.sum("trips").alias("trips"), _total_cents().alias("total"))
        )
        converged.append(state.filter(~still_clipping))
        remaining = (
            state.filter(still_clipping)
            .withColumnRenamed("price", "cents")
            .drop("total")
        )

    return reduce(DataFrame.unionByName, converged).select(
        *ROUTE_KEYS,
        "fare_count",
        col("trips").alias("kept_count"),
        mean_fare(col("total"), col("trips")).alias("clipped_fare"),
        "rounds",
    )


def compute_fares_net_of_refunds(trips: DataFrame) -> DataFrame:
    """Compute hourly trip counts and mean fares before and after netting out refunded trips.

    Rows are not matched individually. For each trip and absolute fare, the pair count is the
    smaller of the charge and reversal counts, and each pair sums to zero. Only trips that pass
    a Bloom filter of the reversals are shuffled for this step.
    """
    trip_keys = ["vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS, F.abs("cents")]
    pair_count = least(count_if(col("cents") > 0), count_if(col("cents") < 0))
    cancelled_count = col("cancelled_pairs") * 2
    hour_keys = ["pickup_date", "hour"]
    in_month_trips = get_in_month_trips(trips)
    reversals = get_in_month_trips(trips.filter(col("total_amount") < 0))
    candidate_groups = bloom_semi_join(
        in_month_trips, reversals, xxhash64(*trip_keys)
    ).groupBy(*hour_keys, *trip_keys)
    return (
        in_month_trips.groupBy(*hour_keys)
        .agg(*fare_total_aggs(), lit(0).alias("pairs"))
        .unionByName(
            candidate_groups.agg(pair_count.alias("pairs")), allowMissingColumns=True
        )
        .groupBy(*hour_keys)
        .agg(*fare_rollup_aggs(), F.sum("pairs").alias("cancelled_pairs"))
        .select(
            "pickup_date",
            format_hour("hour").alias("hour"),
            "trip_count",
            mean_fare().alias("average_fare"),
            "cancelled_pairs",
            (col("trip_count") - cancelled_count).alias("net_trip_count"),
            mean_fare(count=col("fare_count") - cancelled_count).alias(
                "net_average_fare"
            ),
        )
    )


def _total_cents() -> Column:
    return F.sum(col("cents") * col("trips"))


def _sigma_clip(histogram: DataFrame, num_stddevs: float, num_passes: int) -> DataFrame:
    """Drop each route's outlier fares, incrementing ``rounds`` for every pass that drops any.

    The test ``|x - mean| > k * stddev`` is rearranged to use whole numbers, so a fare exactly on
    the threshold is not dropped because of rounding error in a division or square root.
    """
    cents = col("cents")
    count = col("size")
    total = col("total")
    aggregates = {
        "size": F.sum("trips"),
        "total": _total_cents(),
        "squares": F.sum(cents * cents * col("trips")),
        "lowest": F.min(cents),
        "highest": F.max(cents),
    }
    route_stats = {
        name: agg.over(Window.partitionBy(*ROUTE_KEYS))
        for name, agg in aggregates.items()
    }
    # Unless all fares are equal, this is at least count - 1. Clamp it to guard against rounding.
    scaled_variance = greatest(col("squares") * count - total * total, count - 1)

    def is_outlier(column: str) -> Column:
        scaled_diff = col(column) * count - total
        return (
            scaled_diff * scaled_diff * (count - 1)
            > scaled_variance * count * num_stddevs**2
        )

    is_inlier = ~is_outlier("cents")
    has_outliers = (is_outlier("lowest") | is_outlier("highest")).cast("int")
    output_columns = [
        *histogram.drop("rounds").columns,
        (col("rounds") + has_outliers).alias("rounds"),
    ]
    for _ in range(num_passes):
        histogram = (
            histogram.withColumns(route_stats).filter(is_inlier).select(output_columns)
        )
    return histogram
