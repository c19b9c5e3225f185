"""Hourly mean fares and the cheapest hour at several grains.

Every function first aggregates trips into additive hourly totals. A route then has at most 24 rows
per period regardless of trip volume, so selecting an hour is a small second aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    try_element_at,
    when,
)

from mobility.functions.dates import (
    month_start_date,
    format_hour,
    is_weekend,
    iso_weekday,
)
from mobility.functions.money import (
    fare_total_aggs,
    mean_fare,
    fare_rollup_aggs,
    format_money,
    to_cents,
)
from mobility.operators.trips import (
    get_in_month_trips,
    get_trips_with_route,
    filter_has_fare,
)
from mobility.schemas import CHARGE_COLUMNS, ROUTE_KEYS


def cheapest_hour(condition: Column | None = None) -> Column:
    """Aggregate hourly totals into a struct of the lowest mean ``fare`` and its ``hour``.

    Ties go to the earliest hour. Hours without fares and rows that fail ``condition`` are ignored.
    """
    is_eligible = col("fare_count") > 0
    if condition is not None:
        is_eligible &= condition
    return F.min(when(is_eligible, struct(mean_fare().alias("fare"), "hour")))


def cheapest_hour_columns() -> list[Column]:
    """Flatten the ``cheapest`` struct into report columns."""
    return [
        format_hour("cheapest.hour").alias("cheapest_hour"),
        col("cheapest.fare").alias("cheapest_fare"),
    ]


def find_cheapest_hour_per_day(trips: DataFrame) -> DataFrame:
    """Find the cheapest hour per route and day. ``hours_compared`` counts the hours with fares."""
    keys = ["pickup_date", *ROUTE_KEYS]
    return (
        _aggregate_hourly_fares(get_trips_with_route(trips), keys)
        .groupBy(*keys)
        .agg(
            cheapest_hour().alias("cheapest"),
            F.count("*").cast("int").alias("hours_compared"),
        )
        .select(
            *keys,
            *cheapest_hour_columns(),
            format_money("cheapest.fare").alias("fare_text"),
            "hours_compared",
        )
    )


def find_cheapest_hour_per_weekday(trips: DataFrame) -> DataFrame:
    """Find the cheapest and most expensive hour per route and weekday, across all weeks."""
    keys = [*ROUTE_KEYS, "weekday"]
    most_expensive = F.min(
        struct((-mean_fare()).alias("rank"), "hour", mean_fare().alias("fare"))
    )
    return (
        _aggregate_hourly_fares(
            get_trips_with_route(trips).withColumn(
                "weekday", iso_weekday("pickup_date")
            ),
            keys,
        )
        .groupBy(*keys)
        .agg(
            *fare_rollup_aggs(),
            cheapest_hour().alias("cheapest"),
            most_expensive.alias("dearest"),
        )
        .select(
            *keys,
            "fare_count",
            mean_fare().alias("overall_fare"),
            *cheapest_hour_columns(),
            format_hour("dearest.hour").alias("dearest_hour"),
            col("dearest.fare").alias("dearest_fare"),
        )
    )


def find_cheapest_hour_per_cap(trips: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Find the mean fare and cheapest hour per route and distance cap.

    Each trip is aggregated once, under the smallest cap that covers it. Only the aggregates are
    replicated for the larger caps.
    """
    caps = sorted(set(caps))
    if not caps:
        raise ValueError("at least one distance cap is needed")
    min_cap_index = coalesce(
        *[when(col("trip_distance") <= cap, i) for i, cap in enumerate(caps, start=1)]
    )
    eligible_trips = get_trips_with_route(
        trips.filter(col("trip_distance") <= caps[-1])
    )
    keys = [*ROUTE_KEYS, "max_distance"]
    return (
        _aggregate_hourly_fares(
            eligible_trips.withColumn("tightest", min_cap_index),
            [*ROUTE_KEYS, "tightest"],
        )
        .repartition(*ROUTE_KEYS)
        .withColumn(
            "max_distance", explode(F.slice(lit(caps), col("tightest"), len(caps)))
        )
        .groupBy(*keys, "hour")
        .agg(*fare_rollup_aggs())
        .groupBy(*keys)
        .agg(*fare_rollup_aggs(), cheapest_hour().alias("cheapest"))
        .select(
            *keys,
            "fare_count",
            mean_fare().alias("average_fare"),
            *cheapest_hour_columns(),
        )
    )


def compare_wet_and_dry_fares(trips: DataFrame, wet_days: DataFrame) -> DataFrame:
    """Compare each route's fares on wet and dry days.

    ``wet_days`` has one row per ``pickup_date``, so the number of dates bounds the broadcast size.
    """
    trips_with_weather = get_trips_with_route(trips).join(
        broadcast(wet_days), "pickup_date"
    )
    aggregates = []
    for weather, condition in (("wet", col("is_wet")), ("dry", ~col("is_wet"))):
        count = F.sum(when(condition, col("fare_count")))
        cents = F.sum(when(condition, col("fare_cents")))
        aggregates += [
            count.alias(f"{weather}_count"),
            mean_fare(cents, count).alias(f"{weather}_fare"),
            format_hour(cheapest_hour(condition).getField("hour")).alias(
                f"{weather}_cheapest_hour"
            ),
        ]
    metric_columns = [
        f"{weather}_{name}"
        for name in ("count", "fare", "cheapest_hour")
        for weather in ("wet", "dry")
    ]
    return (
        _aggregate_hourly_fares(trips_with_weather, [*ROUTE_KEYS, "is_wet"])
        .groupBy(*ROUTE_KEYS)
        .agg(*aggregates)
        .dropna(subset=["wet_count", "dry_count"])
        .select(*ROUTE_KEYS, *metric_columns)
    )


def rank_busiest_routes(trips: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` routes by trip count, with their rank in the previous month.

    A month's routes are ranked in one window partition, whose size is bounded by the number of
    zone pairs regardless of trip volume.
    """
    month_window = Window.partitionBy("file_month")
    rank_window = month_window.orderBy(desc("trip_count"), *ROUTE_KEYS)
    return (
        get_trips_with_route(trips)
        .groupBy("file_month", *ROUTE_KEYS)
        .agg(*fare_total_aggs())
        .select(
            "file_month",
            row_number().over(rank_window).alias("place"),
            *ROUTE_KEYS,
            "trip_count",
            (col("trip_count") / F.sum("trip_count").over(month_window)).alias(
                "trip_share"
            ),
            mean_fare().alias("average_fare"),
        )
        .withColumn("previous_place", _previous_month_value(col("place")))
        .filter(col("place") <= top_n)
    )


def compute_hourly_charges(trips: DataFrame) -> DataFrame:
    """Break down the hourly mean fare by ``CHARGE_COLUMNS``, for weekdays and weekends.

    A missing charge counts as 0. ``other`` is the part of the fare that no charge accounts for.
    """
    fare_count = F.count("*")
    total_cents = F.sum("cents")
    charge_totals = {
        name: coalesce(F.sum(to_cents(col(name))), lit(0.0)) for name in CHARGE_COLUMNS
    }
    charge_totals["other"] = total_cents - sum(charge_totals.values())
    return (
        filter_has_fare(get_in_month_trips(trips))
        .groupBy(is_weekend("pickup_date").alias("is_weekend"), "hour")
        .agg(
            fare_count.alias("fare_count"),
            mean_fare(total_cents, fare_count).alias("average_fare"),
            *[
                mean_fare(cents, fare_count).alias(name)
                for name, cents in charge_totals.items()
            ],
        )
        .withColumn("hour", format_hour("hour"))
    )


def backtest_cheapest_hour(trips: DataFrame) -> DataFrame:
    """Compute monthly savings from riding at each route's cheapest hour of the previous month.

    A route is evaluated if it has fares in at least two hours in both months, including the
    recommended hour. The saving is the route's mean fare minus that of the recommended hour.
    """
    keys = ["file_month", *ROUTE_KEYS]
    fare_by_hour = map_from_entries(collect_list(struct("hour", mean_fare())))
    recommendation = struct(
        "cheapest.hour", (mean_fare() - col("cheapest.fare")).alias("saving")
    )
    recommended_hour_fare = try_element_at("by_hour", col("advice.hour"))
    return (
        _aggregate_hourly_fares(get_trips_with_route(trips), keys)
        .groupBy(*keys)
        .agg(
            *fare_rollup_aggs(),
            cheapest_hour().alias("cheapest"),
            fare_by_hour.alias("by_hour"),
        )
        .filter(size("by_hour") > 1)
        .withColumn("advice", _previous_month_value(recommendation))
        .filter(recommended_hour_fare.isNotNull())
        .groupBy("file_month")
        .agg(
            F.count("*").alias("routes_checked"),
            count_if(recommended_hour_fare == col("cheapest.fare")).alias(
                "still_cheapest"
            ),
            count_if(recommended_hour_fare < mean_fare()).alias("below_average"),
            avg("advice.saving").alias("promised_saving"),
            avg(mean_fare() - recommended_hour_fare).alias("realised_saving"),
        )
    )


def _previous_month_value(value: Column) -> Column:
    """Return a route's ``value`` in the prior calendar month, given one row per month and route."""
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("file_month")
    month_start = month_start_date(col("file_month"))
    is_adjacent = lag(month_start).over(route_window) == add_months(month_start, -1)
    return when(is_adjacent, lag(value).over(route_window))


def _aggregate_hourly_fares(
    in_month_trips: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        filter_has_fare(in_month_trips).groupBy(*keys, "hour").agg(*fare_total_aggs())
    )
