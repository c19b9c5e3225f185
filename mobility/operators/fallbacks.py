"""Zone requests with no matching trips, and the earlier dates used as fallbacks.

A day has a trip within a distance cap if its shortest trip is within that cap. Each route's
history therefore reduces to one minimum distance per day, regardless of the requested caps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from mobility.functions.money import mean_fare, fare_rollup_aggs
from mobility.operators.joins import look_up
from mobility.operators.questions import (
    QUERY_KEYS,
    ROUTE_DAY_KEYS,
    QueryScope,
    compute_hourly_totals,
    distance_or_nan,
    get_per_trip_totals,
)
from mobility.operators.trips import get_in_month_trips
from mobility.schemas import ROUTE_KEYS
from mobility.session import materialize


def find_unmatched_requests(zone_requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return requests with no trip within the distance cap for their date and route."""
    min_distances = materialize(
        _min_distance_per_route_day(
            QueryScope.of(zone_requests).trips(get_in_month_trips(trips))
        )
    )
    is_unmatched = isnull("shortest") | (col("shortest") > col("reach"))
    return (
        look_up(zone_requests, min_distances, ROUTE_DAY_KEYS, "left")
        .filter(is_unmatched)
        .drop("shortest")
    )


def compute_fallback_fares(zone_requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trip count and mean fare on each unmatched request's fallback date, if any."""
    unmatched_queries = materialize(_find_fallback_days(zone_requests, trips))
    scope = QueryScope.of(
        unmatched_queries.withColumn("pickup_date", col("fallback_date"))
    )
    totals = (
        compute_hourly_totals(scope, get_per_trip_totals(trips))
        .groupBy(col("pickup_date").alias("fallback_date"), *ROUTE_KEYS, "reach")
        .agg(*fare_rollup_aggs())
    )
    fallback_fares = unmatched_queries.join(
        totals, ["fallback_date", *ROUTE_KEYS, "reach"], "left"
    ).select(
        *QUERY_KEYS,
        "fallback_date",
        coalesce("trip_count", lit(0)).alias("trip_count"),
        mean_fare().alias("average_fare"),
    )
    enriched_requests = look_up(zone_requests, materialize(fallback_fares), QUERY_KEYS)
    return enriched_requests.select(
        "request_id", "fallback_date", "trip_count", "average_fare"
    )


def _find_fallback_days(zone_requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each distinct unmatched query with the latest earlier date that has a match."""
    # Requested routes are pairs of valid zones, so the number of zones bounds the broadcast size.
    requested_routes = broadcast(zone_requests.select(*ROUTE_KEYS).distinct())
    route_histories = (
        _min_distance_per_route_day(
            get_in_month_trips(trips).join(
                requested_routes, list(ROUTE_KEYS), "left_semi"
            )
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            collect_list(struct(col("pickup_date").alias("day"), "shortest")).alias(
                "days"
            )
        )
    )

    def matching_date_or_null(entry: Column) -> Column:
        is_match = (entry.day <= col("pickup_date")) & (entry.shortest <= col("reach"))
        return when(is_match, entry.day)

    return (
        look_up(
            zone_requests.select(*QUERY_KEYS).distinct(),
            materialize(route_histories),
            ROUTE_KEYS,
            "left",
        )
        .select(
            *QUERY_KEYS,
            array_max(transform("days", matching_date_or_null)).alias("fallback_date"),
        )
        .filter(~col("fallback_date").eqNullSafe(col("pickup_date")))
    )


def _min_distance_per_route_day(in_month_trips: DataFrame) -> DataFrame:
    return in_month_trips.groupBy(*ROUTE_DAY_KEYS).agg(
        F.min(distance_or_nan("trip_distance")).alias("shortest")
    )
