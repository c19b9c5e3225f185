"""Derive queries from requests and aggregate the trips that match them.

Requests are never joined to individual trips because of skew: the busiest route has both the most
trips and the most requests. Equivalent requests are deduplicated into one *query*: a day, a route
and a distance cap. Trips are aggregated before they are joined to the queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    lit,
    unix_date,
    when,
)

from mobility.functions.dates import HOURS_PER_DAY, extract_month_key
from mobility.functions.money import (
    FARE_TOTAL_COLUMNS,
    fare_total_aggs,
    fare_rollup_aggs,
)
from mobility.functions.text import is_null_or_empty
from mobility.functions.zones import LAST_ZONE, is_valid_zone_id
from mobility.operators import ordering
from mobility.operators import requests as rq
from mobility.operators.joins import fits_broadcast, look_up
from mobility.operators.trips import get_in_month_trips, filter_by_months
from mobility.schemas import ROUTE_KEYS
from mobility.session import materialize, materialize_and_observe

ROUTE_DAY_KEYS = ("pickup_date", *ROUTE_KEYS)
QUERY_KEYS = (*ROUTE_DAY_KEYS, "reach")

# Sentinel for both zone IDs of a date-only query, which covers the whole city.
CITYWIDE = 0

_ROUTE_HOUR_KEYS = (*ROUTE_DAY_KEYS, "hour")


def distance_or_nan(distance_col: str) -> Column:
    """Replace a null distance or distance cap with NaN.

    Spark sorts NaN above every number and treats it as equal to itself. A missing cap thus matches
    every trip, an unknown distance exceeds every real cap, and queries can be equi-joined.
    """
    return coalesce(distance_col, lit(math.nan))


def with_query_keys(validated_requests: DataFrame) -> DataFrame:
    """Materialize the requests to avoid reparsing them downstream, and add ``QUERY_KEYS``.

    An invalid request has a null ``pickup_date``, so it matches no trips.
    """
    query_columns = {
        "pickup_date": col("trip_date"),
        "pulocationid": coalesce("pickup_id", lit(CITYWIDE)),
        "dolocationid": coalesce("dropoff_id", lit(CITYWIDE)),
        "reach": distance_or_nan("distance_cap"),
    }
    return materialize(validated_requests).withColumns(query_columns)


def parse_request_log(requests: DataFrame) -> DataFrame:
    """Validate a request log, drop the raw parameters and add the query keys."""
    return with_query_keys(rq.validate(requests).drop(*rq.PARAMETERS))


def parse_zone_requests(requests: DataFrame) -> DataFrame:
    """Return parsed, valid zone requests. Those without a pickup zone are not parsed or materialized."""
    return parse_request_log(requests.filter(~is_null_or_empty(col("puid")))).filter(
        rq.is_fare_request()
    )


def parse_date_only_requests(requests: DataFrame) -> DataFrame:
    """Like ``parse_request_log``, but return only the valid date-only requests."""
    return parse_request_log(requests.filter(is_null_or_empty(col("puid")))).filter(
        rq.is_count_request()
    )


def get_per_trip_totals(trips: DataFrame) -> DataFrame:
    """Return in-month trips with per-trip ``FARE_TOTAL_COLUMNS``, the input for evaluating queries."""
    has_fare = isnotnull("cents").cast("int")
    per_trip_totals = {
        "trip_count": lit(1),
        "fare_count": has_fare,
        "fare_cents": col("cents"),
    }
    return get_in_month_trips(trips).withColumns(per_trip_totals)


def preaggregate_trips(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips at a grain that gives the same query results as ``get_per_trip_totals``."""
    keys = ["file_month", *_ROUTE_HOUR_KEYS, "trip_distance"]
    return get_in_month_trips(trips).groupBy(*keys).agg(*fare_total_aggs())


@dataclass(frozen=True)
class QueryScope:
    """The distinct queries in a set of requests, with the statistics used to plan the trip scan."""

    questions: DataFrame
    count: int
    months: list[int]
    days: list[str]
    has_citywide: bool

    @classmethod
    def of(cls, requests: DataFrame) -> QueryScope:
        queries, metrics = materialize_and_observe(
            requests.select(*QUERY_KEYS).dropna(subset="pickup_date").distinct(),
            count=F.count("*"),
            months=collect_set(extract_month_key("pickup_date")),
            days=collect_set("pickup_date").cast("array<string>"),
            has_citywide=count_if(col("pulocationid") == CITYWIDE) > 0,
        )
        return cls(queries, **metrics)

    def trips(self, totals: DataFrame) -> DataFrame:
        """Filter per-trip or pre-aggregated totals to rows that can match a query, adding ``reach``.

        Rows needed only for a citywide count get a null route and ``reach``, so partial aggregation
        collapses them before any shuffle. If there are too many queries to broadcast, every route
        between two valid zones is treated as requested.
        """
        month_totals = filter_by_months(totals, self.months)
        if fits_broadcast(self.count, column_count=1):
            encoded_keys = self.questions.select(_encode_route_day_key().alias("asked"))
            requested_keys = encoded_keys.coalesce(1).distinct()
            flagged = month_totals.join(
                broadcast(requested_keys),
                _encode_route_day_key() == col("asked"),
                "left",
            )
        else:
            flagged = month_totals.withColumn("asked", _encode_route_day_key())
        flagged = flagged.withColumn("reach", distance_or_nan("trip_distance"))
        is_requested = isnotnull("asked")
        if not self.has_citywide:
            return flagged.filter(is_requested)
        masked_columns = {
            name: when(is_requested, col(name)) for name in (*ROUTE_KEYS, "reach")
        }
        return flagged.withColumns(masked_columns)


def compute_hourly_totals(scope: QueryScope, trips: DataFrame) -> DataFrame:
    """Compute ``FARE_TOTAL_COLUMNS`` per query and hour in one pass over per-trip or aggregated totals.

    Each query appears once per hour with matches. Citywide rows for unrequested days may also appear.
    """
    by_distance, metrics = materialize_and_observe(
        scope.trips(trips).groupBy(*_ROUTE_HOUR_KEYS, "reach").agg(*fare_rollup_aggs()),
        rows=F.count("*"),
    )
    totals = _aggregate_within_caps(
        scope, by_distance.filter(isnotnull("pulocationid")), metrics["rows"]
    )
    if not scope.has_citywide:
        return totals
    citywide_keys = {**dict.fromkeys(ROUTE_KEYS, lit(CITYWIDE)), "reach": lit(math.nan)}
    citywide_totals = by_distance.groupBy("pickup_date", "hour").agg(
        *fare_rollup_aggs()
    )
    return totals.unionByName(citywide_totals.withColumns(citywide_keys))


def _aggregate_within_caps(
    scope: QueryScope, by_distance: DataFrame, max_row_count: int
) -> DataFrame:
    """Aggregate trips within each cap by sorting caps and distances together per route and hour.

    The running total at a cap covers exactly the trips within it, so the work scales with the
    number of caps plus distances rather than their product.
    """
    route_hours = by_distance.select(*_ROUTE_HOUR_KEYS).distinct()
    has_query_skew = ordering.has_oversized_group(
        scope.questions, ROUTE_DAY_KEYS, scope.count
    )
    if has_query_skew or ordering.has_oversized_group(
        by_distance, _ROUTE_HOUR_KEYS, max_row_count
    ):
        caps = look_up(
            scope.questions,
            materialize(route_hours),
            ROUTE_DAY_KEYS,
            matches_per_key=HOURS_PER_DAY,
        )
        accumulate = ordering.chunked_running_totals
    else:
        can_broadcast = fits_broadcast(scope.count, len(QUERY_KEYS))
        caps = route_hours.join(
            scope.questions.hint("broadcast" if can_broadcast else "merge"),
            [*ROUTE_DAY_KEYS],
        )
        accumulate = ordering.running_totals
    interleaved = by_distance.withColumn("is_cap", lit(False)).unionByName(
        caps.withColumn("is_cap", lit(True)), allowMissingColumns=True
    )
    cumulative_totals = accumulate(
        interleaved, _ROUTE_HOUR_KEYS, ["reach", "is_cap"], FARE_TOTAL_COLUMNS
    )
    return cumulative_totals.filter(col("is_cap") & isnotnull("trip_count")).drop(
        "is_cap"
    )


def _encode_route_day_key() -> Column:
    """Encode a date and two valid zone IDs as a single bigint join key for fast lookups."""
    origin, destination = ROUTE_KEYS
    epoch_day = unix_date("pickup_date").cast("bigint")
    radix = LAST_ZONE + 1
    encoded_key = (epoch_day * radix + col(origin)) * radix + col(destination)
    return when(is_valid_zone_id(origin) & is_valid_zone_id(destination), encoded_key)
