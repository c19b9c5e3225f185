"""Batch request results, computed once per distinct query and joined back to the requests.

``requests`` must always include the query keys added by ``questions.with_query_keys``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mobility.functions.dates import HOURS_PER_DAY, format_hour, extract_month_key
from mobility.functions.money import mean_fare, format_money
from mobility.operators import requests as rq
from mobility.operators.joins import TableSize, look_up, materialize_and_measure
from mobility.operators.questions import (
    CITYWIDE,
    QUERY_KEYS,
    QueryScope,
    compute_hourly_totals,
)
from mobility.operators.trips import count_trips, filter_by_months

SUMMARY_COLUMNS = (
    "request_id",
    "status",
    "title",
    "trip_count",
    "cheapest_hour",
    "cheapest_fare",
)


@dataclass(frozen=True)
class ReportMetrics:
    """Metrics per distinct query. ``lines`` holds ``hour``, ``trip_count`` and the mean fare."""

    lines: DataFrame
    size: TableSize

    def joined_to(self, requests: DataFrame, how: str) -> DataFrame:
        options = {"matches_per_key": HOURS_PER_DAY, "size": self.size}
        return look_up(requests, self.lines, QUERY_KEYS, how, **options)


def compute_hourly_metrics(scope: QueryScope, trips: DataFrame) -> ReportMetrics:
    """Compute hourly metrics from raw or pre-aggregated trips. Date-only queries get null fares."""
    fare = when(col("pulocationid") != CITYWIDE, mean_fare())
    hourly_metrics = compute_hourly_totals(scope, trips).select(
        *QUERY_KEYS,
        format_hour("hour").alias("hour"),
        "trip_count",
        fare.alias("average_fare"),
        format_money(fare).alias("fare_text"),
    )
    return ReportMetrics(*materialize_and_measure(hourly_metrics))


def compute_citywide_counts(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute hourly trip counts for date-only queries, reading only the pickup time column."""
    months = (
        requests.filter(rq.is_count_request())
        .select(extract_month_key("pickup_date"))
        .distinct()
        .collect()
    )
    counts = count_trips(
        filter_by_months(trips, [row[0] for row in months]), "pickup_date", "hour"
    )
    return counts.withColumns(
        {"hour": format_hour("hour"), "pulocationid": lit(CITYWIDE)}
    )


def build_count_tables(requests: DataFrame, hourly_metrics: DataFrame) -> DataFrame:
    """Return one row per date-only request and hour with trips."""
    # Safe to broadcast: one row per date and hour.
    counts = hourly_metrics.filter(col("pulocationid") == CITYWIDE)
    joined = requests.filter(rq.is_count_request()).join(
        broadcast(counts), "pickup_date"
    )
    return joined.select("request_id", "hour", "trip_count")


def build_fare_tables(requests: DataFrame, metrics: ReportMetrics) -> DataFrame:
    """Return one row per zone request and hour with matching trips."""
    joined = metrics.joined_to(requests.filter(rq.is_fare_request()), "inner")
    return joined.select(
        "request_id", "hour", "trip_count", "average_fare", "fare_text"
    )


def build_all_tables(requests: DataFrame, metrics: ReportMetrics) -> DataFrame:
    """Return one row per request and hour with trips, or one with hour ``none`` if unmatched."""
    return metrics.joined_to(requests, "left").select(
        "request_id",
        coalesce("hour", lit("none")).alias("hour"),
        _final_status().alias("status"),
        "trip_count",
        "average_fare",
    )


def summarize_requests(requests: DataFrame, metrics: ReportMetrics) -> DataFrame:
    """Return every request with its ``SUMMARY_COLUMNS``, including the final status."""
    fare_and_hour = when(isnotnull("average_fare"), struct("average_fare", "hour"))
    # Data small enough to broadcast fits in one partition, so coalesce to avoid a shuffle.
    hourly_metrics = (
        metrics.lines.coalesce(1) if metrics.size.fits_broadcast() else metrics.lines
    )
    query_summaries = hourly_metrics.groupBy(*QUERY_KEYS).agg(
        F.sum("trip_count").alias("trip_count"),
        F.min(fare_and_hour).getField("hour").alias("cheapest_hour"),
        F.min(fare_and_hour).getField("average_fare").alias("cheapest_fare"),
    )
    return look_up(
        requests, query_summaries, QUERY_KEYS, "left", size=metrics.size
    ).withColumns(
        {
            "status": _final_status(),
            "title": when(_final_status() == rq.VALID, rq.title()),
            "trip_count": when(rq.is_valid(), coalesce("trip_count", lit(0))),
        }
    )


def _final_status() -> Column:
    """Return ``NO_DATA`` for unmatched zone requests. A date without trips is not a failure."""
    is_unmatched = rq.is_fare_request() & isnull("trip_count")
    return when(is_unmatched, rq.NO_DATA).otherwise(col("status"))
