"""Exact travel time percentiles per route, computed from a histogram of whole seconds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, row_number, when

from mobility.functions.dates import format_hour
from mobility.operators.trips import get_trips_with_route
from mobility.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS


def compute_hourly_travel_times(trips: DataFrame) -> DataFrame:
    """Compute median and p90 duration per route and pickup hour, and the delay versus the fastest hour.

    Trips are pre-aggregated by duration before the shuffle, so window size depends on a route's
    distinct durations rather than its trip count.
    """
    keys = [*ROUTE_KEYS, "hour"]
    duration_seconds = expr(f"({DROPOFF_TIME} - {PICKUP_TIME}) div INTERVAL 1 SECOND")
    cumulative_window = Window.partitionBy(*keys).orderBy("seconds")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_window = Window.partitionBy(*ROUTE_KEYS).orderBy("typical_seconds", "hour")

    def duration_at_decile(decile: int) -> Column:
        return F.min(
            when(col("position") * 10 >= col("total") * decile, col("seconds"))
        )

    return (
        get_trips_with_route(trips)
        .filter(duration_seconds > 0)
        .groupBy(*keys, duration_seconds.alias("seconds"))
        .count()
        .withColumn("position", F.sum("count").over(cumulative_window))
        .withColumn("total", F.sum("count").over(total_window))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("trip_count"),
            duration_at_decile(5).alias("typical_seconds"),
            duration_at_decile(9).alias("slow_seconds"),
        )
        .withColumn("lowest", first("typical_seconds").over(rank_window))
        .withColumn("delay_seconds", col("typical_seconds") - col("lowest"))
        .withColumn("is_fastest", row_number().over(rank_window) == 1)
        .withColumn("hour", format_hour("hour"))
        .drop("lowest")
    )
