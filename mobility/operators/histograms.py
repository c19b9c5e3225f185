"""Exact fare order statistics computed from histograms.

A histogram has one row per group and fare in cents. Its size depends on the number of distinct
fares rather than trips, so high-volume routes do not skew window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, when


def build_fare_histogram(in_month_trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``trips`` per group and fare. Trips without a fare have null ``cents``."""
    return in_month_trips.groupBy(*keys, "cents").agg(count("*").alias("trips"))


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's cumulative fare count (``position``) and total fare count (``fares``)."""
    fare_window = Window.partitionBy(*keys).orderBy("cents")
    fare_count = F.sum(when(isnotnull("cents"), col("trips")))
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return histogram.withColumns(
        {
            "position": fare_count.over(fare_window.rowsBetween(start, 0)),
            "fares": fare_count.over(fare_window.rowsBetween(start, end)),
        }
    )


def fare_at_rank(rank: Column) -> Column:
    """Aggregate a cumulative histogram to the fare at the 1-based ``rank``, in cents."""
    return F.min(when(col("position") >= rank, col("cents")))


def median_fare() -> Column:
    """Aggregate a cumulative histogram to the median fare, in cents.

    For an even count, this is the mean of the two middle fares.
    """
    fare_count = col("fares")
    return (
        fare_at_rank(floor((fare_count + 1) / 2))
        + fare_at_rank(floor(fare_count / 2) + 1)
    ) / 2
