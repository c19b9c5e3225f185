"""Simulate which requests load a month into a bounded cache, over a whole request log.

A full cache evicts its earliest month. Of the months requested so far, the latest ``capacity - 1``
are therefore never evicted: they are *pinned*. The remaining slot holds the most recently
requested unpinned month. The cache state after a load can thus be derived from that request and
the first request for each month, without replaying the log sequentially.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from mobility.functions.dates import (
    lookup_by_file_month,
    extract_month_key,
    timestamp_ntz_literal,
)
from mobility.operators.ordering import with_global_lag
from mobility.operators.trips import filter_by_months
from mobility.session import materialize

_SERVING_ORDER = ("received_at", "request_id")


def simulate_month_loads(
    validated_requests: DataFrame, month_row_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return one row per load into an initially empty cache.

    ``month_row_counts`` maps every loadable month to its row count. The ``stored`` column lists
    the cached months after the load, in ascending order.
    """
    if capacity < 1:
        raise ValueError("the store must have room for at least one month")
    month = col("file_month")
    month_requests = validated_requests.select(
        *_SERVING_ORDER, extract_month_key("trip_date").alias("file_month")
    )
    loadable_requests = filter_by_months(materialize(month_requests), month_row_counts)
    unpinned_requests = (
        loadable_requests.withColumn(
            "pinned", _pinned_months(loadable_requests, capacity - 1)
        )
        .filter(~array_contains("pinned", month))
        .select(
            *loadable_requests.columns,
            sort_array(concat("pinned", array(month))).alias("stored"),
        )
    )
    previous_cache = coalesce("stored_before", _month_array_literal([]))
    return (
        with_global_lag(unpinned_requests, _SERVING_ORDER, "stored", "stored_before")
        .filter(~array_contains(previous_cache, month))
        .select(
            *_SERVING_ORDER,
            month.alias("loaded_month"),
            when(size(previous_cache) == capacity, array_min(previous_cache)).alias(
                "dropped_month"
            ),
            lookup_by_file_month(month_row_counts).alias("loaded_rows"),
            "stored",
        )
    )


def get_final_cached_months(loads: DataFrame) -> list[int]:
    """Return the months in the cache after the last load."""
    return loads.agg(max_by("stored", struct(*_SERVING_ORDER))).first()[0] or []


def _pinned_months(requests: DataFrame, max_pinned: int) -> Column:
    """Derive the latest ``max_pinned`` previously requested months from each month's first request."""
    sort_key = struct(*_SERVING_ORDER)
    first_requests = (
        requests.groupBy("file_month").agg(F.min(sort_key).alias("turn")).collect()
    )
    seen_months, branches = [], []
    for month, (received_at, request_id) in sorted(
        first_requests, key=lambda row: row.turn
    ):
        seen_months = sorted([*seen_months, month], reverse=True)
        if month in seen_months[:max_pinned]:
            start_key = struct(
                timestamp_ntz_literal(received_at).alias("received_at"),
                lit(request_id).cast("bigint").alias("request_id"),
            )
            branches.append(
                when(
                    sort_key > start_key, _month_array_literal(seen_months[:max_pinned])
                )
            )
    return coalesce(*reversed(branches), _month_array_literal([]))


def _month_array_literal(months: list[int]) -> Column:
    return lit(months).cast("array<int>")
