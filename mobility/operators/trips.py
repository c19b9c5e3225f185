"""Trip filters and counts for reports, and the calendar covered by the monthly files."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull

from mobility.functions.dates import (
    extract_date,
    dates_in_month,
    extract_hour,
    to_month_key,
    extract_month_key,
    timestamp_ntz_literal,
)
from mobility.functions.money import to_cents
from mobility.functions.numbers import is_finite
from mobility.operators.joins import broadcast_if_small
from mobility.schemas import PICKUP_TIME
from mobility.session import materialize

UNKNOWN_DISTRICT = "unknown"


def pickup_date() -> Column:
    return extract_date(PICKUP_TIME)


def is_in_file_month() -> Column:
    """Check whether a trip's pickup falls in its file's month; null if it has no pickup time.

    A monthly file also contains late-arriving records and trips from meters with an incorrect clock.
    Reports exclude those, so a month's metrics depend only on that month's file.
    """
    return extract_month_key(pickup_date()) == col("file_month")


def get_in_month_trips(trips: DataFrame) -> DataFrame:
    """Return in-month trips, including duplicates, with ``pickup_date``, ``hour`` and ``cents``."""
    return _with_derived_columns(trips.filter(is_in_file_month()))


def get_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return in-month trips with non-null pickup and drop-off zones."""
    return get_in_month_trips(
        trips.filter(isnotnull("pulocationid") & isnotnull("dolocationid"))
    )


def filter_has_pickup_zone(trips: DataFrame) -> DataFrame:
    return trips.filter(isnotnull("pulocationid"))


def filter_has_fare(trips: DataFrame) -> DataFrame:
    return trips.filter(is_finite("total_amount"))


def count_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Count in-month trips by ``keys`` as ``trip_count``. Groups without trips are omitted."""
    return get_in_month_trips(trips).groupBy(*keys).agg(count("*").alias("trip_count"))


def filter_by_months(trips: DataFrame, months: Iterable[int]) -> DataFrame:
    """Filter to the given file months, letting Spark prune other partitions and row groups."""
    return trips.filter(col("file_month").isin(list(months)))


def filter_by_pickup_date(trips: DataFrame, day: dt.date) -> DataFrame:
    """Filter to one day's in-month trips, using simple ranges to allow predicate pushdown."""
    return trips.filter(
        (col("file_month") == to_month_key(day))
        & (col(PICKUP_TIME) >= timestamp_ntz_literal(day))
        & (col(PICKUP_TIME) < timestamp_ntz_literal(day + dt.timedelta(days=1)))
    )


def get_file_months(trips: DataFrame) -> DataFrame:
    return trips.select("file_month").distinct()


def count_rows_per_month(trips: DataFrame) -> DataFrame:
    """Return the unfiltered ``row_count`` of each monthly file."""
    return trips.groupBy("file_month").agg(count("*").alias("row_count"))


def with_district(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``district``, or ``unknown`` if the zone has none or is not listed."""
    districts = zones.select(col("zone_id").alias("pulocationid"), "district")
    enriched = df.join(broadcast_if_small(districts), "pulocationid", "left")
    return enriched.fillna({"district": UNKNOWN_DISTRICT})


class DailyTripCounts:
    """Daily trip counts and the months that have a file, computed in a single pass.

    All rows are aggregated so that a file with only out-of-month rows is still detected. ``rows``
    holds the ``trip_count`` per ``file_month``, ``pickup_date`` and any additional ``keys``.
    """

    def __init__(self, trips: DataFrame, *keys: str):
        grouped = _with_derived_columns(trips).groupBy(
            "file_month", *keys, "pickup_date"
        )
        self.rows = materialize(grouped.agg(count("*").alias("trip_count")))

    def counts(self) -> DataFrame:
        """Return the daily counts of in-month trips."""
        return self.rows.filter(
            extract_month_key("pickup_date") == col("file_month")
        ).drop("file_month")

    def months(self) -> DataFrame:
        return get_file_months(self.rows)

    def calendar(self) -> DataFrame:
        """Return one ``pickup_date`` row for every day of every month that has a file."""
        return self.months().select(
            explode(dates_in_month(col("file_month"))).alias("pickup_date")
        )


def _with_derived_columns(trips: DataFrame) -> DataFrame:
    derived_columns = {
        "pickup_date": pickup_date(),
        "hour": extract_hour(PICKUP_TIME),
        "cents": to_cents(col("total_amount")),
    }
    return trips.withColumns(derived_columns)
