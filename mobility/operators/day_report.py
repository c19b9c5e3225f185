"""Single-request reports. Request parameters are pushed down as filters to the Parquet scan."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from mobility.functions.dates import HOURS_PER_DAY, format_hour
from mobility.functions.money import fare_total_aggs, mean_fare, format_money
from mobility.operators import requests as rq
from mobility.operators.trips import (
    count_trips,
    get_in_month_trips,
    filter_by_pickup_date,
)

_REPORT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["hour", "status", "message", "title", "cheapest_hour"], pa.string()
        ),
        "trip_count": pa.int64(),
        "average_fare": pa.float64(),
    }
)


class InvalidRequestError(ValueError):
    """Raised when a request fails validation. The message is user-facing."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class Request:
    trip_date: dt.date
    pickup_id: int | None
    dropoff_id: int | None
    distance_cap: float | None
    title: str

    @classmethod
    def parse(
        cls, spark: SparkSession, bounds: rq.DateBounds, **typed: str | None
    ) -> Request:
        """Parse and validate raw parameters using the same rules as batch requests."""
        columns = [
            lit(typed.get(name)).cast("string").alias(name) for name in rq.PARAMETERS
        ]
        validated = rq.validate(spark.sql("VALUES (1)").select(columns), bounds)
        [(status, *values)] = validated.select(
            "status", *rq.PARSED_COLUMNS, rq.title()
        ).collect()
        if status != rq.VALID:
            raise InvalidRequestError(status, rq.get_rejection_messages(bounds)[status])
        return cls(*values)


@dataclass(frozen=True)
class Report:
    """Request result. ``hours`` is sorted by hour; ``note`` gives the cheapest hour or an error."""

    status: str
    title: str | None
    note: str | None
    hours: DataFrame
    cheapest_hour: str | None = None

    @classmethod
    def failed(cls, spark: SparkSession, status: str, message: str) -> Report:
        return cls(status, None, message, spark.sql("SELECT '' AS hour WHERE false"))

    def heading(self) -> dict[str, str | None]:
        return {"status": self.status, "title": self.title, "note": self.note}

    def as_table(self) -> DataFrame:
        """Return hourly rows with the report metadata, or one row with hour ``none`` if empty."""
        is_valid = self.status == rq.VALID
        metadata = {
            "status": self.status,
            "message": None if is_valid else self.note,
            "title": self.title if is_valid else None,
            "cheapest_hour": self.cheapest_hour,
        }
        # Safe to collect: at most one row per hour of the day.
        rows = self.hours.toArrow().to_pylist() or [{"hour": "none"}]
        table = pa.Table.from_pylist([row | metadata for row in rows], _REPORT_SCHEMA)
        return self.hours.sparkSession.createDataFrame(table)


def build_count_report(
    trips: DataFrame, request: Request, all_hours: bool = False
) -> Report:
    """Report trip counts per hour. Empty hours are omitted, or zero-filled if ``all_hours``."""
    counts = count_trips(filter_by_pickup_date(trips, request.trip_date), "hour")
    if all_hours:
        hours = trips.sparkSession.range(HOURS_PER_DAY, numPartitions=1).toDF("hour")
        counts = hours.join(counts, "hour", "left").fillna(0)
    return Report(rq.VALID, request.title, None, _sort_by_hour(counts))


def build_fare_report(trips: DataFrame, request: Request) -> Report:
    """Report the mean fare per hour and flag the cheapest, breaking ties by earliest hour."""
    # Safe to collect: at most one row per hour of the day.
    table = (
        compute_hourly_fares(trips, request)
        .withColumn("hour", format_hour("hour"))
        .toArrow()
    )
    rows = [Row(**record) for record in table.to_pylist()]
    rows_with_fare = [row for row in rows if row.average_fare is not None]
    cheapest = min(
        rows_with_fare, key=lambda row: (row.average_fare, row.hour), default=None
    )
    cheapest_hour = cheapest and cheapest.hour
    hourly_fares = trips.sparkSession.createDataFrame(table.sort_by("hour"))
    hourly_fares = hourly_fares.withColumn(
        "is_cheapest", col("hour").eqNullSafe(cheapest_hour)
    )
    if not rows:
        return Report(rq.NO_DATA, request.title, rq.NO_DATA_MESSAGE, hourly_fares)
    note = cheapest and (
        f"The cheapest hour from zone {request.pickup_id} to zone {request.dropoff_id} "
        f"is {cheapest.hour}, at ${cheapest.fare_text} on average."
    )
    return Report(rq.VALID, request.title, note, hourly_fares, cheapest_hour)


def compute_hourly_fares(trips: DataFrame, request: Request) -> DataFrame:
    matching_trips = filter_by_pickup_date(trips, request.trip_date).filter(
        (col("pulocationid") == request.pickup_id)
        & (col("dolocationid") == request.dropoff_id)
    )
    if request.distance_cap is not None:
        matching_trips = matching_trips.filter(
            col("trip_distance") <= request.distance_cap
        )
    return (
        get_in_month_trips(matching_trips)
        .groupBy("hour")
        .agg(*fare_total_aggs())
        .select("hour", "trip_count", mean_fare().alias("average_fare"))
        .withColumn("fare_text", format_money("average_fare"))
    )


def _sort_by_hour(df: DataFrame) -> DataFrame:
    """Format and sort by hour. The limit drops no rows but avoids a global sort's sampling job."""
    return (
        df.withColumn("hour", format_hour("hour")).orderBy("hour").limit(HOURS_PER_DAY)
    )
