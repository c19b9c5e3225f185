"""Validation of report requests, whose parameters arrive as raw user input."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from mobility.functions import text
from mobility.functions.zones import FIRST_ZONE, LAST_ZONE, is_valid_zone_id

VALID = "VALID"
NO_DATA = "NO_DATA"
NO_FILE = "NO_FILE"
PARAMETERS = ("date", "puid", "doid", "max_distance")
PARSED_COLUMNS = ("trip_date", "pickup_id", "dropoff_id", "distance_cap")

# Clients depend on the exact wording of these messages.
NO_DATA_MESSAGE = "No data found for the specified pickup and dropoff location"
MISSING_ZONE_MESSAGE = "Please enter both pickup and dropoff ID"

# Report titles. The suffix shows the distance cap exactly as the user entered it.
COUNT_TITLE = "Trip Count For Each Hour"
FARE_TITLE = "Average Fare For Each Hour"
CAP_SUFFIX = " (Distance <= %s miles)"


@dataclass(frozen=True)
class DateBounds:
    """The inclusive range of dates that can be requested."""

    first: dt.date
    last: dt.date


# Date range of the published trip data.
PUBLISHED_DATE_BOUNDS = DateBounds(dt.date(2009, 1, 1), dt.date(2024, 5, 31))


def validate(
    requests: DataFrame, bounds: DateBounds = PUBLISHED_DATE_BOUNDS
) -> DataFrame:
    """Add ``status`` and ``PARSED_COLUMNS``. The parsed values are null for invalid requests.

    The first failing check determines the status. A request without zones is a trip count
    request, and its distance cap is ignored even if malformed.
    """
    date, puid, doid, max_distance = (col(name) for name in PARAMETERS)
    parsed_columns = {
        "trip_date": text.parse_compact_date(date),
        "pickup_id": text.parse_whole_number(puid),
        "dropoff_id": text.parse_whole_number(doid),
        "distance_cap": text.parse_decimal(max_distance),
    }
    trip_date, pickup_id, dropoff_id, distance_cap = (
        col(name) for name in PARSED_COLUMNS
    )
    no_pickup = text.is_null_or_empty(puid)
    no_dropoff = text.is_null_or_empty(doid)
    status = (
        when(text.is_null_or_empty(date), "MISSING_DATE")
        .when(trip_date.isNull(), "BAD_DATE")
        .when(~trip_date.between(bounds.first, bounds.last), "DATE_OUT_OF_RANGE")
        .when(no_pickup & no_dropoff, VALID)
        .when(no_pickup | no_dropoff, "MISSING_ZONE")
        .when(pickup_id.isNull() | dropoff_id.isNull(), "BAD_ZONE")
        .when(
            ~(is_valid_zone_id("pickup_id") & is_valid_zone_id("dropoff_id")),
            "ZONE_OUT_OF_RANGE",
        )
        .when(
            distance_cap.isNull() & ~text.is_null_or_empty(max_distance), "BAD_DISTANCE"
        )
        .otherwise(VALID)
    )
    valid = is_valid()
    validated_columns = {
        "trip_date": when(valid, trip_date),
        "pickup_id": when(valid, pickup_id).cast("bigint"),
        "dropoff_id": when(valid, dropoff_id).cast("bigint"),
        "distance_cap": when(valid & ~no_pickup, distance_cap),
    }
    return (
        requests.withColumns(parsed_columns)
        .withColumn("status", status)
        .withColumns(validated_columns)
    )


def is_valid() -> Column:
    return col("status") == VALID


def is_count_request() -> Column:
    return is_valid() & isnull("pickup_id")


def is_fare_request() -> Column:
    return isnotnull("pickup_id")


def title() -> Column:
    """Return the report title for a valid request."""
    return (
        when(isnull("pickup_id"), COUNT_TITLE)
        .when(isnull("distance_cap"), FARE_TITLE)
        .otherwise(format_string(FARE_TITLE + CAP_SUFFIX, "max_distance"))
    )


def get_rejection_messages(bounds: DateBounds) -> dict[str, str]:
    """Return the user-facing message for each rejection status."""
    return {
        "MISSING_DATE": "A date is required; write it as YYYYMMDD.",
        "BAD_DATE": "The date must be a real day, written as YYYYMMDD.",
        "DATE_OUT_OF_RANGE": f"Trips are available from {bounds.first} to {bounds.last}.",
        "MISSING_ZONE": MISSING_ZONE_MESSAGE,
        "BAD_ZONE": "Pickup and drop-off zones must be whole numbers.",
        "ZONE_OUT_OF_RANGE": f"Zones are numbered from {FIRST_ZONE} to {LAST_ZONE}.",
        "BAD_DISTANCE": "The distance cap must be a number of miles, such as 2.5.",
        NO_DATA: NO_DATA_MESSAGE,
    }


def get_rejected_requests(outcomes: DataFrame, bounds: DateBounds) -> DataFrame:
    """Return rejected requests with their raw parameters, ``status`` and user-facing ``message``."""
    messages = create_map(
        *[lit(item) for pair in get_rejection_messages(bounds).items() for item in pair]
    )
    rejected = outcomes.filter(~is_valid()).select(
        "request_id", "received_at", *PARAMETERS, "status"
    )
    return rejected.withColumn("message", messages[col("status")])
