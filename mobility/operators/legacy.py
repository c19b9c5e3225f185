"""Conversion of legacy monthly files to the current trip schema.

Legacy files have different column names, string timestamps and coordinates instead of zone IDs.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    lit,
    lower,
    trim,
    try_element_at,
)

from mobility.functions.text import parse_timestamp
from mobility.operators.nearest_zone import ZoneLocator
from mobility.schemas import DROPOFF_TIME, PICKUP_TIME, TRIPS

# A point farther than this many degrees from every zone centre is not assigned a zone.
ZONE_RADIUS = 0.05

# Zone column -> the names used for its latitude and longitude in a column mapping.
COORDINATE_COLUMNS = {
    "pulocationid": ("pickup_latitude", "pickup_longitude"),
    "dolocationid": ("dropoff_latitude", "dropoff_longitude"),
}

# Current column or coordinate name -> source column in the 2009 files.
LAYOUT_2009 = MappingProxyType(
    {
        "file_month": "file_month",
        PICKUP_TIME: "trip_pickup_datetime",
        DROPOFF_TIME: "trip_dropoff_datetime",
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "pickup_longitude": "start_lon",
        "pickup_latitude": "start_lat",
        "dropoff_longitude": "end_lon",
        "dropoff_latitude": "end_lat",
        "payment_type": "payment_type",
        "fare_amount": "fare_amt",
        "tip_amount": "tip_amt",
        "tolls_amount": "tolls_amt",
        "total_amount": "total_amt",
    }
)

# Legacy payment type label -> current code.
_PAYMENT_CODES = {"credit": 1, "cash": 2, "no charge": 3, "dispute": 4}


def to_current_layout(
    legacy_trips: DataFrame, column_mapping: Mapping[str, str], locator: ZoneLocator
) -> DataFrame:
    """Convert every row of ``legacy_trips`` to the current trip schema.

    Unmapped columns, unparseable timestamps and zones of unmatched coordinates are null.
    """
    trips = map_legacy_columns(legacy_trips, column_mapping)
    for zone_column, coordinate_columns in COORDINATE_COLUMNS.items():
        if set(coordinate_columns).issubset(trips.columns):
            trips = locator.locate(trips, *coordinate_columns, zone_column)
    return trips.to(TRIPS)


def map_legacy_columns(
    legacy_trips: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select the mapped columns, renamed and cast to their current names and types.

    ``column_mapping`` maps current columns and the coordinate names in ``COORDINATE_COLUMNS`` to
    legacy column names. Both keys and values are case-insensitive.
    """
    column_mapping = {
        name.lower(): source.lower() for name, source in column_mapping.items()
    }
    source_columns = {name.lower(): col(f"`{name}`") for name in legacy_trips.columns}
    if unknown := set(column_mapping).difference(
        TRIPS.names, *COORDINATE_COLUMNS.values()
    ):
        raise ValueError(f"the layout maps unknown columns: {sorted(unknown)}")
    if missing := set(column_mapping.values()).difference(source_columns):
        raise ValueError(f"the files lack the columns {sorted(missing)}")
    if "file_month" not in column_mapping:
        raise ValueError("the layout must map file_month")
    return legacy_trips.select(
        [
            _convert_column(name, source_columns[column_mapping[name]]).alias(name)
            for name in column_mapping
        ]
    )


def count_conversion_failures(converted_trips: DataFrame) -> DataFrame:
    """Count rows with a null pickup time, pickup zone or dropoff zone in each monthly file."""
    null_checks = {
        "unreadable_times": PICKUP_TIME,
        "unplaced_pickups": "pulocationid",
        "unplaced_dropoffs": "dolocationid",
    }
    return converted_trips.groupBy("file_month").agg(
        count("*").alias("row_count"),
        *[
            count_if(col(column).isNull()).alias(name)
            for name, column in null_checks.items()
        ],
    )


def _convert_column(name: str, source: Column) -> Column:
    if name in (PICKUP_TIME, DROPOFF_TIME):
        return parse_timestamp(source.cast("string"))
    if name == "payment_type":
        codes = create_map(
            *[lit(item) for pair in _PAYMENT_CODES.items() for item in pair]
        )
        return try_element_at(codes, lower(trim(source.cast("string"))))
    return source.try_cast(TRIPS[name].dataType if name in TRIPS.names else "double")
