"""Fare cube of ``FARE_TOTAL_COLUMNS`` per day, route and hour.

The totals are additive, so they roll up exactly to any coarser period.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from mobility.functions.money import fare_total_aggs, mean_fare, fare_rollup_aggs
from mobility.operators.trips import get_trips_with_route
from mobility.schemas import ROUTE_KEYS, schema
from mobility.sources.warehouse import PartitionedTable, Warehouse

_CELL_KEY_SCHEMA = schema(
    file_month=IntegerType(),
    pickup_date=DateType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    hour=IntegerType(),
)
_CUBE_SCHEMA = schema(
    _CELL_KEY_SCHEMA,
    trip_count=LongType(),
    fare_count=LongType(),
    fare_cents=DoubleType(),
)


def open_cube(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.table(
        "fare_cube", _CUBE_SCHEMA, "file_month", spread_by=["pickup_date"]
    )


def build_cube_cells(trips: DataFrame) -> DataFrame:
    return (
        get_trips_with_route(trips)
        .groupBy(*_CELL_KEY_SCHEMA.names)
        .agg(*fare_total_aggs())
    )


def compute_monthly_route_fares(cube: DataFrame) -> DataFrame:
    """Roll the cube up to one row per month and route."""
    return (
        cube.groupBy("file_month", *ROUTE_KEYS)
        .agg(count("*").alias("cube_cells"), *fare_rollup_aggs())
        .select(
            "file_month",
            *ROUTE_KEYS,
            "cube_cells",
            "trip_count",
            mean_fare().alias("average_fare")
        )
    )
