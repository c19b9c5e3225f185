"""The table of daily trip counts joined with citywide weather, maintained by several jobs.

It has one row per stored weather row, and is partitioned by month and sorted by date.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, dayofmonth, last_day
from pyspark.sql.types import DateType, IntegerType, LongType

from mobility.functions.dates import extract_month_key
from mobility.operators.trip_weather import join_weather_with_trip_counts
from mobility.operators.trips import filter_by_months
from mobility.schemas import READINGS, schema
from mobility.sources.warehouse import PartitionedTable, Warehouse

_TABLE_SCHEMA = schema(
    schema(date=DateType(), trip_count=LongType()), READINGS, file_month=IntegerType()
)


def open_monthly_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.table(
        "monthly_tripcount_weather", _TABLE_SCHEMA, "file_month", sort_by=["date"]
    )


def build_months(
    table: PartitionedTable,
    months: Iterable[int],
    weather: DataFrame,
    trips: DataFrame,
    zero_fill: bool = False,
) -> None:
    """Overwrite only the partitions for ``months``, in a single pass over their trips."""
    if months := list(months):
        filtered_weather = weather.filter(extract_month_key("date").isin(months))
        daily_rows = join_weather_with_trip_counts(
            filtered_weather, filter_by_months(trips, months)
        )
        table.replace(
            daily_rows.fillna({"trip_count": 0}) if zero_fill else daily_rows,
            covering=months,
        )


def get_complete_months(table: PartitionedTable) -> list[int]:
    """Return the months that have a row for every calendar day."""
    by_month = table.read().groupBy("file_month", dayofmonth(last_day("date")))
    day_counts = by_month.agg(count_distinct("date")).collect()
    return [
        month
        for month, days_in_month, day_count in day_counts
        if day_count == days_in_month
    ]


def read_daily_counts(table: PartitionedTable) -> DataFrame:
    """Read the distinct ``date`` and ``trip_count`` pairs."""
    return table.read().select("date", "trip_count").distinct()
