"""Warehouse weather tables and idempotent, keyed writes to them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from mobility.functions.dates import extract_month_key
from mobility.functions.readings import readings_without_nan
from mobility.operators import weather_series as ws
from mobility.operators.weather_days import get_latest_daily_records
from mobility.schemas import (
    DAILY_WEATHER,
    READINGS,
    WEATHER_SERIES,
    WEATHER_VARIABLES,
    schema,
)
from mobility.session import materialize, materialize_and_observe
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import PartitionedTable, Warehouse

CITY_LOCATION_ID = 1

CITY_DAY_SCHEMA = schema(schema(date=DateType()), READINGS)

# The city has one row per day, so its table is partitioned by year. Null dates go in year 0.
_CITY_TABLE_SCHEMA = schema(
    DAILY_WEATHER, loaded_by=StringType(), weather_year=IntegerType()
)

_LOCATION_TABLE_SCHEMA = schema(
    schema(location_id=LongType(), date=DateType()),
    READINGS,
    fetched_at=TimestampNTZType(),
    response_id=LongType(),
    change=StringType(),
    weather_month=IntegerType(),
)

_QUARANTINE_TABLE_SCHEMA = schema(
    WEATHER_SERIES, reason=StringType(), fetch_year=IntegerType()
)


def quarantine_malformed(warehouse: Warehouse, series: DataFrame) -> None:
    """Append malformed responses to ``weather_quarantine``, skipping those already in it."""
    table = warehouse.table(
        "weather_quarantine", _QUARANTINE_TABLE_SCHEMA, "fetch_year"
    )
    malformed = ws.get_malformed_responses(series).withColumn(
        "fetch_year", year("fetched_at")
    )
    if table.partitions():
        malformed = malformed.join(table.read(), "response_id", "left_anti")
    table.append(malformed, rebalance=False)


def filter_city_responses(series: DataFrame) -> DataFrame:
    return series.filter(col("location_id") == CITY_LOCATION_ID)


def get_latest_city_readings(
    series: DataFrame, first_date: dt.date, last_date: dt.date
) -> DataFrame:
    """Return the city's latest reading for each day in the range covered by a valid response."""
    responses = ws.trim_to_date_range(
        ws.decode(filter_city_responses(series)), first_date, last_date
    )
    return ws.get_latest_readings(responses).selectExpr(*CITY_DAY_SCHEMA.names)


def city_weather_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.table(
        "daily_weather", _CITY_TABLE_SCHEMA, "weather_year", sort_by=["date"]
    )


def open_city_weather(warehouse: Warehouse, inputs: InputTables) -> PartitionedTable:
    """Open the city weather table and backfill any missing dates from the input.

    The ``daily_weather`` input is optional once the table has data.
    """
    table = city_weather_table(warehouse)
    if not table.partitions():
        table.replace(_with_year(inputs.daily_weather()), rebalance=False)
    elif inputs.has("daily_weather") and not table.folder.is_at(
        inputs.path("daily_weather")
    ):
        stored_dates = table.read().select(col("date").alias("stored"))
        missing_rows = inputs.daily_weather().join(
            stored_dates, expr("date <=> stored"), "left_anti"
        )
        table.upsert(_with_year(missing_rows).to(table.schema), ["date"])
    return table


def read_city_weather(warehouse: Warehouse, inputs: InputTables) -> DataFrame:
    """Read the city weather written by the nightly jobs, or the input if none has run yet."""
    if warehouse.has_partitions("daily_weather"):
        return (
            open_city_weather(warehouse, inputs).read().selectExpr(*DAILY_WEATHER.names)
        )
    return inputs.daily_weather()


@dataclass(frozen=True)
class CityWeatherBatch:
    """Daily city weather rows ready to upsert, with the year partitions they belong to."""

    rows: DataFrame
    years: list[int]
    first: int | None

    @classmethod
    def of(cls, weather: DataFrame) -> CityWeatherBatch:
        rows, metrics = materialize_and_observe(
            _with_year(weather),
            years=collect_set("weather_year"),
            first=F.min(unix_date("date")),
        )
        return cls(rows, **metrics)

    def store_in(self, table: PartitionedTable, loaded_by: str) -> None:
        """Upsert by date, assigning ``load_seq`` values above the table's maximum in date order."""
        max_load_seq = table.read().agg(coalesce(F.max("load_seq"), lit(0)))
        load_seq = max_load_seq.scalar() + 1 + unix_date("date") - lit(self.first)
        rows = self.rows.withColumns(
            {"load_seq": load_seq, "loaded_by": lit(loaded_by)}
        )
        table.upsert(rows, ["date"], touched=self.years)


def open_location_weather(
    warehouse: Warehouse, history: DataFrame | None = None
) -> PartitionedTable:
    """Open the table keyed by location and date, backfilling missing rows from ``history``."""
    table = warehouse.table(
        "current_weather", _LOCATION_TABLE_SCHEMA, "weather_month", spread_by=["date"]
    )
    if history is not None:
        backfill_rows = get_latest_daily_records(history, "location_id")
        backfill_rows = _with_month(
            backfill_rows.select(*ws.LOCATION_DAY_KEYS, *readings_without_nan())
        )
        if table.partitions():
            backfill_rows = backfill_rows.join(
                table.read(), [*ws.LOCATION_DAY_KEYS], "left_anti"
            )
        table.append(backfill_rows)
    return table


def upsert_responses(table: PartitionedTable, series: DataFrame) -> list[int]:
    """Upsert valid responses into the table and return the affected months.

    Each row records its source fetch, so the latest reading is retained even if responses are
    replayed or arrive out of order. Only the affected month partitions are read and rewritten.
    Within them, ``change`` marks each row as ``inserted``, ``updated`` or ``kept``.
    """
    responses = materialize(ws.drop_superseded_responses(ws.decode(series)))
    incoming = _with_month(ws.explode_to_days(responses)).withColumn(
        "is_new", lit(True)
    )
    affected_months = table.partitions_of(incoming)
    existing = (
        table.read(affected_months).drop("change").withColumn("is_new", lit(False))
    )
    reading = struct(*ws.FETCH_ORDER, *WEATHER_VARIABLES)
    change_type = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("kept")
    )
    # Each key has few rows by now, so one shuffle serves both the merge and the file layout.
    # Order months by hash so that a single task does not write all the sparse early months.
    merge_keys = ["month_order", "weather_month", *ws.LOCATION_DAY_KEYS]
    merged = (
        existing.unionByName(incoming)
        .withColumn("month_order", F.hash("weather_month"))
        .repartitionByRange(*merge_keys)
        .groupBy(*merge_keys)
        .agg(F.max(reading).alias("newest"), change_type.alias("change"))
        .select(*merge_keys, "newest.*", "change")
    )
    table.replace(merged, rebalance=False)
    return affected_months


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("weather_year", coalesce(year("date"), lit(0)))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("weather_month", extract_month_key("date"))
