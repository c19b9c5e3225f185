"""Full warehouse rebuild from landed source data."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from mobility.operators import legacy, trip_store, weather_store
from mobility.operators import weather_series as ws
from mobility.operators.monthly_table import build_months, open_monthly_table
from mobility.operators.nearest_zone import ZoneLocator
from mobility.operators.trip_audits import summarize_delivered_files
from mobility.operators.trips import filter_by_months
from mobility.schemas import WEATHER_VARIABLES
from mobility.session import run_concurrently, materialize
from mobility.sources.inputs import InputTables
from mobility.sources.month_files import read_month_files
from mobility.sources.warehouse import Warehouse

_SOURCES_SCHEMA = pa.schema(
    {"file_month": pa.int32(), "source": pa.string(), "delivery_no": pa.int32()}
)


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the trip store, the city weather table and the trip-weather table from landed inputs.

    Each month is loaded from the first available source: its latest non-truncated ``delivery``,
    the ``current`` monthly files (in ``landing_dir``, defaulting to the trips table), or the
    ``legacy`` files. ``trip_month_sources`` records the selected source, ``refused_deliveries``
    lists truncated files and ``weather_quarantine`` holds malformed responses.

    Months and days are overwritten, so reruns and restarts are idempotent and other jobs can
    resume from the warehouse. Returns each day in a stored month that has weather data.
    """
    inputs = InputTables(spark, data_dir, trips=landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources, weather, _ = run_concurrently(
        spark,
        lambda: _store_trips(inputs, warehouse),
        lambda: _store_weather(inputs, warehouse),
        lambda: weather_store.quarantine_malformed(
            warehouse, weather_store.filter_city_responses(inputs.weather_series())
        ),
    )
    months = sources["file_month"].to_pylist()
    monthly_table = open_monthly_table(warehouse)
    build_months(
        monthly_table, months, weather, trip_store.open_trip_store(warehouse).read()
    )
    # Broadcast the source lookup, which has only one row per month.
    month_sources = broadcast(
        warehouse.save("trip_month_sources", spark.createDataFrame(sources))
    )
    daily_rows = monthly_table.read().join(month_sources, "file_month")
    return daily_rows.select(
        "date", "source", "delivery_no", "trip_count", *WEATHER_VARIABLES
    )


def _store_trips(inputs: InputTables, warehouse: Warehouse) -> pa.Table:
    """Write each month once from its highest-priority source, and return the source per month."""
    store = trip_store.open_trip_store(warehouse)
    deliveries = inputs.sourced_deliveries()
    legacy_trips = inputs.for_storing().trips_legacy()
    current_trips = read_month_files(inputs.spark, inputs.path("trips"))
    file_summaries, current_months, legacy_months, locator = run_concurrently(
        inputs.spark,
        lambda: materialize(summarize_delivered_files(deliveries)),
        lambda: set(store.partitions_of(current_trips)),
        lambda: set(
            store.partitions_of(
                legacy.map_legacy_columns(legacy_trips, legacy.LAYOUT_2009)
            )
        ),
        lambda: ZoneLocator(inputs.zones(), legacy.ZONE_RADIUS),
    )
    warehouse.save(
        "refused_deliveries",
        file_summaries.filter("NOT days_cut_off <=> 0").drop("is_chosen"),
    )
    delivery_by_month = dict(
        file_summaries.filter("is_chosen").select("file_month", "delivery_no").collect()
    )
    source_by_month = {
        **dict.fromkeys(legacy_months, "legacy"),
        **dict.fromkeys(current_months, "current"),
        **dict.fromkeys(delivery_by_month, "delivery"),
    }

    converted_trips = legacy.to_current_layout(
        legacy_trips, legacy.LAYOUT_2009, locator
    )
    for source, trips in {"current": current_trips, "legacy": converted_trips}.items():
        if months := [
            month for month, selected in source_by_month.items() if selected == source
        ]:
            trip_store.load_months(store, filter_by_months(trips, months))
    store.replace(
        trip_store.only_issues(deliveries, delivery_by_month), rebalance=False
    )
    delivery_numbers = [delivery_by_month.get(month) for month in source_by_month]
    return pa.table(
        [list(source_by_month), list(source_by_month.values()), delivery_numbers],
        schema=_SOURCES_SCHEMA,
    )


def _store_weather(inputs: InputTables, warehouse: Warehouse) -> DataFrame:
    readings = ws.get_latest_readings(
        ws.decode(weather_store.filter_city_responses(inputs.weather_series()))
    )
    table = weather_store.city_weather_table(warehouse)
    batch = weather_store.CityWeatherBatch.of(
        readings.selectExpr(*weather_store.CITY_DAY_SCHEMA.names)
    )
    batch.store_in(table, loaded_by="rebuild")
    return table.read()
