"""Jobs that maintain the trip store: loading, redeliveries, retention and the month catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit

from mobility.functions.dates import extract_month_key
from mobility.operators import legacy, month_cache, trip_store
from mobility.operators import requests as rq
from mobility.operators.nearest_zone import ZoneLocator
from mobility.operators.trips import count_rows_per_month
from mobility.schemas import REPORT_COLUMNS
from mobility.session import materialize
from mobility.sources.inputs import InputTables
from mobility.sources.month_files import read_month_files
from mobility.sources.warehouse import Warehouse


def trip_month_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load landed monthly files into the trip store, and return its control totals per month.

    Source and target row counts are reconciled to verify that no rows are lost. Only the loaded
    months' partitions are overwritten. An unreadable file or a missing required column fails the
    load and leaves the store unchanged. Files are read from ``landing_dir``, defaulting to the
    trips table in ``data_dir``. ``column_types`` overrides the source types of optional columns,
    e.g. ``{"passenger_count": "double"}``.
    """
    landing_path = landing_dir or InputTables(spark, data_dir).path("trips")
    landed_trips = read_month_files(spark, landing_path, column_types)
    store = trip_store.open_trip_store(Warehouse(spark, warehouse_dir))
    return trip_store.load_and_verify(store, landed_trips)


def trip_month_overwrite(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply redelivered monthly files to the trip store, and return its control totals per day.

    A month's latest delivery overwrites its entire partition. Months that are new to the store
    are first loaded from the trips table.
    """
    inputs = InputTables(spark, data_dir)
    store = trip_store.open_trip_store(Warehouse(spark, warehouse_dir))
    trip_store.load_new_months(store, inputs.sourced_trips())
    trip_store.apply_deliveries(store, inputs.sourced_deliveries())
    return trip_store.day_totals(store.read())


def trip_month_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    keep: int = trip_store.MONTHS_KEPT,
) -> DataFrame:
    """Retain the trip store's latest months, and return monthly row counts before and after.

    Months that are new to the store are first loaded from the trips table, which is never
    modified. Expired months' files are deleted if this run created the store. In a named
    warehouse they are marked as retired for its owner to purge.
    """
    store = trip_store.open_trip_store(Warehouse(spark, warehouse_dir))
    trip_store.load_new_months(store, InputTables(spark, data_dir).sourced_trips())
    counts_before = materialize(
        count_rows_per_month(store.read()).toDF("file_month", "rows_before")
    )
    trip_store.retain_newest(store, keep)
    return counts_before.join(
        count_rows_per_month(store.read()), "file_month", "left"
    ).select(
        "file_month",
        "rows_before",
        col("row_count").isNotNull().alias("kept"),
        coalesce("row_count", lit(0)).alias("rows_after"),
    )


def trip_month_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored and requested months, and flag the oldest stored month."""
    inputs = InputTables(spark, data_dir)
    stored_counts = materialize(count_rows_per_month(inputs.trips()))
    request_counts = (
        rq.validate(inputs.requests())
        .groupBy(extract_month_key("trip_date").alias("file_month"))
        .agg(count("trip_date").alias("request_count"))
        .filter(col("request_count") > 0)
    )
    return stored_counts.join(request_counts, "file_month", "full").select(
        "file_month",
        col("row_count").isNotNull().alias("is_stored"),
        coalesce("row_count", lit(0)).alias("row_count"),
        coalesce("request_count", lit(0)).alias("request_count"),
        col("file_month")
        .eqNullSafe(stored_counts.agg(F.min("file_month")).scalar())
        .alias("is_oldest"),
        stored_counts.agg(count("*").cast("int")).scalar().alias("stored_month_count"),
    )


def month_store_read_through(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    capacity: int = trip_store.MONTHS_KEPT,
) -> DataFrame:
    """Replay the request log against a bounded read-through cache, and return the month loads.

    Requests are replayed in arrival order, starting from an empty cache. A miss loads the month,
    evicting the earliest month if the cache is full. ``cached_trips`` is updated to hold the final
    months, without rewriting those already cached. The trip store is not modified.
    """
    inputs = InputTables(spark, data_dir)
    trips = inputs.sourced_trips()
    row_counts = dict(count_rows_per_month(trips).collect())
    loads = materialize(
        month_cache.simulate_month_loads(
            rq.validate(inputs.requests()), row_counts, capacity
        )
    )
    cache = trip_store.open_trip_cache(Warehouse(spark, warehouse_dir))
    trip_store.hold_months(cache, trips, month_cache.get_final_cached_months(loads))
    stored_months = array_join(col("stored").cast("array<string>"), ",").alias(
        "stored_months"
    )
    return loads.select(
        "request_id", "loaded_month", "dropped_month", "loaded_rows", stored_months
    )


def legacy_trip_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    layout: Mapping[str, str] = legacy.LAYOUT_2009,
    radius: float = legacy.ZONE_RADIUS,
) -> DataFrame:
    """Convert legacy monthly files to the current schema and load them into the trip store.

    ``layout`` maps current column names to legacy names. Coordinates map to the nearest zone
    centroid within ``radius`` degrees. No rows are dropped; ``legacy_load_report`` counts the
    unparseable timestamps and unmatched coordinates per file. Returns the columns used by reports.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    locator = ZoneLocator(inputs.zones(), radius)
    converted_trips = legacy.to_current_layout(
        inputs.for_storing().trips_legacy(), layout, locator
    )
    store = trip_store.open_trip_store(warehouse)
    trip_store.load_months(store, converted_trips)
    stored_trips = store.read(
        store.partitions_of(legacy.map_legacy_columns(inputs.trips_legacy(), layout))
    )
    warehouse.save("legacy_load_report", legacy.count_conversion_failures(stored_trips))
    return stored_trips.select(*REPORT_COLUMNS)
