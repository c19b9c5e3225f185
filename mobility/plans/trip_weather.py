"""Jobs that maintain tables of trips joined with weather, partitioned by month.

In the count tables, a day without trips has a null count and a day without weather has no row.
The first four jobs share the table ``monthly_tripcount_weather``, and read city weather from the
warehouse once a nightly job has written it there.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, IntegerType

from mobility.functions.dates import to_month_key, extract_month_key
from mobility.operators import trip_store, trip_weather, weather_store
from mobility.operators.monthly_table import (
    build_months,
    open_monthly_table,
    read_daily_counts,
    get_complete_months,
)
from mobility.operators.trips import count_trips, filter_by_months
from mobility.operators.weather_days import get_latest_daily_records, fill_missing
from mobility.schemas import PICKUP_TIME, ROUTE_KEYS, WEATHER_VARIABLES, schema
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse

_CATCH_UP_LABEL = "catch-up"
_CATCH_UP_LOG_SCHEMA = schema(date=DateType(), file_month=IntegerType())


def monthly_tripcount_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date,
    zero_fill: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Join the previous month's daily trip counts to its stored weather rows (the monthly job).

    Safe to schedule daily, as it is a no-op unless ``run_date`` is the first of a month.
    Overwrites and returns the month's partition of ``monthly_tripcount_weather``.
    ``zero_fill`` writes 0 instead of null for days without trips.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = open_monthly_table(warehouse)
    if run_date.day != 1:
        return table.read([]).drop("file_month")
    months = [to_month_key(run_date - dt.timedelta(days=1))]
    weather = weather_store.read_city_weather(warehouse, inputs)
    build_months(table, months, weather, inputs.trips(), zero_fill)
    return table.read(months).drop("file_month")


def monthly_tripcount_weather_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date,
    rebuild: bool = True,
    zero_fill: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the monthly job in one pass, from January through the month before ``run_date``.

    By default every month is rebuilt, since its weather or trips may have changed. If ``rebuild``
    is false, months that already have a row for every day are skipped. The monthly files are read
    in place.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = open_monthly_table(warehouse)
    months = range(run_date.year * 100 + 1, to_month_key(run_date))
    months_to_build = (
        months if rebuild else set(months).difference(get_complete_months(table))
    )
    weather = weather_store.read_city_weather(warehouse, inputs)
    build_months(table, months_to_build, weather, inputs.trips(), zero_fill)
    return table.read(months).drop("file_month")


def nightly_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date,
    last_date: dt.date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Catch up the nightly and monthly jobs over a date range after a scheduler outage.

    First inserts the days missing from the city weather table, as the nightly job would. Then
    builds the months with pending days, as the monthly job would, and finally records those days
    by month in ``catch_up_log``. The next run recovers from a failure between any two steps, and
    a run with no pending work writes nothing. For a month that extends past ``last_date``,
    weather is loaded but the monthly partition is not built yet.

    Returns each day's last loaded weather, its trip count, and whether a catch-up run loaded it.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    weather_table = weather_store.open_city_weather(warehouse, inputs)
    monthly_table = open_monthly_table(warehouse)
    catch_up_log = warehouse.table("catch_up_log", _CATCH_UP_LOG_SCHEMA, "file_month")

    readings = weather_store.get_latest_city_readings(
        inputs.weather_series(), first_date, last_date
    )
    new_readings = fill_missing(
        readings.join(weather_table.read(), "date", "left_anti")
    )
    weather_store.CityWeatherBatch.of(new_readings).store_in(
        weather_table, loaded_by=_CATCH_UP_LABEL
    )

    weather_in_range = weather_table.read().filter(
        col("date").between(first_date, last_date)
    )
    days = weather_in_range.select(
        "date", extract_month_key("date").alias("file_month")
    )
    open_month = to_month_key(last_date + dt.timedelta(days=1))
    pending_days = days.filter(col("file_month") < open_month).subtract(
        catch_up_log.read()
    )
    if months := catch_up_log.partitions_of(pending_days):
        build_months(monthly_table, months, weather_table.read(), inputs.trips())
        catch_up_log.append(pending_days)

    counts = read_daily_counts(monthly_table).filter(
        extract_month_key("date") < open_month
    )
    counts = counts.union(
        count_trips(filter_by_months(inputs.trips(), [open_month]), "pickup_date")
    )
    return (
        get_latest_daily_records(
            weather_in_range.withColumn(
                "caught_up", col("loaded_by").eqNullSafe(_CATCH_UP_LABEL)
            )
        )
        .join(counts, "date", "left")
        .select("date", "caught_up", "trip_count", *WEATHER_VARIABLES)
    )


def tripcount_weather_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``monthly_tripcount_weather`` from new and redelivered monthly files.

    Missing months are built from the trips table. Then only the delivered months are
    overwritten, each from its latest delivery.

    Returns one row per stored day, with its last loaded weather. ``refreshed`` flags the delivered
    months, and ``previous_count`` is the day's originally published trip count.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = open_monthly_table(warehouse)
    weather = weather_store.read_city_weather(warehouse, inputs)
    trips = inputs.trips()
    deliveries = inputs.trip_deliveries()
    missing_months = set(table.partitions_of(trips)).difference(table.partitions())
    build_months(table, missing_months, weather, trips)
    delivery_by_month = trip_store.newest_issues(deliveries)
    build_months(
        table,
        delivery_by_month,
        weather,
        trip_store.only_issues(deliveries, delivery_by_month),
    )

    is_refreshed = extract_month_key("date").isin(list(delivery_by_month))
    original_counts = count_trips(
        filter_by_months(trips, delivery_by_month), "pickup_date"
    ).toDF("date", "replaced_count")
    previous_count = when(is_refreshed, col("replaced_count")).otherwise(
        col("trip_count")
    )
    return (
        read_daily_counts(table)
        .join(original_counts, "date", "left")
        .join(get_latest_daily_records(weather), "date")
        .withColumns({"previous_count": previous_count, "refreshed": is_refreshed})
        .select("date", "trip_count", "previous_count", "refreshed", *WEATHER_VARIABLES)
    )


def zone_tripcount_local_weather(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each zone's daily pickup counts with the weather at its assigned location.

    Overwrites the ``zone_tripcount_weather`` partitions for months that have a trip file.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    trips = inputs.trips()
    weather = inputs.location_weather()
    daily_rows = trip_weather.join_zone_counts_with_local_weather(
        trips, inputs.zones(), weather
    )
    return warehouse.save_months("zone_tripcount_weather", daily_rows, trips).drop(
        "file_month"
    )


def trips_with_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_days: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Enrich each trip with its pickup zone's latest weather reading as of the pickup date.

    No trips are dropped or duplicated. Weather columns are null if there is no reading within
    ``max_age_days``. The result is saved as ``trips_with_weather``, partitioned by file month.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    trips = (
        inputs.for_storing()
        .trips()
        .select("file_month", PICKUP_TIME, *ROUTE_KEYS, "total_amount")
    )
    weather = inputs.location_weather()
    enriched = trip_weather.attach_local_weather(
        trips, inputs.zones(), weather, max_age_days
    )
    stored_trips = warehouse.save_months(
        "trips_with_weather", enriched, trips, rebalance=False
    )
    return stored_trips.drop("file_month")
