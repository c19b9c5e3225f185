"""Jobs that decode, store, clean and summarise weather data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from mobility.functions.numbers import finite_or_null
from mobility.functions.readings import MISSING_SENTINEL
from mobility.operators import weather_days, weather_store
from mobility.operators import weather_series as ws
from mobility.operators.weather_history import (
    compute_reading_drift,
    build_revision_history,
)
from mobility.schemas import WEATHER_VARIABLES
from mobility.session import run_concurrently, materialize
from mobility.sources import weather_csv
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse


def daily_weather_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    target_date: dt.date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store the city's latest reading for one date, with -1 for missing values (the nightly job).

    Overwrites all rows for that date in ``daily_weather``; if no valid response covers it, the
    table is unchanged. Malformed responses go to ``weather_quarantine``. Returns the full table.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    series = weather_store.filter_city_responses(inputs.weather_series())
    batch = weather_days.fill_missing(
        weather_store.get_latest_city_readings(series, target_date, target_date)
    )
    table, batch, _ = run_concurrently(
        spark,
        lambda: weather_store.open_city_weather(warehouse, inputs),
        lambda: weather_store.CityWeatherBatch.of(batch),
        lambda: weather_store.quarantine_malformed(warehouse, series),
    )
    batch.store_in(table, loaded_by="nightly")
    return table.read().select("date", *WEATHER_VARIABLES)


def daily_weather_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date,
    last_date: dt.date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the city's latest readings for a date range, with null for missing values.

    Readings are staged in ``daily_weather_backfill.csv`` and read back with an explicit schema.
    Each overwrites all rows for its date in ``daily_weather``. Malformed responses go to
    ``weather_quarantine``. Returns the full table.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    series = weather_store.filter_city_responses(inputs.weather_series())
    readings = weather_store.get_latest_city_readings(series, first_date, last_date)
    table, staging_dir, _ = run_concurrently(
        spark,
        lambda: weather_store.open_city_weather(warehouse, inputs),
        lambda: weather_csv.write_csv(readings, warehouse, "daily_weather_backfill"),
        lambda: weather_store.quarantine_malformed(warehouse, series),
    )
    staged_readings = weather_csv.read_typed_csv(
        spark, staging_dir, weather_store.CITY_DAY_SCHEMA
    )
    weather_store.CityWeatherBatch.of(staged_readings).store_in(
        table, loaded_by="backfill"
    )
    return table.read().select("date", *WEATHER_VARIABLES)


def weather_series_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses for all locations into daily rows with nine weather columns."""
    responses = ws.decode(InputTables(spark, data_dir).weather_series())
    return ws.explode_to_days(ws.deduplicate_responses(responses)).drop("fetched_at")


def weather_series_validation(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate that each response's time range is consistent with its value arrays.

    A response with an invalid ``interval``, ``range``, set of ``variables`` or array ``length``
    is written in full to ``weather_quarantine``. Missing values are counted but are not errors.
    """
    series = InputTables(spark, data_dir).weather_series()
    weather_store.quarantine_malformed(Warehouse(spark, warehouse_dir), series)
    return ws.check_responses(series)


def weather_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert fetched responses into ``current_weather``, keyed by location and date.

    The latest fetch takes precedence. Malformed responses go to ``weather_quarantine``. Returns
    the table, with ``change`` indicating whether this upsert inserted, updated or kept each row.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    series = inputs.weather_series()
    table, _ = run_concurrently(
        spark,
        lambda: weather_store.open_location_weather(
            warehouse, inputs.location_weather()
        ),
        lambda: weather_store.quarantine_malformed(warehouse, series),
    )
    affected_months = weather_store.upsert_responses(table, series)
    change = when(col("weather_month").isin(affected_months), col("change")).otherwise(
        "kept"
    )
    return table.read().select(
        *ws.LOCATION_DAY_KEYS, change.alias("change"), *WEATHER_VARIABLES
    )


def weather_revision_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each day's mean temperature and rainfall across fetches.

    A fetch creates a new version if either value differs from the previous fetch. Versions are
    saved as ``weather_revisions``, each valid from its fetch time until that of the next version.
    """
    history = build_revision_history(InputTables(spark, data_dir).weather_series())
    return Warehouse(spark, warehouse_dir).save("weather_revisions", history)


def weather_reading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the stored weather and the latest fetches, per month and variable.

    Compares the days present in both to show whether an upsert would change historical results.
    """
    inputs = InputTables(spark, data_dir)
    return compute_reading_drift(inputs.location_weather(), inputs.weather_series())


def weather_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    keys: Sequence[str] = ("line_id", "location_id"),
    multiline: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read weather CSV files and parse each row into a date and nine floats.

    Files are read from ``csv_dir``, defaulting to ``weather.csv`` in ``data_dir``. ``keys`` names
    the leading integer columns, if any. Set ``multiline`` if quoted fields can span lines.

    Unparseable values become null and are counted in ``bad_cells`` instead of failing the job. All
    rows are saved as ``typed_weather``; those with an unparseable value or no date are also written
    as raw text to ``weather_csv_rejects``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_dir = csv_dir or f"{data_dir}/weather.csv"
    raw_rows = weather_csv.read_raw_csv(spark, source_dir, *keys, multiline=multiline)
    parsed_rows = materialize(weather_csv.parse_cells(raw_rows))
    rejected_rows = parsed_rows.filter(isnotnull("raw")).select(
        *keys, "raw.*", "bad_cells"
    )
    stored_weather, _ = run_concurrently(
        spark,
        lambda: warehouse.save("typed_weather", parsed_rows.drop("raw")),
        lambda: warehouse.save("weather_csv_rejects", rejected_rows),
    )
    return stored_weather


def weather_csv_export(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the current weather of all locations to ``weather_export.csv``, and read it back.

    Every finite value returns as the same float. Null and non-finite values are empty cells.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    readings = weather_days.get_latest_daily_records(
        inputs.location_weather(), "location_id"
    )
    finite_columns = {name: finite_or_null(col(name)) for name in WEATHER_VARIABLES}
    export_dir = weather_csv.write_csv(
        readings.withColumns(finite_columns), warehouse, "weather_export"
    )
    return weather_csv.read_typed_csv(spark, export_dir, readings.schema)


def weather_fill_missing(
    spark: SparkSession, data_dir: str, *, fill_value: float = MISSING_SENTINEL
) -> DataFrame:
    """Fill null and NaN weather values with a sentinel, for consumers that cannot handle nulls."""
    return weather_days.fill_missing(
        InputTables(spark, data_dir).location_weather(), fill_value
    )


def weather_compaction(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows from reruns to one per location and day, and convert -1 sentinels to null.

    Each variable keeps its last loaded non-missing value. The result is saved as
    ``compacted_weather``, and rows with a null date as ``undated_weather``.
    """
    stored_weather = InputTables(spark, data_dir).location_weather()
    warehouse = Warehouse(spark, warehouse_dir)
    compacted, _ = run_concurrently(
        spark,
        lambda: warehouse.save(
            "compacted_weather", weather_days.compact(stored_weather)
        ),
        lambda: warehouse.save(
            "undated_weather", stored_weather.filter(col("date").isNull())
        ),
    )
    return compacted


def weather_coverage_gaps(
    spark: SparkSession, data_dir: str, *, first_date: dt.date, last_date: dt.date
) -> DataFrame:
    """List the missing date ranges to backfill for each stored or fetched location."""
    inputs = InputTables(spark, data_dir)
    stored_weather = inputs.location_weather()
    locations = stored_weather.select("location_id").union(
        inputs.weather_series().select("location_id")
    )
    return weather_days.find_coverage_gaps(
        stored_weather, locations, first_date, last_date
    )


def weather_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing daily mean temperatures to produce a continuous series per location.

    ``gap_days`` is the length of the gap containing the day, or 0 for an observed day.
    """
    return weather_days.interpolate_temperature(
        InputTables(spark, data_dir).location_weather()
    )


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature range, rain, wet days and longest wet spell per location and month."""
    return weather_days.compute_monthly_summary(
        InputTables(spark, data_dir).location_weather()
    )
