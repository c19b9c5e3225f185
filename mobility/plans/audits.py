"""Data quality jobs for the monthly trip files and their join with weather data."""

from pyspark.sql import DataFrame, SparkSession

from mobility.operators import trip_audits, trip_store, trip_weather
from mobility.operators.trips import filter_by_months
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse


def month_file_quality(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify every row of each monthly file and count retained rows that would distort reports.

    A row is excluded if its pickup time is missing or falls before or after the file's month.
    Excluded rows are written to ``trip_quarantine`` with the reason.
    """
    trips = InputTables(spark, data_dir).trips()
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.save_months(
        "trip_quarantine", trip_audits.get_excluded_rows(trips), trips
    )
    return trip_audits.compute_file_quality(trips)


def late_trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips missing from each daily total because they arrived in another month's file.

    Only days in months that have a file are reported, which excludes dates from faulty clocks.
    """
    return trip_audits.count_trips_by_source_file(InputTables(spark, data_dir).trips())


def trip_deduplication(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate trips and count the duplicates per file and vendor.

    Duplicates must match on every column, so a reversal is not a duplicate. The deduplicated rows
    are written to ``distinct_trips`` with their occurrence counts.
    """
    trips = InputTables(spark, data_dir).trips()
    warehouse = Warehouse(spark, warehouse_dir)
    distinct_trips = trip_audits.deduplicate_with_counts(trips)
    stored_trips = warehouse.save_months(
        "distinct_trips", distinct_trips, trips, rebalance=False
    )
    return trip_audits.count_duplicates_by_vendor(stored_trips)


def trip_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows per day in each month's latest delivery.

    Trips have no primary key, so a corrected row counts as one removal and one addition.
    """
    inputs = InputTables(spark, data_dir)
    deliveries = inputs.trip_deliveries()
    latest_versions = trip_store.newest_issues(deliveries)
    existing_trips = filter_by_months(inputs.trips(), latest_versions)
    return trip_audits.count_row_changes(
        existing_trips, trip_store.only_issues(deliveries, latest_versions)
    )


def trip_delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated delivery files before they overwrite a complete month.

    ``days_cut_off`` counts the days of the month after the file's last pickup. ``is_newest`` marks
    the file an overwrite would store, replacing ``published_rows`` rows. ``is_chosen`` marks the
    file a rebuild would use: the latest one that is not truncated.
    """
    inputs = InputTables(spark, data_dir)
    return trip_audits.compute_delivery_completeness(
        inputs.trip_deliveries(), inputs.trips()
    )


def tripcount_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days that the monthly join would drop, leave without a count, or duplicate.

    Each day is classified as ``no_data``, ``no_weather``, ``no_trips`` or ``repeated_weather``.
    """
    inputs = InputTables(spark, data_dir)
    return trip_weather.find_join_gaps(inputs.trips(), inputs.daily_weather())
