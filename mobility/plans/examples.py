"""Example invocations of the jobs that require a date, each with fixed parameters.

The jobs themselves have no default date, so a scheduler that omits it fails instead of reprocessing
the same day every night. Additional ``options`` are forwarded to the job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mobility.plans import learning, reports, trip_weather, weather


def day_hourly_trip_count(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count trips per hour on 16 March 2024."""
    return reports.day_hourly_trip_count(spark, data_dir, date="20240316", **options)


def day_route_fare_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report fares for trips of up to three miles from zone 88 to zone 203 on 16 March 2024."""
    return reports.day_route_fare_report(
        spark,
        data_dir,
        date="20240316",
        puid="88",
        doid="203",
        max_distance="3",
        **options
    )


def daily_weather_insert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the nightly weather job for 7 August 2024."""
    return weather.daily_weather_insert(
        spark, data_dir, target_date=date(2024, 8, 7), **options
    )


def daily_weather_backfill(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill city weather from 1 January through 7 August 2024."""
    return weather.daily_weather_backfill(
        spark,
        data_dir,
        first_date=date(2024, 1, 1),
        last_date=date(2024, 8, 7),
        **options
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's missing weather dates from 1 January through 7 August 2024."""
    return weather.weather_coverage_gaps(
        spark, data_dir, first_date=date(2024, 1, 1), last_date=date(2024, 8, 7)
    )


def monthly_tripcount_weather(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run the monthly job as of 1 April 2024, which processes March."""
    return trip_weather.monthly_tripcount_weather(
        spark, data_dir, run_date=date(2024, 4, 1), **options
    )


def monthly_tripcount_weather_backfill(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run a backfill as of 8 August 2024, which processes January through July."""
    return trip_weather.monthly_tripcount_weather_backfill(
        spark, data_dir, run_date=date(2024, 8, 8), **options
    )


def nightly_catch_up(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the nightly catch-up for January through July 2024."""
    return trip_weather.nightly_catch_up(
        spark,
        data_dir,
        first_date=date(2024, 1, 1),
        last_date=date(2024, 7, 31),
        **options
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast zone demand for July 2024, training on the preceding months."""
    return learning.zone_demand_forecast(
        spark, data_dir, held_out_month=202407, **options
    )


def fare_prediction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict fares for trips from July 2024 onward, training on the preceding months."""
    return learning.fare_prediction(spark, data_dir, held_out_month=202407, **options)
