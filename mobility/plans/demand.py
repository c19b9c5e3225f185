"""Jobs that analyse trip demand over time and its relationship to weather.

Each day uses its last loaded weather row. A wet day has at least one millimetre of rain.
"""

from pyspark.sql import DataFrame, SparkSession

from mobility.operators import demand, travel_times, trip_weather
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse


def hourly_counts_all_days(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute trip counts per day and hour so date-only requests can be served by lookup.

    The counts and their daily totals are written to ``hourly_counts``, partitioned by month.
    """
    trips = InputTables(spark, data_dir).trips()
    warehouse = Warehouse(spark, warehouse_dir)
    counts = demand.hourly_counts_with_day_totals(trips)
    return warehouse.save_months("hourly_counts", counts, trips).drop("file_month")


def district_hourly_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per district and hour as a dense time series, with zeros for empty hours."""
    inputs = InputTables(spark, data_dir)
    return demand.dense_district_hours(inputs.trips(), inputs.zones())


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pickups per zone with trailing-week, 7-day lag and month-to-date metrics."""
    return demand.compute_zone_trend(InputTables(spark, data_dir).trips())


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window per zone and month.

    Fixed hourly buckets understate this peak. A window starts at a pickup and may cross midnight,
    but not a month boundary.
    """
    return demand.find_peak_hours(InputTables(spark, data_dir).trips())


def unusual_demand_days(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Flag the days on which a zone's pickup count is an outlier for that day of the week.

    Days without pickups count as 0, so outages are detected. Each row includes the day's
    precipitation and wind gusts.
    """
    inputs = InputTables(spark, data_dir)
    outliers = demand.find_outlier_days(inputs.trips(), threshold)
    weather = trip_weather.get_weather_by_pickup_date(inputs.daily_weather())
    enriched = outliers.join(weather, "pickup_date", "left")
    return enriched.select(*outliers.columns, "precipitation_sum", "wind_gusts_10m_max")


def rain_effect_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean trips per hour on wet and dry days, for weekdays and weekends."""
    inputs = InputTables(spark, data_dir)
    return trip_weather.compute_rain_effect(inputs.trips(), inputs.daily_weather())


def demand_by_temperature_band(
    spark: SparkSession, data_dir: str, *, band_width: int = 5
) -> DataFrame:
    """Summarise daily trip counts by mean temperature band, for wet and dry days."""
    inputs = InputTables(spark, data_dir)
    return trip_weather.compute_demand_by_temperature(
        inputs.trips(), inputs.daily_weather(), band_width
    )


def zone_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each zone's daily pickups with each of the nine weather variables.

    Includes every day with at least one trip citywide and a reading for the variable. The
    correlation is null if either series is constant.
    """
    inputs = InputTables(spark, data_dir)
    return trip_weather.compute_zone_correlations(
        inputs.trips(), inputs.daily_weather()
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time percentiles per route and hour.

    ``typical_seconds`` is the median and ``slow_seconds`` is the 90th percentile.
    ``delay_seconds`` is the median minus that of the route's fastest hour. Durations are in whole
    wall-clock seconds; trips without a positive duration are excluded.
    """
    return travel_times.compute_hourly_travel_times(
        InputTables(spark, data_dir).trips()
    )
