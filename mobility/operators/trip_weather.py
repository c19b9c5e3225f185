"""Join trips with weather. Trip counts are aggregated first so that the joins run at daily grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_add,
    explode,
    floor,
    lit,
    map_from_entries,
    max_by,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    try_multiply,
    when,
)

from mobility.functions.dates import (
    all_hours,
    format_hour,
    is_weekend,
    extract_month_key,
)
from mobility.functions.numbers import nan_to_null
from mobility.functions.readings import is_wet, clean_reading, readings_without_nan
from mobility.operators.demand import fill_missing_days
from mobility.operators.joins import broadcast_if_small, look_up
from mobility.operators.trips import (
    DailyTripCounts,
    count_trips,
    pickup_date,
    filter_has_pickup_zone,
)
from mobility.operators.weather_days import get_latest_daily_records
from mobility.schemas import WEATHER_VARIABLES
from mobility.session import materialize


def join_weather_with_trip_counts(weather: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``file_month`` and the daily trip count to each weather row.

    The count is null, not 0, on a day without trips, and a day without weather has no row.
    """
    counts = count_trips(trips, "pickup_date").withColumnRenamed("pickup_date", "date")
    # The counts have one row per calendar day, so they are small enough to broadcast.
    return weather.join(broadcast(counts), "date", "left").select(
        "date",
        "trip_count",
        *WEATHER_VARIABLES,
        extract_month_key("date").alias("file_month"),
    )


def get_weather_by_pickup_date(daily_weather: DataFrame) -> DataFrame:
    """Return the latest citywide weather record for each ``pickup_date``."""
    return get_latest_daily_records(daily_weather).withColumnRenamed(
        "date", "pickup_date"
    )


def classify_wet_days(daily_weather: DataFrame) -> DataFrame:
    """Return ``is_wet`` for each ``pickup_date`` with known precipitation."""
    weather = get_weather_by_pickup_date(daily_weather)
    return weather.select("pickup_date", is_wet().alias("is_wet")).dropna()


def find_join_gaps(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Find days in the file months that the monthly join would drop, duplicate or leave without a count."""
    daily_counts = DailyTripCounts(trips)
    weather_counts = (
        daily_weather.groupBy("date").count().toDF("pickup_date", "weather_rows")
    )
    no_trips = col("trip_count") == 0
    no_weather = col("weather_rows") == 0
    problem = (
        when(no_trips & no_weather, "no_data")
        .when(no_weather, "no_weather")
        .when(no_trips, "no_trips")
        .when(col("weather_rows") > 1, "repeated_weather")
    )
    return (
        daily_counts.calendar()
        .join(daily_counts.counts(), "pickup_date", "left")
        .join(weather_counts, "pickup_date", "left")
        .fillna(0)
        .select("pickup_date", problem.alias("problem"), "trip_count", "weather_rows")
        .withColumnRenamed("pickup_date", "date")
        .dropna(subset="problem")
    )


def join_zone_counts_with_local_weather(
    trips: DataFrame, zones: DataFrame, location_weather: DataFrame
) -> DataFrame:
    """Left-join each zone's daily weather with its pickup counts, for months that have a file."""
    daily_counts = DailyTripCounts(trips, "pulocationid")
    zone_locations = _get_zone_location_lookup(zones)
    counts = daily_counts.counts().withColumnsRenamed(
        {"pulocationid": "zone_id", "pickup_date": "date"}
    )
    return (
        _get_local_weather(zone_locations, location_weather)
        .withColumn("file_month", extract_month_key("date"))
        .join(daily_counts.months(), "file_month")
        .join(zone_locations, "location_id")
        .join(counts, ["zone_id", "date"], "left")
        .select(
            "zone_id",
            "date",
            "location_id",
            "trip_count",
            *readings_without_nan(),
            "file_month",
        )
    )


def attach_local_weather(
    trips: DataFrame, zones: DataFrame, location_weather: DataFrame, max_age_days: int
) -> DataFrame:
    """Enrich each trip with its pickup zone's latest reading that is at most ``max_age_days`` old.

    The as-of lookup is precomputed on the weather side, with one row per location and day,
    so the trips only need two equi-joins.
    """
    reading_cols = ["temperature_2m_mean", "precipitation_sum"]
    zone_locations = _get_zone_location_lookup(zones)
    as_of_weather = (
        _get_local_weather(zone_locations, location_weather)
        .withColumn("age", explode(sequence(lit(0), lit(max_age_days), lit(1))))
        .groupBy("location_id", date_add("date", "age").alias("pickup_date"))
        .agg(
            F.max("date").alias("weather_date"),
            *[nan_to_null(max_by(name, "date")).alias(name) for name in reading_cols],
        )
    )
    trips_with_location = trips.withColumn("pickup_date", pickup_date()).join(
        zone_locations.withColumnRenamed("zone_id", "pulocationid"),
        "pulocationid",
        "left",
    )
    enriched = look_up(
        trips_with_location,
        materialize(as_of_weather),
        ["location_id", "pickup_date"],
        "left",
    )
    return enriched.select(*trips.columns, "location_id", "weather_date", *reading_cols)


def compute_rain_effect(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Compute mean hourly trip counts on wet and dry days, split by weekday and weekend."""
    counts_by_hour = map_from_entries(collect_list(struct("hour", "trip_count")))
    hourly_count = coalesce(try_element_at("hourly", col("hour")), lit(0))
    wet, dry = col("is_wet"), ~col("is_wet")
    return (
        count_trips(trips, "pickup_date", "hour")
        .groupBy("pickup_date")
        .agg(counts_by_hour.alias("hourly"))
        .join(classify_wet_days(daily_weather), "pickup_date")
        .withColumn("hour", explode(all_hours()))
        .groupBy(
            is_weekend("pickup_date").alias("is_weekend"),
            format_hour("hour").alias("hour"),
        )
        .agg(
            count_if(wet).cast("int").alias("wet_days"),
            count_if(dry).cast("int").alias("dry_days"),
            avg(when(wet, hourly_count)).alias("wet_mean"),
            avg(when(dry, hourly_count)).alias("dry_mean"),
        )
        .withColumn("wet_ratio", try_divide("wet_mean", "dry_mean"))
    )


def compute_demand_by_temperature(
    trips: DataFrame, daily_weather: DataFrame, band_width: int
) -> DataFrame:
    """Summarize daily trip counts per mean temperature band, split by wet and dry days."""
    band_start = try_multiply(
        floor(clean_reading("temperature_2m_mean") / band_width), lit(band_width)
    )
    bands = get_weather_by_pickup_date(daily_weather).select(
        "pickup_date", band_start.alias("band_start"), is_wet().alias("is_wet")
    )
    return (
        count_trips(trips, "pickup_date")
        .join(bands.dropna(), "pickup_date")
        .groupBy("band_start", "is_wet")
        .agg(
            count("*").cast("int").alias("day_count"),
            avg("trip_count").alias("mean_trips"),
            F.min("trip_count").alias("fewest_trips"),
            F.max("trip_count").alias("most_trips"),
        )
    )


def compute_zone_correlations(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each zone's daily pickups with each weather variable."""
    counts = DailyTripCounts(trips, "pulocationid").counts()
    weather = get_weather_by_pickup_date(daily_weather).select(
        "pickup_date",
        *[clean_reading(name).cast("double").alias(name) for name in WEATHER_VARIABLES],
    )
    value = col("value")
    pickups = when(value.isNotNull(), col("trip_count"))
    # Spark's built-in corr raises in ANSI mode if either input has zero variance.
    correlation = try_divide(
        covar_pop(pickups, value), stddev_pop(pickups) * stddev_pop(value)
    )
    return (
        fill_missing_days(filter_has_pickup_zone(counts), days=counts)
        .join(weather, "pickup_date", "left")
        .unpivot(
            ["pulocationid", "trip_count"], list(WEATHER_VARIABLES), "variable", "value"
        )
        .groupBy("pulocationid", "variable")
        .agg(
            count(value).cast("int").alias("day_count"),
            correlation.alias("correlation"),
        )
    )


def _get_zone_location_lookup(zones: DataFrame) -> DataFrame:
    return broadcast_if_small(zones.select("zone_id", "location_id").dropna())


def _get_local_weather(
    zone_locations: DataFrame, location_weather: DataFrame
) -> DataFrame:
    """Return the latest daily weather records for locations that are mapped to a zone."""
    return get_latest_daily_records(
        location_weather.join(zone_locations, "location_id", "left_semi"), "location_id"
    )
