"""Daily weather operators. The tables were built by appends, so dates may be duplicated or missing."""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnan,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    max_by,
    sequence,
    split,
    transform,
    when,
)

from mobility.functions.dates import extract_month_key
from mobility.functions.readings import (
    MISSING_SENTINEL,
    is_missing_sentinel,
    is_wet,
    clean_reading,
    clean_non_negative_reading,
)
from mobility.schemas import WEATHER_VARIABLES


def get_latest_daily_records(weather: DataFrame, *keys: str) -> DataFrame:
    """Return the last loaded row per date, also grouping by ``keys`` for multi-location tables."""
    value_columns = [
        name for name in weather.columns if name not in (*keys, "date", "load_seq")
    ]
    latest_values = [max_by(name, "load_seq").alias(name) for name in value_columns]
    return weather.filter(isnotnull("date")).groupBy(*keys, "date").agg(*latest_values)


def fill_missing(weather: DataFrame, value: float = MISSING_SENTINEL) -> DataFrame:
    """Fill null and NaN weather variables with ``value`` and count them in ``filled_cells``."""
    missing_flags = [
        (isnull(name) | isnan(name)).cast("int") for name in WEATHER_VARIABLES
    ]
    with_counts = weather.withColumn(
        "filled_cells", reduce(operator.add, missing_flags)
    )
    return with_counts.fillna(float(value), subset=list(WEATHER_VARIABLES))


def compact(weather: DataFrame) -> DataFrame:
    """Return one row per location and date with each variable's last loaded non-missing value."""
    latest_values = []
    for name in WEATHER_VARIABLES:
        is_missing = isnull(name) | isnan(name) | is_missing_sentinel(name)
        latest_values.append(
            max_by(name, when(~is_missing, col("load_seq"))).alias(name)
        )
    return (
        weather.filter(col("date").isNotNull())
        .groupBy("location_id", "date")
        .agg(count("*").alias("source_rows"), *latest_values)
    )


def find_coverage_gaps(
    weather: DataFrame, locations: DataFrame, first_date: dt.date, last_date: dt.date
) -> DataFrame:
    """Return each location's missing date ranges from ``first_date`` through ``last_date``.

    Gaps are detected between consecutive stored dates. The days just before and after the period
    are treated as present for every location, so leading and trailing gaps are also detected.
    """
    one_day = dt.timedelta(days=1)
    stored_dates = weather.filter(col("date").between(first_date, last_date)).select(
        "location_id", "date"
    )
    end_sentinels = locations.select(
        "location_id", lit(last_date + one_day).alias("date")
    )
    previous_date = lag("date").over(Window.partitionBy("location_id").orderBy("date"))
    return (
        stored_dates.unionByName(end_sentinels)
        .distinct()
        .select(
            "location_id",
            coalesce(date_add(previous_date, 1), lit(first_date)).alias("first_date"),
            date_sub("date", 1).alias("last_date"),
        )
        .withColumn("missing_days", datediff("last_date", "first_date") + 1)
        .filter(col("missing_days") > 0)
    )


def interpolate_temperature(weather: DataFrame) -> DataFrame:
    """Return the daily mean ``temperature`` per location, filling gaps by linear interpolation."""
    temperature = F.round(clean_reading("temperature_2m_mean").cast("double"), 2)
    observations = (
        get_latest_daily_records(weather, "location_id")
        .select("location_id", "date", temperature.alias("value"))
        .dropna(subset="value")
    )
    date_window = Window.partitionBy("location_id").orderBy("date")
    value = col("value")
    step = col("step")
    span = col("span")
    interpolated = F.round(value + (col("next_value") - value) * step / span, 9)
    return (
        observations.withColumns(
            {
                "next_value": lead("value").over(date_window),
                "span": coalesce(
                    datediff(lead("date").over(date_window), "date"), lit(1)
                ),
            }
        )
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            "location_id",
            date_add("date", step).alias("date"),
            when(step == 0, value).otherwise(interpolated).alias("temperature"),
            when(step == 0, 0).otherwise(span - 1).alias("gap_days"),
        )
    )


def compute_monthly_summary(weather: DataFrame) -> DataFrame:
    """Compute temperature range, rain, wet days and longest wet spell per location and month."""
    # Bit d is set if day d of the month is wet, so wet spells are the runs of ones.
    wet_day_mask = bit_or(
        when(is_wet(), expr("shiftleft(1L, dayofmonth(date))")).otherwise(0)
    )
    longest_run = array_max(transform(split(F.bin(wet_day_mask), "0"), length))
    return (
        get_latest_daily_records(weather, "location_id")
        .groupBy("location_id", extract_month_key("date").alias("weather_month"))
        .agg(
            count("*").cast("int").alias("day_count"),
            F.min(clean_reading("temperature_2m_min")).alias("lowest"),
            F.max(clean_reading("temperature_2m_max")).alias("highest"),
            F.sum(clean_non_negative_reading("precipitation_sum")).alias("rain_total"),
            count_if(is_wet()).cast("int").alias("wet_days"),
            longest_run.alias("longest_wet_spell"),
        )
    )
