"""Decode weather API responses, which hold a range in epoch seconds and one array per variable."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    exists,
    flatten,
    floor,
    get,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    size,
    try_add,
    try_subtract,
    when,
)

from mobility.functions.dates import SECONDS_PER_DAY
from mobility.functions.numbers import nan_to_null
from mobility.schemas import WEATHER_VARIABLES

# Local time minus UTC, used when a response has no offset.
DEFAULT_UTC_OFFSET_S = -14400

# Sorts responses from oldest to newest. A later response supersedes earlier ones on shared days.
FETCH_ORDER = ("fetched_at", "response_id")
LOCATION_DAY_KEYS = ("location_id", "date")


def malformed_reason() -> Column:
    """Return the first reason a response cannot be decoded, or null if it is valid."""
    arrays = col("variables")
    duration_s = try_subtract("end_epoch", "start_epoch")
    spans_whole_days = (
        duration_s.isNotNull() & (duration_s > 0) & (duration_s % SECONDS_PER_DAY == 0)
    )
    has_expected_variables = arrays.isNotNull() & (
        size(arrays) == len(WEATHER_VARIABLES)
    )
    return (
        when(col("interval_s") != SECONDS_PER_DAY, "interval")
        .when(~spans_whole_days, "range")
        .when(~has_expected_variables | exists(arrays, isnull), "variables")
        .when(
            exists(arrays, lambda values: size(values) != duration_s / SECONDS_PER_DAY),
            "length",
        )
    )


def get_malformed_responses(series: DataFrame) -> DataFrame:
    """Return deduplicated malformed responses with all original columns and a ``reason``."""
    return deduplicate_responses(
        series.withColumn("reason", malformed_reason()).filter(
            col("reason").isNotNull()
        )
    )


def deduplicate_responses(series: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return series.dropDuplicates(["response_id"])


def decode(
    series: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Decode valid responses into ``first_day``, ``day_count`` and an array column per variable.

    Only the first date is derived from a timestamp. The rest follow from array position, so
    daylight saving transitions cannot duplicate or skip a date.
    """
    utc_offset = coalesce("utc_offset_s", lit(DEFAULT_UTC_OFFSET_S))
    epoch_days = floor(try_add("start_epoch", utc_offset) / SECONDS_PER_DAY)
    return series.filter(malformed_reason().isNull()).select(
        "response_id",
        "location_id",
        "fetched_at",
        date_from_unix_date(epoch_days.try_cast("int")).alias("first_day"),
        size(get("variables", 0)).alias("day_count"),
        *[
            get("variables", WEATHER_VARIABLES.index(name)).alias(name)
            for name in variables
        ],
    )


def trim_to_date_range(
    decoded: DataFrame, first_date: dt.date, last_date: dt.date
) -> DataFrame:
    """Slice responses to the inclusive date range, dropping those that do not overlap it."""
    start_offset = greatest(datediff(lit(first_date), "first_day"), lit(0))
    slice_length = (
        least(datediff(lit(last_date), "first_day") + 1, "day_count") - start_offset
    )
    sliced_arrays = {
        name: F.slice(name, start_offset + 1, slice_length)
        for name in _get_variable_columns(decoded)
    }
    range_columns = {
        "first_day": date_add("first_day", start_offset),
        "day_count": slice_length,
    }
    return decoded.filter(slice_length > 0).withColumns(sliced_arrays | range_columns)


def explode_to_days(decoded: DataFrame) -> DataFrame:
    """Explode each response into one row per ``date``, converting NaN to null."""
    variables = _get_variable_columns(decoded)
    metadata_columns = decoded.drop("first_day", "day_count", *variables).columns
    exploded_days = posexplode(arrays_zip(*variables)).alias("place", "day")
    return decoded.select(*metadata_columns, "first_day", exploded_days).select(
        *metadata_columns,
        date_add("first_day", "place").alias("date"),
        *[nan_to_null(col(f"day.{name}")).alias(name) for name in variables],
    )


def drop_superseded_responses(decoded: DataFrame) -> DataFrame:
    """Keep the latest response for each location and exact date range.

    Duplicates and older fetches cannot affect the latest reading for any of those days, so they
    can be dropped before the explode.
    """
    return _get_latest_fetch(decoded, "location_id", "first_day", "day_count")


def get_latest_readings(decoded: DataFrame) -> DataFrame:
    """Return the most recently fetched reading for each location and ``date``."""
    return _get_latest_fetch(
        explode_to_days(drop_superseded_responses(decoded)), *LOCATION_DAY_KEYS
    )


def check_responses(series: DataFrame) -> DataFrame:
    """Report each response's copy count and its failure reason or day and missing-value counts."""
    is_valid = col("reason").isNull()
    missing_values = F.filter(
        flatten("variables"), lambda value: value.isNull() | isnan(value)
    )
    result_columns = ["status", "reason", "day_count", "missing_values"]
    return (
        series.withColumn("reason", malformed_reason())
        .withColumns(
            {
                "status": when(is_valid, "VALID").otherwise("BAD_SERIES"),
                "day_count": when(is_valid, size(get("variables", 0))),
                "missing_values": when(is_valid, size(missing_values).cast("bigint")),
            }
        )
        .groupBy("response_id", *result_columns)
        .agg(count("*").alias("copies"))
        .select("response_id", "copies", *result_columns)
    )


def _get_variable_columns(decoded: DataFrame) -> list[str]:
    return [name for name in decoded.columns if name in WEATHER_VARIABLES]


def _get_latest_fetch(df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently fetched row per key.

    Spark keeps only each input partition's top row per key before the shuffle, so hot keys do not
    cause skew.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, FETCH_ORDER))
    return (
        df.withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )
