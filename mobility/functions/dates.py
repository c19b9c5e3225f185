"""Time-zone-independent date arithmetic on wall-clock dates and ``yyyymm`` month keys."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    date_add,
    dayofmonth,
    expr,
    last_day,
    lit,
    lpad,
    make_date,
    sequence,
    transform,
    try_element_at,
    when,
    year,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def extract_date(timestamp_col: str) -> Column:
    """Extract the date from a wall-clock timestamp.

    Spark's built-in cast and ``hour`` look up time zone rules for every row, which accounts for
    two thirds of scan time. Integer division of epoch seconds avoids the lookup. Epoch seconds
    are truncated towards zero, so timestamps before 1970 fall back to the built-in function.
    """
    seconds = _epoch_seconds_sql(timestamp_col)
    fast_path_sql = f"date_from_unix_date(int({seconds} div {SECONDS_PER_DAY}))"
    return expr(f"if({seconds} > 0, {fast_path_sql}, date({timestamp_col}))")


def extract_hour(timestamp_col: str) -> Column:
    """Extract the hour from a wall-clock timestamp. See ``extract_date`` for the approach."""
    seconds = _epoch_seconds_sql(timestamp_col)
    fast_path_sql = f"int({seconds} % {SECONDS_PER_DAY} div {SECONDS_PER_HOUR})"
    return expr(f"if({seconds} > 0, {fast_path_sql}, hour({timestamp_col}))")


def extract_minute(timestamp_col: str) -> Column:
    """Extract the minute from a wall-clock timestamp. See ``extract_date`` for the approach."""
    seconds = _epoch_seconds_sql(timestamp_col)
    fast_path_sql = f"int({seconds} % {SECONDS_PER_HOUR} div 60)"
    return expr(f"if({seconds} > 0, {fast_path_sql}, minute({timestamp_col}))")


def to_month_key(date: dt.date) -> int:
    return date.year * 100 + date.month


def extract_month_key(date: Column | str) -> Column:
    return year(date) * 100 + F.month(date)


def month_start_date(month: Column) -> Column:
    """Return the first day of a ``yyyymm`` month, or null if the month is invalid."""
    return when(
        (month % 100).between(1, 12),
        make_date((month / 100).cast("int"), month % 100, lit(1)),
    )


def dates_in_month(month: Column) -> Column:
    """Return an array of all dates in a month."""
    start_date = month_start_date(month)
    offsets = sequence(lit(0), dayofmonth(last_day(start_date)) - 1)
    return transform(offsets, lambda offset: date_add(start_date, offset))


def lookup_by_file_month(values_by_month: Mapping[int, int]) -> Column:
    """Look up the value for each row's ``file_month``, returning null if there is no match."""
    map_args = [lit(item) for pair in values_by_month.items() for item in pair]
    return try_element_at(
        create_map(*map_args).cast("map<int, bigint>"), col("file_month")
    )


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date becomes midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def all_hours() -> Column:
    return sequence(lit(0), lit(HOURS_PER_DAY - 1))


def format_hour(hour: Column | str) -> Column:
    """Format an hour of the day as ``HH:00``."""
    return concat(lpad(hour, 2, "0"), lit(":00"))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column | str) -> Column:
    return iso_weekday(date) >= 6


def is_holiday(date: Column | str) -> Column:
    """Return true for the six US holidays on which most workplaces close."""
    month_day = F.month(date) * 100 + dayofmonth(date)
    weekday = iso_weekday(date)
    memorial_day = (weekday == 1) & month_day.between(525, 531)
    labor_day = (weekday == 1) & month_day.between(901, 907)
    thanksgiving = (weekday == 4) & month_day.between(1122, 1128)
    return month_day.isin(101, 704, 1225) | memorial_day | labor_day | thanksgiving


def _epoch_seconds_sql(timestamp_col: str) -> str:
    return f"unix_timestamp(CAST({timestamp_col} AS TIMESTAMP_NTZ))"
