"""Tests for the money, date and weather reading column expressions."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit

from mobility.functions import dates, money, readings
from mobility.schemas import TEMPERATURE_VARIABLES
from tests.support import INF, NAN, day, moment


def evaluate_expression(spark, expression: Column, **columns: list) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def test_to_cents_matches_decimal_half_up_rounding(spark):
    amounts = [
        Decimal(mills) / 1000
        for mills in (*range(-3000, 3000), 1234567005, 99999999994)
    ]
    cents = evaluate_expression(
        spark, money.to_cents(col("amount")), amount=list(map(float, amounts))
    )
    assert cents == [(amount * 100).quantize(1, ROUND_HALF_UP) for amount in amounts]


def test_to_cents_nulls_non_finite_amounts_and_normalizes_negative_zero(spark):
    cents = evaluate_expression(
        spark, money.to_cents(col("amount")), amount=[None, NAN, INF, -INF, -0.001]
    )
    assert list(map(str, cents)) == ["None"] * 4 + ["0.0"]


def test_format_money_uses_two_decimals_and_thousands_separators(spark):
    formatted = evaluate_expression(
        spark, money.format_money("dollars"), dollars=[0.5, -1234.567, 1e6, None]
    )
    assert formatted == ["0.50", "-1,234.57", "1,000,000.00", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_ntz_date_and_hour_ignore_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    days = (
        "0001-01-01",
        "1969-12-31",
        "1970-01-01",
        "2023-11-05",
        "2024-03-10",
        "9999-12-31",
    )
    times = ("00:00:00", "00:00:00.5", "01:30:00", "02:30:00", "23:59:59.999999")
    timestamps = [moment(f"{date} {time}") for date in days for time in times]
    df = spark.createDataFrame(
        pa.table({"time": [*timestamps, None]}), "time timestamp_ntz"
    )
    parts = df.select(dates.extract_date("time"), dates.extract_hour("time")).collect()
    assert parts == [*[(ts.date(), ts.hour) for ts in timestamps], (None, None)]


def test_ltz_date_and_hour_use_session_time_zone(spark, settings):
    settings("spark.sql.session.timeZone", "America/New_York")
    df = spark.sql("SELECT TIMESTAMP '2024-03-16 23:30:00' AS time")
    assert df.select(
        dates.extract_date("time"), dates.extract_hour("time")
    ).first() == (day("2024-03-16"), 23)


def test_dates_in_month_returns_all_days_or_null_if_invalid(spark):
    month = col("month").cast("int")
    leap, non_leap, *invalid = evaluate_expression(
        spark, dates.dates_in_month(month), month=[202402, 202302, 202413, 0]
    )
    assert (leap[0], leap[-1], len(leap)) == (day("2024-02-01"), day("2024-02-29"), 29)
    assert len(non_leap) == 28 and invalid == [None, None]


def test_is_holiday_matches_2024_calendar(spark):
    date = date_add(lit(day("2024-01-01")), col("id").cast("int")).alias("date")
    holidays = spark.range(366).select(date).filter(dates.is_holiday("date")).collect()
    formatted = " ".join(f"{row.date:%m-%d}" for row in holidays)
    assert formatted == "01-01 05-27 07-04 09-02 11-28 12-25"


def test_minus_one_is_sentinel_only_if_all_three_temperatures_match(spark):
    temperatures = dict(
        zip(TEMPERATURE_VARIABLES, ([-1.0, 2.0, None], [-1.0, -3.0, -1.0], [-1.0] * 3))
    )
    means = evaluate_expression(
        spark, readings.clean_reading("temperature_2m_mean"), **temperatures
    )
    assert means == [None, -1.0, -1.0]


def test_is_wet_requires_at_least_one_millimetre(spark):
    wet = evaluate_expression(
        spark, readings.is_wet(), precipitation_sum=[0.0, 0.99, 1.0, -1.0, NAN, INF]
    )
    assert wet == [False, False, True, None, None, None]
