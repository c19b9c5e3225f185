"""Tests for decoding weather responses, trimming to a date range and deduplicating refetches."""

import pytest

from mobility.operators import weather_series as ws
from mobility.sources.inputs import InputTables
from tests.support import day, make_response, rows


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (1, 9, []),
        (1, 10, [10]),
        (11, 11, [11]),
        (11, 20, [11, 12]),
        (1, 20, [10, 11, 12]),
        (13, 20, []),
        (12, 10, []),
    ],
)
def test_trim_to_date_range_keeps_values_aligned_with_dates(
    spark, data, first, last, expected
):
    inputs = InputTables(
        spark, data(weather_series=[make_response(1, "2024-03-10", [10, 11, 12])])
    )
    date_range = [day(f"2024-03-{day_of_month:02d}") for day_of_month in (first, last)]
    daily_df = ws.explode_to_days(
        ws.trim_to_date_range(ws.decode(inputs.weather_series()), *date_range)
    )
    assert [
        (date.day, precipitation)
        for date, precipitation in rows(daily_df, "date", "precipitation_sum")
    ] == [(day_of_month, day_of_month) for day_of_month in expected]


def test_deduplicates_responses_by_location_and_date_range_before_exploding(
    spark, data
):
    responses = [
        *[make_response(1, "2024-03-10", [1.0, 1.0])] * 50,
        *[make_response(2, "2024-03-10", [2.0, 2.0])] * 50,
        make_response(3, "2024-03-10", [3.0]),
        make_response(4, "2024-03-10", [4.0, 4.0], location_id=2),
    ]
    decoded_df = ws.decode(
        InputTables(spark, data(weather_series=responses)).weather_series()
    )
    assert rows(ws.drop_superseded_responses(decoded_df), "response_id") == [
        (2,),
        (3,),
        (4,),
    ]
    latest_readings = rows(
        ws.get_latest_readings(decoded_df), "location_id", "date", "response_id"
    )
    assert [response_id for *_, response_id in latest_readings] == [3, 2, 4, 4]
