"""Tests for weather jobs against hand-calculated results."""

from mobility.plans import examples, trip_weather, weather
from tests.support import INF, NAN, day, moment, make_reading, make_response, rows, trip


def make_location_reading(
    load_seq: int, date: str | None, value=5.0, **overrides
) -> dict:
    return make_reading(
        load_seq, date and f"2024-{date}", value, **{"location_id": 1, **overrides}
    )


def test_revision_history_adds_version_only_when_tracked_value_changes(spark, data):
    fetches = [
        (5, 1, NAN),
        (4, 2, None),
        (2, 3, 1.0),
        (3, 3, 2.0),
        (1, 4, 2.0),
        (6, 5, 1.0),
    ]
    series = [
        make_response(n, "2024-03-04", [value], f"2024-04-0{fetch_day}")
        for n, fetch_day, value in fetches
    ]
    history = rows(
        weather.weather_revision_history(spark, data(weather_series=series * 2))
    )
    april_1, april_3, april_5 = (
        moment(f"2024-04-0{fetch_day}") for fetch_day in (1, 3, 5)
    )
    assert [row[2:] for row in history] == [
        (1, None, None, april_1, april_3),
        (2, 1.0, 1.0, april_3, april_3),
        (3, 2.0, 2.0, april_3, april_5),
        (4, 1.0, 1.0, april_5, None),
    ]


def test_drift_distinguishes_revised_days_from_filled_days(spark, data):
    readings = [
        make_location_reading(n, f"03-0{n}", value)
        for n, value in enumerate([5, 5, 5, -1, 5, 5], 1)
    ]
    series = [make_response(1, "2024-03-01", [5.0, 1.0, 6.0, 9.0, NAN])]
    data_dir = data(location_weather=readings, weather_series=series)
    drift_df = weather.weather_reading_drift(spark, data_dir)
    assert rows(drift_df.drop("variable")) == [(202403, 5, 2, 1, -1.0, 4.0)] * 9


def test_only_null_and_nan_are_filled_and_counted(spark, data):
    values = {
        "temperature_2m_max": None,
        "temperature_2m_min": NAN,
        "temperature_2m_mean": -1.0,
    }
    readings = [
        make_location_reading(1, None, INF, **values),
        make_location_reading(2, "03-04"),
        make_location_reading(3, "03-04", None),
    ]
    assert rows(
        weather.weather_fill_missing(spark, data(location_weather=readings))
    ) == [
        (1, 1, None, -1.0, -1.0, -1.0, *[INF] * 6, 2),
        (2, 1, day("2024-03-04"), *[5.0] * 9, 0),
        (3, 1, day("2024-03-04"), *[-1.0] * 9, 9),
    ]


def test_coverage_gaps_extend_to_date_range_boundaries(spark, data):
    dates = ["01-01", "02-28", "02-28", "03-01", "08-08", None]
    readings = [
        make_location_reading(load_seq, date, None)
        for load_seq, date in enumerate(dates)
    ]
    malformed_responses = [make_response(1, "2024-01-01", [], location_id=2)]
    data_dir = data(location_weather=readings, weather_series=malformed_responses)
    assert rows(examples.weather_coverage_gaps(spark, data_dir)) == [
        (1, day("2024-01-02"), day("2024-02-27"), 57),
        (1, day("2024-02-29"), day("2024-02-29"), 1),
        (1, day("2024-03-02"), day("2024-08-07"), 159),
        (2, day("2024-01-01"), day("2024-08-07"), 220),
    ]


def test_interpolation_fills_missing_days_and_days_superseded_by_sentinels(spark, data):
    readings = [
        make_location_reading(1, "02-27", NAN),
        make_location_reading(2, "02-28", temperature_2m_mean=-1.0),
    ]
    readings += [
        make_location_reading(3, "02-29", 30.0),
        make_location_reading(4, "02-29", -1.0),
        make_location_reading(5, "03-02", 0.004),
    ]
    readings += [make_location_reading(6, "03-02", None, location_id=2)]
    result = weather.weather_gap_interpolation(spark, data(location_weather=readings))
    assert rows(result) == [
        (1, day("2024-02-28"), -1.0, 0),
        (1, day("2024-02-29"), -0.666666667, 2),
        (1, day("2024-03-01"), -0.333333333, 2),
        (1, day("2024-03-02"), 0.0, 0),
    ]


def test_wet_spell_ends_at_month_boundary_date_gap_or_missing_value(spark, data):
    precipitation = {
        "02-29": 3,
        "03-01": 1,
        "03-02": 2,
        "03-04": 4,
        "03-05": -1,
        "03-06": 8,
        "03-07": 0.5,
    }
    readings = [
        make_location_reading(load_seq, *entry)
        for load_seq, entry in enumerate([*precipitation.items(), ("04-01", NAN)])
    ]
    assert rows(
        weather.weather_monthly_summary(spark, data(location_weather=readings))
    ) == [
        (1, 202402, 1, 3.0, 3.0, 3.0, 1, 1),
        (1, 202403, 6, 0.5, 8.0, 15.5, 4, 2),
        (1, 202404, 1, None, None, None, 0, 0),
    ]


def test_as_of_join_matches_trips_to_latest_weather_within_three_day_lookback(
    spark, data
):
    readings = [
        make_location_reading(1, "02-27"),
        make_location_reading(3, "02-28", NAN),
        make_location_reading(2, "02-28"),
    ]
    dates = [
        "2024-02-26",
        "2024-02-27",
        "2024-03-02 23:59",
        "2024-03-02 23:59",
        "2024-03-03",
    ]
    trips = [
        trip(None, file_month=202403),
        *map(trip, dates),
        trip("2024-04-01", route=(9, 2)),
    ]
    data_dir = data(
        trips=trips, location_weather=readings, zones=[{"zone_id": 1, "location_id": 1}]
    )
    unmatched = (1, None, None, None)
    assert [
        row[4:] for row in rows(trip_weather.trips_with_weather(spark, data_dir))
    ] == [
        *[unmatched] * 2,
        (1, day("2024-02-27"), 5.0, 5.0),
        *[(1, day("2024-02-28"), None, None)] * 2,
        unmatched,
        (None, None, None, None),
    ]
