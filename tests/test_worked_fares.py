"""Tests for fare and route jobs against hand-calculated results. 4 March 2024 is a Monday."""

import datetime as dt

import pytest

from mobility.plans import demand, fares
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    moment,
    make_reading,
    rows,
    trip,
)

OUT_OF_MONTH_TRIP = trip("2024-03-04 01:00", 0.5, file_month=202404)
MISSING_DROPOFF_TRIP = trip("2024-03-04 01:00", 0.5, (1, None))


def test_cheapest_hour_breaks_exact_ties_by_earliest_hour(spark, data):
    trips = [
        trip("2024-03-04 05:00", None),
        trip("2024-03-04 09:00", 1000.15),
        OUT_OF_MONTH_TRIP,
        MISSING_DROPOFF_TRIP,
    ]
    trips += [trip("2024-03-04 07:59:59", total) for total in (1000.10, 1000.20, NAN)]
    trips += [trip("2024-03-05 00:00", 1.0), trip("2024-03-05 23:00", -2.0)]
    trips += [trip("2024-03-06", INF)]
    assert rows(fares.route_cheapest_hour(spark, data(trips=trips))) == [
        (day("2024-03-04"), 1, 2, "07:00", 1000.15, "1,000.15", 2),
        (day("2024-03-05"), 1, 2, "23:00", -2.0, "-2.00", 2),
    ]


def test_aggregates_fares_by_weekday_and_breaks_min_max_ties_by_earliest_hour(
    spark, data
):
    trips = [
        trip("2024-03-04 08:00", 4.0),
        *[trip("2024-03-11 08:00", 13.0)] * 2,
        OUT_OF_MONTH_TRIP,
    ]
    trips += [
        trip(f"2024-03-04 {hour}:00", total)
        for hour, total in [(10, 10), (11, 25), (12, 25)]
    ]
    trips += [trip("2024-03-10 23:00", 7.0), trip("2024-03-09 10:00", None)]
    assert rows(fares.route_weekday_cheapest_hour(spark, data(trips=trips))) == [
        (1, 2, 1, 6, 15.0, "08:00", 10.0, "11:00", 25.0),
        (1, 2, 7, 1, 7.0, "23:00", 7.0, "23:00", 7.0),
    ]


def test_trip_is_counted_in_every_cap_at_or_above_its_distance(spark, data):
    trip_specs = [(11, 10, 2.0), (10, 10, 2.01), (10, 40, 10.0), (12, None, 0.5)]
    trip_specs += [(12, 1, miles) for miles in (None, NAN, 20.01)]
    trips = [
        trip(f"2024-03-04 {hour}:00", total, miles=miles)
        for hour, total, miles in trip_specs
    ]
    assert rows(fares.route_fares_by_distance_cap(spark, data(trips=trips))) == [
        (1, 2, 2, 1, 10.0, "11:00", 10.0),
        (1, 2, 3, 2, 10.0, "10:00", 10.0),
        (1, 2, 5, 2, 10.0, "10:00", 10.0),
        (1, 2, 10, 3, 20.0, "11:00", 10.0),
        (1, 2, 20, 3, 20.0, "11:00", 10.0),
    ]


def test_wet_and_dry_fares_use_latest_loaded_precipitation(spark, data):
    precipitation = [("04", 0.0), ("04", 1.0), ("05", 0.99), ("06", -1.0)]
    weather = [
        make_reading(load_seq, f"2024-03-{date}", mm)
        for load_seq, (date, mm) in enumerate(precipitation)
    ]
    trip_specs = [
        ("04 09", 12),
        ("04 08", 12),
        ("05 07", 9),
        ("05 10", 5),
        ("06 01", 1),
        ("07 01", 1),
    ]
    trips = [trip(f"2024-03-{day_hour}:00", total) for day_hour, total in trip_specs]
    trips.append(trip("2024-03-04", route=(2, 1)))
    result = fares.route_fares_wet_dry(spark, data(trips=trips, daily_weather=weather))
    assert rows(result) == [(1, 2, 2, 2, 12.0, 7.0, "08:00", "10:00")]


def test_fare_components_sum_to_average_fare(spark, data):
    trips = [
        trip("2024-03-04 08:00", 20.0, fare_amount=14.0, tip_amount=4.0),
        trip("2024-03-08 08:00", 10.0, fare_amount=10.0, tip_amount=NAN),
        trip("2024-03-08 08:00", None, fare_amount=99.0),
        trip("2024-03-09 08:00", 5.0),
    ]
    result = fares.hourly_fare_breakdown(spark, data(trips=trips))
    columns = [
        "is_weekend",
        "fare_count",
        "average_fare",
        "fare_amount",
        "tip_amount",
        "other",
    ]
    assert rows(result, *columns) == [(False, 2, 15, 12, 2, 1), (True, 1, 5, 0, 0, 5)]


def test_cheapest_hour_backtest_compares_consecutive_months_only(spark, data):
    totals_by_month_and_zone = {
        ("2023-12", 2): (10, 20),
        ("2024-01", 2): (12, 16),
        ("2023-12", 3): (10, 10),
        ("2024-01", 3): (30, 10),
        ("2024-03", 2): (10, 20),
    }
    trips = [
        trip(f"{month}-05 {hour}:00", total, (1, zone))
        for (month, zone), totals in totals_by_month_and_zone.items()
        for hour, total in zip((10, 11), totals)
    ]
    result = fares.cheapest_hour_backtest(spark, data(trips=trips))
    assert rows(result) == [(202401, 2, 1, 1, 2.5, -4.0)]


def test_top_routes_are_limited_to_twenty_but_previous_rank_is_not(spark, data):
    trips = [trip("2023-12-01", None, (1, zone)) for zone in [*range(1, 25), 9]]
    trips += [trip("2024-01-01", 8.0, (1, 24)), trip("2024-01-01", 6.0, (2, 1))]
    trips += [trip("2024-03-01", 4.0, (2, 1)), MISSING_DROPOFF_TRIP]
    result = rows(fares.top_routes_by_month(spark, data(trips=trips)))
    assert result[0] == (202312, 1, 1, 9, 2, 0.08, None, None)
    assert result[1] == (202312, 2, 1, 1, 1, 0.04, None, None)
    assert result[19:] == [
        (202312, 20, 1, 20, 1, 0.04, None, None),
        (202401, 1, 1, 24, 1, 0.5, 8.0, 24),
        (202401, 2, 2, 1, 1, 0.5, 6.0, None),
        (202403, 1, 2, 1, 1, 1.0, 4.0, None),
    ]


def test_rollup_computes_exact_medians_at_every_level(spark, data):
    trip_specs = [(1, 10.0), (1, 11.0), (1, None), (7, 30.0), (8, NAN), (None, 99.0)]
    trips = [trip("2024-03-04", total, (zone, None)) for zone, total in trip_specs]
    zones = [{"zone_id": 1, "district": "North"}, {"zone_id": 7}]
    assert rows(fares.fare_rollup(spark, data(trips=trips, zones=zones))) == [
        ("all", None, None, None, 5, 17.0, 11.0),
        ("district", 202403, "North", None, 3, 10.5, 10.5),
        ("district", 202403, "unknown", None, 2, 30.0, 30.0),
        ("month", 202403, None, None, 5, 17.0, 11.0),
        ("zone", 202403, "North", 1, 3, 10.5, 10.5),
        ("zone", 202403, "unknown", 7, 1, 30.0, 30.0),
        ("zone", 202403, "unknown", 8, 1, None, None),
    ]


def test_reversal_cancels_at_most_one_matching_trip(spark, data):
    trips = [
        trip("2024-03-04 08:00", total, (None, 2))
        for total in (10, 10, -10, 0, 0, None)
    ]
    trips += [trip("2024-03-04 09:00", total) for total in (6, -6, -6)]
    trips += [trip("2024-03-04 09:00", 6, vendorid=1)]
    trips += [trip("2024-03-04 10:00", total) for total in (5.001, -5.004)]
    assert [
        row[1:] for row in rows(fares.refund_netted_fares(spark, data(trips=trips)))
    ] == [
        ("08:00", 6, 2.0, 1, 4, 10 / 3),
        ("09:00", 4, 0.0, 1, 2, 0.0),
        ("10:00", 2, 0.0, 1, 0, None),
    ]


def test_outliers_are_strictly_outside_iqr_fences_and_require_twenty_fares_per_route(
    spark, data
):
    # Q1 = 10 and Q3 = 12, so the 3 * IQR fences are 4 and 18.
    totals = [3.99, 4.0, *[10.0] * 8, *[12.0] * 7, 18.0, 18.01, 18.01]
    trips = [trip("2024-03-04", total) for total in totals]
    trips += [trip("2024-03-04", total, (2, 1)) for total in [*totals[1:], None]]
    high_outlier = (moment("2024-03-04"), 1, 2, 18.01, 10.0, 12.0, "high")
    result = rows(fares.route_fare_outliers(spark, data(trips=trips)))
    assert result == [
        (moment("2024-03-04"), 1, 2, 3.99, 10.0, 12.0, "low"),
        high_outlier,
        high_outlier,
    ]


def test_cheapest_zone_chains_handles_extreme_fare(spark, data):
    trips = [trip("2024-03-04", total) for total in (0.16, 0.16, 0.16, 1e15)]
    trips += [trip("2024-03-04", 5.0, (2, 3))] * 3
    chains = rows(fares.cheapest_zone_chains(spark, data(trips=trips)))
    [(*_, first_leg_cents), (_, _, total_cents, leg_count, direct_cents), _] = chains
    assert first_leg_cents == pytest.approx(25e15, rel=1e-12)
    assert (total_cents, leg_count, direct_cents) == (first_leg_cents + 500, 2, None)


def test_travel_times_are_discrete_percentiles_in_whole_seconds(spark, data):
    def make_trip_with_duration(pickup: str, seconds: float) -> dict:
        start = moment(f"2024-03-10 {pickup}")
        return trip(
            start, None, tpep_dropoff_datetime=start + dt.timedelta(seconds=seconds)
        )

    trips = [make_trip_with_duration("08:00", 100 + seconds) for seconds in range(11)]
    trips += [
        make_trip_with_duration("09:00:00.600", seconds)
        for seconds in (105.9, 10**6, 0.9, 0, -5)
    ]
    # The 01:30 trip spans the start of DST in the session time zone.
    trips += [make_trip_with_duration("01:30", 7200), trip("2024-03-10 05:00")]
    assert_same_rows(
        rows(demand.route_travel_times(spark, data(trips=trips))),
        [
            (1, 2, "01:00", 1, 7200, 7200, 7095, False),
            (1, 2, "08:00", 11, 105, 109, 0, True),
            (1, 2, "09:00", 2, 105, 10**6, 0, False),
        ],
    )
