"""Tests for request validation and reporting, for single requests and full request logs."""

import pytest

from mobility.operators import requests as rq
from mobility.operators.day_report import InvalidRequestError
from mobility.plans import reports
from mobility.sources.warehouse import Warehouse
from mobility.sql_specs import load_sql_spec
from tests import awkward
from tests.support import assert_same_rows, day, query_duckdb, make_request, rows, trip

ROUTE = (88, 203)
REPORT_PARAMS = {"date": "20240316", "puid": "88", "doid": "203"}
TRIPS = [
    trip("2024-03-16 00:00:00", 30.0, ROUTE, miles=3.0),
    trip("2024-03-16 09:10:00", 10.1, ROUTE),
    trip("2024-03-16 09:20:00", 10.3, ROUTE),
    trip("2024-03-16 11:00:00", 10.2, ROUTE),
    trip("2024-03-16 12:00:00", None, ROUTE),
    trip("2024-03-16 13:00:00", 1.0, ROUTE, miles=None),
    trip("2024-03-16 23:59:59.999999", 1234.5, ROUTE),
    trip("2024-03-17 00:00:00", 1.0, ROUTE),
    trip("2024-03-16 05:00:00", 1.0, ROUTE, file_month=202404),
]


def test_first_failed_validation_determines_status(spark, data):
    cases = [
        ((None, "x", None, "x"), "MISSING_DATE"),
        (("",), "MISSING_DATE"),
        (("2024111", "x"), "BAD_DATE"),
        (("20240230",), "BAD_DATE"),
        (("20240316\n",), "BAD_DATE"),
        (("20081231", "x"), "DATE_OUT_OF_RANGE"),
        (("20240601",), "DATE_OUT_OF_RANGE"),
        (("20240316", "", "x"), "MISSING_ZONE"),
        (("20240316", "0", "5.0"), "BAD_ZONE"),
        (("20240316", " ", " "), "BAD_ZONE"),
        (("20240316", "1", "9" * 20, "x"), "ZONE_OUT_OF_RANGE"),
        (("20240316", "1", "265", "1e999"), "BAD_DISTANCE"),
        (("20090101", "", "", "ignored"), "VALID"),
        (("20240531", " +007 ", "265", "-.5e1"), "VALID"),
    ]
    data_dir = data(
        requests=[make_request(i, *params) for i, (params, _) in enumerate(cases)]
    )
    validated = rows(reports.request_validation(spark, data_dir))
    assert [row[1] for row in validated] == [status for _, status in cases]
    assert [row[2:] for row in validated[-3:]] == [
        (None, None, None, None),
        (day("2009-01-01"), None, None, None),
        (day("2024-05-31"), 7, 265, -5.0),
    ]


def test_count_report_covers_one_day_in_hour_order(spark, data):
    report = reports.report(spark, data(trips=TRIPS), date="20240316")
    assert report.title == "Trip Count For Each Hour"
    assert [tuple(row) for row in report.hours.collect()] == [
        (f"{hour:02d}:00", count)
        for hour, count in [(0, 1), (9, 2), (11, 1), (12, 1), (13, 1), (23, 1)]
    ]


def test_count_report_can_include_empty_hours(spark, data):
    hourly_df = reports.day_hourly_trip_count(
        spark, data(trips=TRIPS), date="20240317", all_hours=True
    )
    assert [row.trip_count for row in hourly_df.collect()] == [1] + [0] * 23


def test_fare_report_includes_null_distance_without_max_distance(spark, data):
    hourly_df = reports.day_route_fare_report(spark, data(trips=TRIPS), **REPORT_PARAMS)
    assert rows(hourly_df.filter("is_cheapest"), "hour", "fare_text") == [
        ("13:00", "1.00")
    ]


def test_fare_report_breaks_ties_by_earliest_hour(spark, data):
    report = reports.report(
        spark, data(trips=TRIPS), **REPORT_PARAMS, max_distance="3.0"
    )
    assert report.title == "Average Fare For Each Hour (Distance <= 3.0 miles)"
    assert "09:00" in report.note and "$10.20" in report.note
    assert [tuple(row) for row in report.hours.collect()] == [
        ("00:00", 1, 30.0, "30.00", False),
        ("09:00", 2, 10.2, "10.20", True),
        ("11:00", 1, 10.2, "10.20", False),
        ("12:00", 1, None, None, False),
        ("23:00", 1, 1234.5, "1,234.50", False),
    ]


def test_fare_report_returns_no_data_when_no_trips_match(spark, data):
    report = reports.report(spark, data(trips=TRIPS), **REPORT_PARAMS, max_distance="0")
    assert (report.status, report.note, report.hours.count()) == (
        rq.NO_DATA,
        rq.NO_DATA_MESSAGE,
        0,
    )


@pytest.mark.parametrize(
    ("job", "typed", "status"),
    [
        (reports.day_hourly_trip_count, {"date": None}, "MISSING_DATE"),
        (reports.day_hourly_trip_count, {"date": "2024-03-16"}, "BAD_DATE"),
        (reports.day_hourly_trip_count, {"date": "20240601"}, "DATE_OUT_OF_RANGE"),
        (
            reports.day_route_fare_report,
            REPORT_PARAMS | {"puid": None, "doid": ""},
            "MISSING_ZONE",
        ),
        (
            reports.day_route_fare_report,
            REPORT_PARAMS | {"doid": "266"},
            "ZONE_OUT_OF_RANGE",
        ),
        (
            reports.day_route_fare_report,
            REPORT_PARAMS | {"max_distance": "far"},
            "BAD_DISTANCE",
        ),
    ],
)
def test_invalid_request_is_rejected_before_reading_trips(
    spark, tmp_path, job, typed, status
):
    with pytest.raises(InvalidRequestError) as exc_info:
        job(spark, tmp_path / "no such folder", **typed)
    assert exc_info.value.status == status


def test_answer_requests_writes_all_tables_idempotently(
    spark, data, warehouse, tmp_path
):
    data_dir = data(
        trips=TRIPS,
        requests=[
            make_request(1, "20240317"),
            make_request(2, "20240317", "88", "203", " 1 "),
            make_request(3, "20240317", "203", "88"),
            make_request(4, "20240316"),
        ],
    )
    for _ in range(2):
        summary_df = reports.answer_requests(
            spark,
            tmp_path / "elsewhere",
            requests_path=f"{data_dir}/requests.parquet",
            trips_path=f"{data_dir}/trips.parquet",
            warehouse_dir=warehouse,
            first_date=day("2024-03-17"),
        )
    assert rows(summary_df) == [
        (1, "VALID", "Trip Count For Each Hour", 1, None, None),
        (
            2,
            "VALID",
            "Average Fare For Each Hour (Distance <=  1  miles)",
            1,
            "00:00",
            1.0,
        ),
        (3, "NO_DATA", None, 0, None, None),
        (4, "DATE_OUT_OF_RANGE", None, None, None, None),
    ]
    store = Warehouse(spark, warehouse)
    assert rows(store.load("request_hourly_counts")) == [(1, "00:00", 1)]
    assert rows(store.load("request_hourly_fares")) == [(2, "00:00", 1, 1.0, "1.00")]
    assert rows(
        store.load("rejected_requests"), "request_id", "date", "status", "message"
    ) == [
        (3, "20240317", "NO_DATA", rq.NO_DATA_MESSAGE),
        (
            4,
            "20240316",
            "DATE_OUT_OF_RANGE",
            "Trips are available from 2024-03-17 to 2024-05-31.",
        ),
    ]


def test_requests_for_2009_are_answered_from_legacy_trips(spark, data):
    tables = awkward.generate_tables(seed=3)
    tables["requests"] += [
        make_request(9001, "20090105"),
        make_request(9002, "20090308", "2", "1", "10"),
    ]
    zone_2_to_1_coords = {
        "start_lat": 10.06,
        "start_lon": -20.0,
        "end_lat": 10.0,
        "end_lon": -20.0,
    }
    march_pickup = {"file_month": 200903, "trip_pickup_datetime": "2009-03-08 02:30:00"}
    tables["trips_legacy"].append(
        zone_2_to_1_coords | march_pickup | {"trip_distance": 4.0}
    )
    data_dir = data(**tables)
    answers = rows(reports.answer_requests_all_layouts(spark, data_dir))
    assert all(trip_count > 0 for _, _, _, trip_count, *_ in answers[-2:])

    converted_trips = query_duckdb(
        data_dir, load_sql_spec("legacy_trip_load")
    ).to_pylist()
    unified_data_dir = data(trips=tables["trips"] + converted_trips)
    assert_same_rows(
        answers, rows(query_duckdb(unified_data_dir, load_sql_spec("answer_requests")))
    )
