"""Tests for querying published trip files directly, with the month parsed from the file name."""

import pytest

from mobility.operators.requests import PARAMETERS
from mobility.plans import reports, trip_store
from mobility.schemas import SOURCE_FILE
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse
from tests.support import (
    get_query_plan,
    write_month_file,
    make_request,
    rows,
    write_tables,
)


@pytest.fixture
def published(tmp_path):
    trips_dir = tmp_path / "published"
    pickups = [
        "2024-03-16 10:00",
        "2024-03-16 09:59",
        "2024-03-16 10:59",
        "2024-04-01 00:00",
    ]
    overrides = {"DOLocationID": [2] * 4, "total_amount": [9.0, 10.0, 11.0, 1.0]}
    write_month_file(trips_dir / "trips_2024-03.parquet", pickups, **overrides)
    write_month_file(trips_dir / "trips_2024-04.parquet", ["2024-04-01 07:00"])
    return trips_dir


def test_requests_are_answered_from_monthly_files(spark, data, published):
    data_dir = data(
        requests=[make_request(1, "20240401"), make_request(2, "20240316", "1", "2")]
    )
    answers = reports.answer_requests(spark, data_dir, trips_path=str(published))
    assert rows(answers, "request_id", "status", "trip_count") == [
        (1, "VALID", 1),
        (2, "VALID", 3),
    ]

    trips = InputTables(spark, data_dir, trips=published).trips()
    plan = get_query_plan(trips.filter("file_month = 202404 AND pulocationid = 1"))
    assert plan.count("ReadSchema") == 1 and "EqualTo(pulocationid,1)" in plan


@pytest.mark.parametrize(
    "job", [trip_store.trip_month_overwrite, trip_store.trip_month_retention]
)
def test_trip_store_infers_month_from_file_name(spark, tmp_path, warehouse, job):
    write_month_file(
        tmp_path / "trips.parquet" / "trips_2024-03.parquet", ["2024-03-16 10:00"]
    )
    job(spark, write_tables(tmp_path), warehouse_dir=warehouse)
    [(month, source)] = rows(
        Warehouse(spark, warehouse).load("trips"), "file_month", SOURCE_FILE
    )
    assert month == 202403 and source.endswith("/trips_2024-03.parquet")


def test_raises_when_file_month_cannot_be_inferred(spark, tmp_path):
    write_month_file(
        tmp_path / "trips.parquet" / "latest.parquet", ["2024-03-16 10:00"]
    )
    with pytest.raises(ValueError, match="no file_month column"):
        reports.day_hourly_trip_count(spark, tmp_path, date="20240316")


def test_report_is_written_for_every_status(spark, published, warehouse):
    # Simulate a failed download that saved an HTML error page instead of Parquet.
    (published / "trips_2024-01.parquet").write_text("<html>not found</html>")
    write_month_file(
        published / "trips_2024-02.parquet",
        ["2024-02-01 10:00"],
        without="total_amount",
    )

    def run_report(report_no: int, *params: str) -> list[tuple]:
        options = dict(zip(PARAMETERS, params), warehouse_dir=warehouse)
        report = reports.month_file_report(
            spark, published, report_no=report_no, **options
        ).collect()
        return [row[1:] for row in report]

    title = "Average Fare For Each Hour (Distance <= 1.0 miles)"
    assert run_report(1, "20240316", "1", "2", "1.0") == [
        ("09:00", "VALID", None, title, "09:00", 1, 10.0),
        ("10:00", "VALID", None, title, "09:00", 2, 10.0),
    ]
    nulls = (None,) * 3
    assert run_report(1, "20240317") == [
        ("none", "VALID", None, "Trip Count For Each Hour", *nulls)
    ]
    failures = [
        run_report(2, "20240316", "2", "1"),
        run_report(3, "20240116", "2"),
        run_report(4, "20230615"),
    ]
    assert [row[:4] for [row] in failures] == [
        (
            "none",
            "NO_DATA",
            "No data found for the specified pickup and dropoff location",
            None,
        ),
        ("none", "MISSING_ZONE", "Please enter both pickup and dropoff ID", None),
        ("none", "NO_FILE", "trips_2023-06.parquet", None),
    ]
    with pytest.raises(Exception, match="trips_2024-01.parquet"):
        run_report(1, "20240116")
    with pytest.raises(ValueError, match="lacks the columns .*total_amount"):
        run_report(1, "20240201")
    assert Warehouse(spark, warehouse).load("month_file_reports").count() == 4
