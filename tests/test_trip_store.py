"""Tests for loading, redelivery, retention and auditing of monthly trip files."""

import pytest

from mobility.operators.legacy import LAYOUT_2009
from mobility.plans import audits, fares, trip_store
from mobility.plans.reports import day_hourly_trip_count
from mobility.schemas import TRIPS
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import PartitionedTable, Warehouse
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    list_data_files,
    moment,
    write_month_file,
    query_duckdb,
    rows,
    trip,
)


@pytest.fixture
def load(spark, tmp_path, warehouse):
    def run_load(landing_subdir: str) -> list[tuple]:
        totals_df = trip_store.trip_month_load(
            spark,
            tmp_path,
            landing_dir=str(tmp_path / landing_subdir),
            warehouse_dir=warehouse,
        )
        return rows(totals_df, "file_month", "row_count")

    return run_load


def test_load_preserves_all_rows_and_columns(spark, awkward_data, warehouse):
    trip_store.trip_month_load(spark, awkward_data, warehouse_dir=warehouse)
    assert_same_rows(
        rows(InputTables(spark, warehouse).trips()),
        rows(query_duckdb(awkward_data, "FROM trips")),
    )


def test_reloading_month_overwrites_only_its_partition(
    spark, tmp_path, warehouse, load
):
    write_month_file(tmp_path / "first" / "trips_2024-02.parquet", ["2024-02-01 10:00"])
    write_month_file(
        tmp_path / "first" / "trips_2024-03.parquet", ["2024-03-16 10:00"] * 3
    )
    assert load("first") == [(202402, 1), (202403, 3)]
    write_month_file(
        tmp_path / "second" / "202403.parquet", ["2024-03-16 11:00", "2002-01-01 00:00"]
    )
    assert load("second") == [(202402, 1), (202403, 2)]
    assert rows(day_hourly_trip_count(spark, warehouse, date="20240316")) == [
        ("11:00", 1)
    ]


@pytest.mark.parametrize(
    ("name", "without", "complaint"),
    [
        (
            "202404.parquet",
            "DOLocationID",
            "202404.parquet lacks the column dolocationid",
        ),
        (
            "202404.parquet",
            "TPEP_PICKUP_DATETIME",
            "202404.parquet lacks the column tpep_pickup_datetime",
        ),
        (
            "202404.parquet",
            "total_amount",
            "202404.parquet lacks the column total_amount",
        ),
        ("latest.parquet", None, "latest.parquet names no month"),
        ("202405.parquet", "everything", "FAILED_READ_FILE.*202405.parquet"),
    ],
)
def test_invalid_file_fails_load_and_leaves_table_unchanged(
    spark, tmp_path, warehouse, load, name, without, complaint
):
    write_month_file(tmp_path / "first" / "202403.parquet", ["2024-03-16 10:00"])
    load("first")
    write_month_file(tmp_path / "second" / "202403.parquet", ["2024-03-16 11:00"])
    write_month_file(tmp_path / "second" / name, ["2024-04-01 10:00"], without)
    if without == "everything":
        # Simulate a failed download that saved an HTML error page instead of Parquet.
        (tmp_path / "second" / name).write_text("<html>not found</html>")
    with pytest.raises(Exception, match=complaint):
        load("second")
    assert rows(InputTables(spark, warehouse).trips(), "tpep_pickup_datetime") == [
        (moment("2024-03-16 10:00"),)
    ]


def test_mismatched_column_type_requires_type_override(spark, tmp_path, warehouse):
    write_month_file(
        tmp_path / "trips.parquet" / "202403.parquet",
        ["2024-03-16 10:00"],
        RatecodeID=[2.0],
    )
    with pytest.raises(Exception, match="202403.parquet"):
        trip_store.trip_month_load(spark, tmp_path, warehouse_dir=warehouse)
    type_overrides = {"RatecodeID": "double"}
    trip_store.trip_month_load(
        spark, tmp_path, warehouse_dir=warehouse, column_types=type_overrides
    )
    assert rows(InputTables(spark, warehouse).trips(), "ratecodeid") == [(2,)]


def test_load_fails_on_row_count_mismatch(spark, data, monkeypatch):
    original_write = PartitionedTable._write

    def write_deduplicated(table, trips_df, *args):
        original_write(table, trips_df.distinct(), *args)

    monkeypatch.setattr(PartitionedTable, "_write", write_deduplicated)
    with pytest.raises(RuntimeError, match="2 rows of 202403 landed, but 1 are stored"):
        trip_store.trip_month_load(spark, data(trips=[trip("2024-03-16 10:00")] * 2))


def test_late_arriving_older_delivery_is_ignored(spark, data, warehouse):
    def apply_deliveries(*delivery_numbers: int) -> list[tuple]:
        data_dir = data(
            trip_deliveries=[
                trip("2024-03-02 10:00", n, delivery_no=n) for n in delivery_numbers
            ]
        )
        return rows(
            trip_store.trip_month_overwrite(spark, data_dir, warehouse_dir=warehouse),
            "file_month",
            "delivery_no",
            "fare_sum",
        )

    data(trips=[trip("2024-02-01 10:00"), trip("2024-03-01 10:00")])
    assert apply_deliveries(3, 1) == [(202402, 0, 10.0), (202403, 3, 3.0)]
    february_files = list_data_files(warehouse / "trips.parquet/file_month=202402")
    assert (
        apply_deliveries(2)
        == apply_deliveries(3, 1)
        == [(202402, 0, 10.0), (202403, 3, 3.0)]
    )
    assert (
        list_data_files(warehouse / "trips.parquet/file_month=202402") == february_files
    )


def test_retention_keeps_latest_months_and_is_idempotent(spark, data, warehouse):
    data_dir = data(
        trips=[
            trip(f"{month}-01 10:00")
            for month in ("2009-01", "2023-12", "2024-01", "2024-06")
        ]
    )
    retained = [(202312, 1, True, 1), (202401, 1, True, 1), (202406, 1, True, 1)]
    assert rows(
        trip_store.trip_month_retention(spark, data_dir, warehouse_dir=warehouse)
    ) == [(200901, 1, False, 0), *retained]
    files_before = list_data_files(warehouse)
    assert (
        rows(trip_store.trip_month_retention(spark, data_dir, warehouse_dir=warehouse))
        == retained
    )
    assert list_data_files(warehouse) == files_before
    assert InputTables(spark, warehouse).trips().count() == 3
    assert InputTables(spark, data_dir).trips().count() == 4


def test_read_through_cache_holds_final_months_and_is_idempotent(
    spark, awkward_data, warehouse
):
    loads_df = trip_store.month_store_read_through(
        spark, awkward_data, warehouse_dir=warehouse
    )
    *_, last_request = rows(
        loads_df.join(InputTables(spark, awkward_data).requests(), "request_id"),
        "received_at",
        "request_id",
        "stored_months",
    )
    expected = query_duckdb(
        awkward_data, f"FROM trips WHERE file_month IN ({last_request[-1]})"
    )
    cached_trips_df = Warehouse(spark, warehouse).load("cached_trips")
    assert_same_rows(rows(cached_trips_df, *TRIPS.names), rows(expected))
    files_before = list_data_files(warehouse)
    trip_store.month_store_read_through(spark, awkward_data, warehouse_dir=warehouse)
    assert list_data_files(warehouse) == files_before


def test_legacy_months_are_loaded_with_current_schema(spark, data, warehouse):
    legacy_trip = {
        "file_month": 200901,
        "start_lat": 10.01,
        "start_lon": 20.0,
        "end_lat": 0.0,
        "end_lon": 0.0,
    }
    data_dir = data(
        trips=[trip("2024-03-16 10:00")],
        trips_legacy=[
            legacy_trip
            | {
                "trip_pickup_datetime": "2009-01-05 07:30:00",
                "payment_type": "CASH",
                "fare_amt": 4.5,
            },
            legacy_trip | {"trip_pickup_datetime": "0000-00-00 00:00:00"},
        ],
        zones=[{"zone_id": 7, "latitude": 10.0, "longitude": 20.0}],
    )
    trip_store.trip_month_load(spark, data_dir, warehouse_dir=warehouse)
    column_mapping = {
        target.upper(): source.title() for target, source in LAYOUT_2009.items()
    }
    loaded_df = trip_store.legacy_trip_load(
        spark, data_dir, warehouse_dir=warehouse, layout=column_mapping
    )
    assert loaded_df.count() == 2

    stored_df = InputTables(spark, warehouse).trips()
    assert rows(
        stored_df, "file_month", "pulocationid", "payment_type", "fare_amount"
    ) == [
        (200901, 7, None, None),
        (200901, 7, 2, 4.5),
        (202403, 1, None, None),
    ]
    assert rows(Warehouse(spark, warehouse).load("legacy_load_report")) == [
        (200901, 2, 1, 0, 2)
    ]
    assert rows(day_hourly_trip_count(spark, warehouse, date="20090105")) == [
        ("07:00", 1)
    ]


def test_column_mapping_with_missing_source_column_is_rejected(spark, awkward_data):
    with pytest.raises(ValueError, match="lack the columns.*grand_total"):
        trip_store.legacy_trip_load(
            spark, awkward_data, layout={**LAYOUT_2009, "total_amount": "grand_total"}
        )


def test_invalid_rows_are_quarantined_with_all_columns_and_reason(
    spark, data, warehouse
):
    pickups = ["2024-03-01 00:00", "2024-02-29 23:59:59", "2024-04-01 00:00", None]
    data_dir = data(
        trips=[
            trip(pickup, file_month=202403, vendorid=i)
            for i, pickup in enumerate(pickups)
        ]
    )
    audits.month_file_quality(spark, data_dir, warehouse_dir=warehouse)
    quarantine_df = Warehouse(spark, warehouse).load("trip_quarantine")
    assert set(quarantine_df.columns) == {*TRIPS.names, "reason"}
    assert rows(quarantine_df, "vendorid", "reason") == [
        (1, "before_month"),
        (2, "after_month"),
        (3, "no_time"),
    ]


def test_truncated_delivery_is_detected(spark, data):
    data_dir = data(
        trips=[trip("2024-02-29 10:00")] * 5,
        trip_deliveries=[
            trip("2024-02-29 23:00", delivery_no=1),
            trip("2024-02-20 10:00", delivery_no=2),
            trip("2088-01-31 10:00", delivery_no=2, file_month=202402),
        ],
    )
    completeness_df = audits.trip_delivery_completeness(spark, data_dir)
    columns = (
        "delivery_no",
        "days_cut_off",
        "is_newest",
        "is_chosen",
        "published_rows",
    )
    assert rows(completeness_df, *columns) == [
        (1, 0, False, True, 5),
        (2, 9, True, False, 5),
    ]


def test_deduplication_stores_each_distinct_row(spark, awkward_data, warehouse):
    audits.trip_deduplication(spark, awkward_data, warehouse_dir=warehouse)
    stored_rows = rows(Warehouse(spark, warehouse).load("distinct_trips"), *TRIPS.names)
    assert_same_rows(
        stored_rows, rows(query_duckdb(awkward_data, "SELECT DISTINCT * FROM trips"))
    )


def test_cube_refresh_rewrites_only_delivered_months(spark, awkward_data, warehouse):
    fares.route_hourly_fares(spark, awkward_data, warehouse_dir=warehouse)
    january_files = list_data_files(warehouse / "fare_cube.parquet/file_month=202401")
    for _ in range(2):
        refreshed_df = fares.fare_cube_refresh(
            spark, awkward_data, warehouse_dir=warehouse
        )
        assert_matches_sql_spec(fares.fare_cube_refresh, refreshed_df, awkward_data)
    assert (
        january_files
        and list_data_files(warehouse / "fare_cube.parquet/file_month=202401")
        == january_files
    )
