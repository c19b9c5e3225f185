"""Tests that each task writing trips sorts one small split, regardless of the session's split size."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mobility import session
from mobility.plans import rebuild, trip_store, trip_weather
from mobility.streaming.trips import stream_month_deliveries
from tests.support import TABLE_SCHEMAS, moment, trip

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
PICKUP_TIMES = [
    f"2024-03-{31 - i % 31:02} {i % 24:02}:{i % 59:02}:00" for i in range(3000)
]


@pytest.fixture
def land(data, settings, monkeypatch):
    """Return a writer for a table of many row groups that the base session would read in one task."""
    monkeypatch.setattr(session, "SORTED_SPLIT_BYTES", 4096)
    settings("spark.sql.files.openCostInBytes", "128m")

    def write_input_table(table: str, records: list[dict]) -> str:
        data_dir = data()
        arrow_table = pa.Table.from_pylist(records, TABLE_SCHEMAS[table])
        pq.write_table(arrow_table, f"{data_dir}/{table}.parquet", row_group_size=100)
        return data_dir

    return write_input_table


def read_pickup_times_by_file(table_dir: Path) -> list[list]:
    """Return the pickup times in each file. With a single month, each task writes one file."""
    arrow_tables = [
        pq.ParquetFile(path).read() for path in table_dir.rglob("part-*.parquet")
    ]
    return [table["tpep_pickup_datetime"].to_pylist() for table in arrow_tables]


def assert_sorted_by_small_tasks(warehouse: Path) -> None:
    times_by_file = read_pickup_times_by_file(warehouse / "trips.parquet")
    assert sorted(time for times in times_by_file for time in times) == sorted(
        map(moment, PICKUP_TIMES)
    )
    assert all(times == sorted(times) for times in times_by_file)
    assert max(map(len, times_by_file)) <= len(PICKUP_TIMES) / 5


@pytest.mark.parametrize(
    ("own", "used"),
    [("1G", "16777216"), ("134217728b", "16777216"), ("2mb", "2mb"), ("9", "9")],
)
def test_sorting_session_caps_split_size_without_changing_base_session(
    spark, settings, own, used
):
    settings(MAX_PARTITION_BYTES_KEY, own)
    assert (
        session.derive_sorting_session(spark).conf.get(MAX_PARTITION_BYTES_KEY) == used
    )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_month_load_uses_small_tasks(spark, land, warehouse):
    data_dir = land("trips", [*map(trip, PICKUP_TIMES)])
    trip_store.trip_month_load(spark, data_dir, warehouse_dir=warehouse)
    assert_sorted_by_small_tasks(warehouse)


def test_retention_initial_load_uses_small_tasks(spark, land, warehouse):
    data_dir = land("trips", [*map(trip, PICKUP_TIMES)])
    trip_store.trip_month_retention(spark, data_dir, warehouse_dir=warehouse)
    assert_sorted_by_small_tasks(warehouse)


@pytest.mark.parametrize(
    "job", [trip_store.trip_month_overwrite, stream_month_deliveries]
)
def test_redelivery_load_uses_small_tasks(spark, land, warehouse, job):
    data_dir = land(
        "trip_deliveries", [trip(pickup, delivery_no=1) for pickup in PICKUP_TIMES]
    )
    job(spark, data_dir, warehouse_dir=warehouse)
    assert_sorted_by_small_tasks(warehouse)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rebuild.warehouse_rebuild, "trips"),
        (rebuild.warehouse_rebuild, "trip_deliveries"),
        (rebuild.warehouse_rebuild, "trips_legacy"),
        (trip_store.legacy_trip_load, "trips_legacy"),
    ],
)
def test_warehouse_load_uses_small_tasks_for_every_source(
    spark, land, warehouse, job, table
):
    trips = [
        trip(pickup, delivery_no=1, trip_pickup_datetime=pickup)
        for pickup in PICKUP_TIMES
    ]
    job(spark, land(table, trips), warehouse_dir=warehouse)
    assert_sorted_by_small_tasks(warehouse)


def test_trips_with_weather_write_uses_small_tasks(spark, land, warehouse):
    data_dir = land("trips", [*map(trip, PICKUP_TIMES)])
    trip_weather.trips_with_weather(spark, data_dir, warehouse_dir=warehouse)
    row_counts = [
        *map(len, read_pickup_times_by_file(warehouse / "trips_with_weather.parquet"))
    ]
    assert (
        sum(row_counts) == len(PICKUP_TIMES)
        and max(row_counts) <= len(PICKUP_TIMES) / 5
    )
