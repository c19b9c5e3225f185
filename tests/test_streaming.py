"""Tests that streams reach the same final state regardless of batching, arrival order or restarts."""

from pathlib import Path

import pytest

from mobility.operators import questions
from mobility.plans.reports import day_hourly_trip_count
from mobility.plans.trip_store import trip_month_load, trip_month_overwrite
from mobility.schemas import TRIPS
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import PartitionedTable, Warehouse
from mobility.streaming import requests, runner, trips, weather
from tests import awkward
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    list_data_files,
    query_duckdb,
    make_request,
    rows,
    count_shuffled_records,
    trip,
    write_file,
    write_tables,
)

SOURCE_TABLES = {
    trips.stream_daily_counts: ["trips"],
    trips.stream_hourly_counts_deduplicated: ["trips"],
    trips.stream_route_cheapest_hour: ["trips"],
    trips.stream_month_deliveries: ["trip_deliveries"],
    trips.stream_tripcount_weather: ["trips", "daily_weather"],
    requests.stream_request_answers: ["requests"],
    requests.stream_request_status_windows: ["requests"],
    weather.stream_weather_upsert: ["weather_series"],
}

# Side output table for each job, with a query for its expected final contents.
SIDE_TABLES = {
    trips.stream_daily_counts: ("trips", "FROM trips"),
    weather.stream_weather_upsert: (
        "weather_quarantine",
        "-- uses: responses\nSELECT response_id, reason FROM responses WHERE reason IS NOT NULL",
    ),
}


def write_landing_file(
    data_dir: Path, table: str, file_index: int, records: list[dict]
) -> None:
    write_file(data_dir / f"{table}.parquet" / f"{file_index}.parquet", table, records)


@pytest.mark.parametrize("job", SOURCE_TABLES)
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, warehouse, stop_after_writes, job
):
    tables = awkward.generate_tables(seed=2)
    data_dir = tmp_path / "data"
    sources = {name: tables.pop(name) for name in SOURCE_TABLES[job]}
    for name, records in sources.items():
        write_landing_file(data_dir, name, 0, records[: len(records) // 2])
    write_tables(data_dir, **tables)
    job(spark, data_dir, warehouse_dir=warehouse)

    for name, records in sources.items():
        write_landing_file(data_dir, name, 1, records[len(records) // 2 :])
    # Stop the stream after the micro-batch is written to its table but before it is committed.
    with stop_after_writes(1):
        job(spark, data_dir, warehouse_dir=warehouse)
    assert_matches_sql_spec(
        job, job(spark, data_dir, warehouse_dir=warehouse), data_dir
    )

    if job in SIDE_TABLES:
        name, query = SIDE_TABLES[job]
        expected = query_duckdb(data_dir, query)
        assert_same_rows(
            rows(Warehouse(spark, warehouse).load(name), *expected.column_names),
            rows(expected),
        )

    files_before = list_data_files(warehouse)
    job(spark, data_dir, warehouse_dir=warehouse)
    assert list_data_files(warehouse) == files_before


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, warehouse):
    for i in range(6):
        write_file(
            tmp_path / "landing" / f"{i}.parquet", "trips", [trip("2024-03-16 10:00")]
        )
    counts_df = trips.stream_daily_counts(
        spark, tmp_path, landing_dir=tmp_path / "landing", warehouse_dir=warehouse
    )
    assert rows(counts_df, "trip_count") == [(6,)]
    assert rows(Warehouse(spark, warehouse).load("live_daily_counts"), "batch_id") == [
        (2,)
    ]
    assert rows(day_hourly_trip_count(spark, warehouse, date="20240316")) == [
        ("10:00", 6)
    ]


def test_stream_does_not_duplicate_deliveries_applied_by_batch_job(
    spark, awkward_data, warehouse
):
    trip_month_overwrite(spark, awkward_data, warehouse_dir=warehouse)
    result_df = trips.stream_month_deliveries(
        spark, awkward_data, warehouse_dir=warehouse
    )
    assert_matches_sql_spec(trips.stream_month_deliveries, result_df, awkward_data)


def test_deliveries_overwrite_append_or_are_skipped(spark, tmp_path, warehouse):
    data_dir = tmp_path / "data"
    write_landing_file(data_dir, "trip_deliveries", 0, [])
    write_tables(
        data_dir, trips=[trip(f"2024-0{month}-01 10:00") for month in (1, 2, 3, 4)]
    )
    steps = [
        ((3, 1), [(202402, 0, 1), (202403, 1, 1), (202404, 0, 1)]),
        ((3, 3), [(202402, 0, 1), (202403, 3, 1), (202404, 0, 1)]),
        ((3, 2), [(202402, 0, 1), (202403, 3, 1), (202404, 0, 1)]),
        ((3, 3), [(202402, 0, 1), (202403, 3, 2), (202404, 0, 1)]),
        ((6, 1), [(202403, 3, 2), (202404, 0, 1), (202406, 1, 1)]),
        ((2, 9), [(202403, 3, 2), (202404, 0, 1), (202406, 1, 1)]),
    ]
    for file_index, ((month, delivery_no), expected) in enumerate(steps, start=1):
        write_landing_file(
            data_dir,
            "trip_deliveries",
            file_index,
            [trip(f"2024-0{month}-02 10:00", delivery_no=delivery_no)],
        )
        result_df = trips.stream_month_deliveries(
            spark, data_dir, warehouse_dir=warehouse
        )
        assert rows(result_df, "file_month", "delivery_no", "row_count") == expected


def test_trips_are_scanned_once_across_request_batches(
    spark, tmp_path, data, monkeypatch
):
    monkeypatch.setattr(runner, "_BATCHES", 10)
    for i in range(10):
        request = make_request(i, "20240316", "1", "2", str(i))
        write_file(tmp_path / "log" / f"{i}.parquet", "requests", [request])
    data_dir = data(
        trips=[trip("2024-03-16 10:00", miles=miles) for miles in range(20)]
    )
    rows_scanned = spark.sparkContext.accumulator(0)
    read_trips = InputTables.trips

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(
        InputTables,
        "trips",
        lambda inputs: read_trips(inputs).mapInArrow(count_rows, TRIPS),
    )
    answers_df = requests.stream_request_answers(
        spark, data_dir, landing_dir=tmp_path / "log"
    )
    assert rows(answers_df, "request_id", "trip_count") == [
        (n, n + 1) for n in range(10)
    ]
    assert rows_scanned.value == 20


def test_answer_write_does_not_sort_by_batch_id(
    spark, data, tmp_path, as_if_large, settings, monkeypatch
):
    as_if_large(group_limit=1000)
    settings("spark.sql.maxConcurrentOutputFileWriters", "0")
    plans = []
    original_replace = PartitionedTable.replace

    def capture_plan_and_replace(table, df, *args, **kwargs):
        if table.key == "batch_id":
            session = df.sparkSession
            schema_ddl = df.schema.toNullable().toDDL()
            session.sql(
                f"CREATE TABLE answer_log ({schema_ddl}) USING parquet "
                f"PARTITIONED BY (batch_id) LOCATION '{tmp_path}/answer_log'"
            )
            explain_df = session.sql(
                "EXPLAIN INSERT INTO answer_log SELECT * FROM {new}", new=df
            )
            plans.append(explain_df.first().plan)
            session.sql("DROP TABLE answer_log")
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "replace", capture_plan_and_replace)
    request_rows = [make_request(1, "20240316", "1", "2")]
    requests.stream_request_answers(
        spark, data(trips=[trip("2024-03-16")], requests=request_rows)
    )
    assert "WriteFiles" in plans[0] and "Sort [batch_id" not in plans[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_trip_aggregates_are_reused_until_month_is_reloaded(
    spark, tmp_path, data, warehouse
):
    def load_trips(count: int) -> None:
        trip_month_load(
            spark, data(trips=[trip("2024-03-16")] * count), warehouse_dir=warehouse
        )

    def submit_request(request_id: int) -> list[int]:
        write_file(
            tmp_path / f"log/{request_id}.parquet",
            "requests",
            [make_request(request_id, "20240316")],
        )
        job_kwargs = {"landing_dir": tmp_path / "log", "warehouse_dir": warehouse}
        answers_df = requests.stream_request_answers(spark, warehouse, **job_kwargs)
        return [count for _, count in rows(answers_df, "request_id", "trip_count")]

    load_trips(2)
    assert submit_request(1) == [2]
    files_before = list_data_files(warehouse / "trip_sums.parquet")
    assert (
        submit_request(2) == [2, 2]
        and list_data_files(warehouse / "trip_sums.parquet") == files_before
    )
    load_trips(5)
    assert submit_request(3) == [2, 2, 5]


def test_deduplication_does_not_shuffle_existing_fingerprints(spark):
    def make_fingerprints(start: int, end: int):
        hour_exprs = ["202403 file_month", "DATE'2024-03-16' pickup_date", "10 hour"]
        return spark.range(start, end).selectExpr(
            *hour_exprs, "id print_a", "-id print_b"
        )

    new_df = trips._get_new_fingerprints(
        make_fingerprints(9998, 10_002), earlier=make_fingerprints(0, 10_000)
    )
    assert count_shuffled_records(new_df) == 0 and rows(new_df, "print_a") == [
        (10_000,),
        (10_001,),
    ]
