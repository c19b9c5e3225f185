"""Tests for the scheduled weather and trip-weather jobs: side outputs, reruns and recovery."""

import pytest

from mobility.plans import examples, trip_weather, weather
from mobility.schemas import WEATHER_VARIABLES
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    assert_matches_sql_spec,
    list_data_files,
    day,
    make_reading,
    make_response,
    rows,
    trip,
)


def test_nightly_inserts_load_table_incrementally(spark, data, warehouse):
    data_dir = data(
        daily_weather=[
            make_reading(7, "2023-12-31"),
            make_reading(8, "2023-12-31"),
            make_reading(9, None),
        ],
        weather_series=[
            make_response(1, "2023-12-31", [1.0, NAN]),
            make_response(2, "2024-01-02", [3.0], interval_s=3600),
        ],
    )
    for date in ("2023-12-31", "2024-01-01", "2024-01-02"):
        weather.daily_weather_insert(
            spark, data_dir, warehouse_dir=warehouse, target_date=day(date)
        )
    stored_df = InputTables(spark, warehouse).daily_weather()
    assert rows(stored_df, "load_seq", "date", "precipitation_sum") == [
        (9, None, 5.0),
        (10, day("2023-12-31"), 1.0),
        (11, day("2024-01-01"), -1.0),
    ]
    quarantine_df = Warehouse(spark, warehouse).load("weather_quarantine")
    assert rows(quarantine_df, "response_id", "reason") == [(2, "interval")]


def test_series_spanning_dst_transition_has_one_row_per_date(spark, data):
    series = [
        make_response(1, "2024-03-09", [1.0, 2.0, 3.0], utc_offset_s=-18000),
        make_response(2, "2023-11-04", [4.0, 5.0, 6.0]),
    ]
    daily_rows = rows(
        weather.weather_series_expand(spark, data(weather_series=series)),
        "wind_gusts_10m_max",
        "date",
    )
    assert [str(date) for _, date in daily_rows] == [
        *("2024-03-09", "2024-03-10", "2024-03-11"),
        *("2023-11-04", "2023-11-05", "2023-11-06"),
    ]


def test_upsert_of_stale_response_does_not_overwrite_values(spark, data, warehouse):
    def upsert(*responses: dict) -> list[tuple]:
        merged_df = weather.weather_upsert(
            spark, data(weather_series=responses), warehouse_dir=warehouse
        )
        return [
            row[1:] for row in rows(merged_df, "date", "change", "precipitation_sum")
        ]

    data(
        location_weather=[
            make_reading(1, "2024-02-28", location_id=1),
            make_reading(2, "2024-02-29", location_id=1),
        ]
    )
    assert upsert(make_response(1, "2024-02-29", [1.0, 2.0])) == [
        ("kept", 5.0),
        ("updated", 1.0),
        ("inserted", 2.0),
    ]
    stale_response = make_response(2, "2024-02-29", [9.0], fetched="2024-03-01 02:00")
    assert upsert(stale_response, make_response(3, "2024-02-28", [])) == [
        ("kept", 5.0),
        ("updated", 1.0),
        ("kept", 2.0),
    ]
    quarantine_df = Warehouse(spark, warehouse).load("weather_quarantine")
    assert rows(quarantine_df, "response_id", "reason") == [(3, "range")]


def test_quarantine_deduplicates_malformed_responses_across_runs(
    spark, data, warehouse
):
    hourly = make_response(1, "2024-01-02", [3.0], interval_s=3600)
    empty = make_response(2, "2024-01-02", [])
    for batch in ([hourly, hourly], [empty], [hourly, empty]):
        weather.weather_series_validation(
            spark, data(weather_series=batch), warehouse_dir=warehouse
        )
    quarantine_df = Warehouse(spark, warehouse).load("weather_quarantine")
    assert rows(quarantine_df, "response_id", "reason", "variables") == [
        (1, "interval", hourly["variables"]),
        (2, "range", empty["variables"]),
    ]


def test_csv_load_casts_columns_and_stores_rejects_as_strings(
    spark, tmp_path, warehouse
):
    header = ",".join(["line_id", "location_id", "date", *WEATHER_VARIABLES])
    # Synthetic CSV lines, intentionally malformed.
    lines = [
        header,
        "1,4,2024-01-02 01:00:00, 1.5 ,,,,,,,,-1",
        header,
        '2,4,2024-01-03,"12,5",,,,,,,,',
        "3,4,,1",
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "station.csv").write_bytes("\r\n".join(lines).encode())

    typed_df = weather.weather_csv_load(
        spark, tmp_path, csv_dir=str(tmp_path / "csv"), warehouse_dir=warehouse
    )
    columns = (
        "line_id",
        "date",
        "temperature_2m_max",
        "wind_gusts_10m_max",
        "bad_cells",
    )
    assert rows(typed_df, *columns) == [
        (1, day("2024-01-02"), 1.5, -1.0, 0),
        (2, day("2024-01-03"), None, None, 1),
        (3, None, 1.0, None, 0),
    ]
    rejects_df = Warehouse(spark, warehouse).load("weather_csv_rejects")
    assert rows(rejects_df, "line_id", "date", "temperature_2m_max") == [
        (2, "2024-01-03", "12,5"),
        (3, None, "1"),
    ]


def test_backfill_staging_files_can_be_loaded_as_csv(spark, data, warehouse):
    data_dir = data(weather_series=[make_response(1, "2024-01-02", [0.1, NAN])])
    examples.daily_weather_backfill(spark, data_dir, warehouse_dir=warehouse)
    staging_dir = str(warehouse / "daily_weather_backfill.csv")
    typed_df = weather.weather_csv_load(spark, data_dir, csv_dir=staging_dir, keys=[])
    stored_df = InputTables(spark, warehouse).daily_weather().drop("load_seq")
    assert typed_df.count() == 2 and rows(typed_df, *stored_df.columns) == rows(
        stored_df
    )


def test_csv_export_writes_header_and_leaves_missing_values_empty(
    spark, data, warehouse
):
    data_dir = data(
        location_weather=[
            make_reading(1, "2024-01-02", NAN, location_id=4, temperature_2m_max=0.1)
        ]
    )
    weather.weather_csv_export(spark, data_dir, warehouse_dir=warehouse)
    [export_path] = (warehouse / "weather_export.csv").glob("*.csv")
    assert export_path.read_text().splitlines() == [
        ",".join(["location_id", "date", *WEATHER_VARIABLES]),
        "4,2024-01-02,0.1,,,,,,,,",
    ]


def test_compaction_quarantines_rows_with_null_dates(spark, data, warehouse):
    data_dir = data(
        location_weather=[
            make_reading(1, None, location_id=4),
            make_reading(2, "2024-01-02", location_id=4),
        ]
    )
    assert (
        weather.weather_compaction(spark, data_dir, warehouse_dir=warehouse).count()
        == 1
    )
    assert rows(Warehouse(spark, warehouse).load("undated_weather"), "load_seq") == [
        (1,)
    ]


def test_monthly_job_and_backfill_share_one_table(spark, data, warehouse):
    dates = ["2023-12-31", "2024-01-01", "2024-02-01"]
    data_dir = data(
        trips=[trip(f"{date} 10:00") for date in dates],
        daily_weather=[make_reading(*row) for row in enumerate(dates)],
    )

    def run_job(job, run_date: str, **options) -> list[tuple]:
        result = job(
            spark, data_dir, warehouse_dir=warehouse, run_date=day(run_date), **options
        )
        return [
            (str(date), count) for date, count in rows(result, "date", "trip_count")
        ]

    monthly = trip_weather.monthly_tripcount_weather
    backfill = trip_weather.monthly_tripcount_weather_backfill
    assert run_job(monthly, "2024-01-02") == run_job(
        backfill, "2024-01-20"
    ) == [] and not list_data_files(warehouse)
    assert run_job(monthly, "2024-01-01") == [("2023-12-31", 1)]
    assert run_job(monthly, "2024-02-01") == [("2024-01-01", 1)]
    december_files = {file for file in list_data_files(warehouse) if "202312" in file}
    assert run_job(backfill, "2024-03-15") == [("2024-01-01", 1), ("2024-02-01", 1)]
    assert list_data_files(warehouse) > december_files

    data(trips=[])
    assert run_job(backfill, "2024-03-15") == [
        ("2024-01-01", None),
        ("2024-02-01", None),
    ]
    assert run_job(monthly, "2024-03-01", zero_fill=True) == [("2024-02-01", 0)]
    assert Warehouse(spark, warehouse).load("monthly_tripcount_weather").count() == 3


def test_monthly_partition_is_sorted_by_date(spark, awkward_data):
    dates = [
        row.date
        for row in examples.monthly_tripcount_weather(spark, awkward_data).collect()
    ]
    assert len(set(dates)) > 5 and dates == sorted(dates)


@pytest.mark.parametrize(
    "writes", [2, 3], ids=["after the weather", "after the months"]
)
def test_catch_up_recovers_from_interruption_and_rerun_is_noop(
    spark, awkward_data, warehouse, stop_after_writes, writes
):
    job = examples.nightly_catch_up
    with stop_after_writes(writes):
        job(spark, awkward_data, warehouse_dir=warehouse)
    assert_matches_sql_spec(
        job, job(spark, awkward_data, warehouse_dir=warehouse), awkward_data
    )
    files = list_data_files(warehouse)
    assert_matches_sql_spec(
        job, job(spark, awkward_data, warehouse_dir=warehouse), awkward_data
    )
    assert list_data_files(warehouse) == files


def test_catch_up_and_refresh_update_monthly_table(spark, data, warehouse):
    data_dir = data(
        trips=[trip("2024-01-05 10:00"), trip("2024-02-05 10:00")],
        trip_deliveries=[trip("2024-02-05 10:00", delivery_no=1)] * 3,
        daily_weather=[make_reading(1, "2024-01-05")],
        weather_series=[make_response(1, "2024-02-05", [2.0])],
    )

    def read_trip_counts() -> list[tuple]:
        monthly_df = Warehouse(spark, warehouse).load("monthly_tripcount_weather")
        return rows(monthly_df, "file_month", "trip_count")

    examples.nightly_catch_up(spark, data_dir, warehouse_dir=warehouse)
    assert read_trip_counts() == [(202401, 1), (202402, 1)]
    trip_weather.tripcount_weather_refresh(spark, data_dir, warehouse_dir=warehouse)
    assert read_trip_counts() == [(202401, 1), (202402, 3)]
