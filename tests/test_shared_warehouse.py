"""Tests that batch jobs, streams and reports sharing a warehouse preserve each other's data."""

from functools import partial

import pytest

from mobility.plans import rebuild, reports, trip_store, trip_weather, weather
from mobility.sources.inputs import InputTables
from mobility.sources.month_files import read_month_files
from mobility.sources.warehouse import Warehouse
from mobility.streaming import trips as trip_streams
from mobility.streaming.weather import stream_weather_upsert
from tests.support import (
    list_data_files,
    day,
    make_reading,
    make_response,
    rows,
    trip,
    write_file,
)


@pytest.mark.parametrize(
    "order",
    [
        ["load", "overwrite", "count", "deliver", "report", "retain", "overwrite"],
        ["report", "count", "load", "overwrite", "retain", "deliver"],
    ],
)
def test_jobs_share_one_trip_store(spark, data, tmp_path, warehouse, order):
    redelivered_trip = trip("2024-04-10 08:00", delivery_no=1)
    published_trips = [trip(f"2024-0{month}-10 08:00") for month in range(1, 6)]
    data_dir = data(trips=published_trips, trip_deliveries=[redelivered_trip] * 7)
    write_file(
        tmp_path / "more" / "rest.parquet", "trip_deliveries", [redelivered_trip]
    )
    job_kwargs = {"spark": spark, "data_dir": data_dir, "warehouse_dir": warehouse}

    def get_reported_counts() -> list[int]:
        dates = [f"20240{month}10" for month in (4, 1, 2, 3, 5, 4)]
        return [
            reports.day_hourly_trip_count(**job_kwargs, date=date).first()[1]
            for date in dates
        ]

    steps = {
        "load": partial(trip_store.trip_month_load, **job_kwargs),
        "overwrite": partial(trip_store.trip_month_overwrite, **job_kwargs),
        "count": partial(trip_streams.stream_daily_counts, **job_kwargs),
        "deliver": partial(
            trip_streams.stream_month_deliveries,
            **job_kwargs,
            landing_dir=tmp_path / "more",
            keep=5,
        ),
        "report": get_reported_counts,
        "retain": partial(trip_store.trip_month_retention, **job_kwargs),
    }
    for step in order:
        steps[step]()

    files_before = list_data_files(warehouse / "trips.parquet")
    assert get_reported_counts() == [8, 1, 1, 1, 1, 8]
    daily_counts_df = trip_streams.stream_daily_counts(spark, warehouse)
    assert [count for _, count in rows(daily_counts_df)] == [1, 8, 1]
    assert list_data_files(warehouse / "trips.parquet") == files_before
    for trips_df in (
        InputTables(spark, warehouse).trips(),
        Warehouse(spark, warehouse).load("trips"),
        read_month_files(spark, str(warehouse / "trips.parquet")),
    ):
        assert rows(trips_df.groupBy("file_month").count()) == [
            (202403, 1),
            (202404, 8),
            (202405, 1),
        ]


def test_stream_reading_its_own_trip_store_does_not_duplicate_trips(
    spark, data, warehouse
):
    trip_store.trip_month_load(
        spark, data(trips=[trip("2024-03-16")]), warehouse_dir=warehouse
    )
    for _ in range(2):
        counts_df = trip_streams.stream_daily_counts(
            spark, warehouse, warehouse_dir=warehouse
        )
    assert (
        rows(counts_df, "trip_count") == [(1,)]
        and InputTables(spark, warehouse).trips().count() == 1
    )


@pytest.mark.parametrize("afresh", [True, False])
def test_backfill_completes_partially_loaded_month(spark, data, warehouse, afresh):
    march_response = make_response(1, "2024-03-01", [1.0] * 31)
    data_dir = data(trips=[trip("2024-03-05")], weather_series=[march_response])
    job_kwargs = {"spark": spark, "data_dir": data_dir, "warehouse_dir": warehouse}
    first_date = day("2024-03-01")
    catch_up_df = trip_weather.nightly_catch_up(
        **job_kwargs, first_date=first_date, last_date=day("2024-03-10")
    )
    assert rows(catch_up_df, "trip_count") == [(None,)] * 9 + [(1,)]
    assert not list_data_files(warehouse / "monthly_tripcount_weather.parquet")
    assert (
        trip_weather.monthly_tripcount_weather(
            **job_kwargs, run_date=day("2024-04-01")
        ).count()
        == 10
    )

    weather.daily_weather_backfill(
        **job_kwargs, first_date=first_date, last_date=day("2024-03-31")
    )
    backfill = partial(
        trip_weather.monthly_tripcount_weather_backfill, run_date=day("2024-04-02")
    )
    assert backfill(**job_kwargs, rebuild=afresh).count() == 31
    files_before = list_data_files(warehouse)
    assert (
        backfill(**job_kwargs, rebuild=False).count() == 31
        and list_data_files(warehouse) == files_before
    )


def test_batch_weather_upsert_preserves_history_after_streaming_upsert(
    spark, awkward_data, warehouse
):
    streamed_rows = rows(
        stream_weather_upsert(spark, awkward_data, warehouse_dir=warehouse)
    )
    after_stream_df = weather.weather_upsert(
        spark, awkward_data, warehouse_dir=warehouse
    )
    batch_only_df = weather.weather_upsert(spark, awkward_data)
    assert rows(after_stream_df.drop("change")) == rows(batch_only_df.drop("change"))
    assert ("kept",) in rows(after_stream_df, "change")
    assert (
        rows(stream_weather_upsert(spark, awkward_data, warehouse_dir=warehouse))
        == streamed_rows
    )


def test_warehouse_rebuild_loads_each_month_from_highest_priority_source(
    spark, data, warehouse, stop_after_writes
):
    dates = ["2009-01-31", "2024-01-31", "2024-02-29", "2024-03-31"]
    data_dir = data(
        trips=[trip("2024-01-31"), trip("2024-02-29")],
        trip_deliveries=[
            *[trip("2024-01-31 09:00", delivery_no=1)] * 3,
            *[trip(f"2024-0{month}-28", delivery_no=2) for month in (1, 2, 3)],
        ],
        trips_legacy=[
            {"file_month": 200901, "trip_pickup_datetime": "2009-01-30 07:30:00"},
            *[{"file_month": 202402, "trip_pickup_datetime": "2024-02-29 07:30:00"}]
            * 5,
        ],
        weather_series=[
            *[
                make_response(response_id, date, [1.0])
                for response_id, date in enumerate(dates)
            ],
            make_response(8, "2024-01-01", [2.0], location_id=2),
            make_response(9, "2024-01-02", [2.0], interval_s=60),
        ],
        daily_weather=[make_reading(1, "2024-02-01"), make_reading(2, "2024-02-29")],
    )
    job_kwargs = {"spark": spark, "data_dir": data_dir, "warehouse_dir": warehouse}
    with stop_after_writes(3):
        rebuild.warehouse_rebuild(**job_kwargs)
    rebuilt_df = rebuild.warehouse_rebuild(**job_kwargs)
    assert rows(rebuilt_df, "date", "source", "delivery_no", "trip_count") == [
        (day("2009-01-31"), "legacy", None, None),
        (day("2024-01-31"), "delivery", 1, 3),
        (day("2024-02-29"), "current", None, 1),
    ]
    store = Warehouse(spark, warehouse)
    rejected_deliveries = rows(
        store.load("refused_deliveries"), "file_month", "days_cut_off"
    )
    assert rejected_deliveries == [(202401, 3), (202402, 1), (202403, 3)]
    assert rows(store.load("weather_quarantine"), "response_id") == [(9,)]
    assert rows(reports.day_hourly_trip_count(**job_kwargs, date="20240131")) == [
        ("09:00", 3)
    ]
    february_df = trip_weather.monthly_tripcount_weather(
        **job_kwargs, run_date=day("2024-03-01")
    )
    assert rows(february_df, "trip_count", "precipitation_sum") == [
        (None, 5.0),
        (1, 1.0),
    ]
