"""Tests that every job with a SQL specification returns exactly the specified result."""

from functools import partial

import pytest

from mobility.jobs import EXAMPLES, JOBS
from mobility.session import run_concurrently
from mobility.sources.warehouse import Warehouse
from mobility.sources.weather_csv import write_csv
from mobility.sql_specs import load_sql_spec
from tests.support import assert_matches_sql_spec

RUNNABLE_JOBS = JOBS | EXAMPLES


def check(spark, name: str, data_dir: str) -> None:
    job, options = RUNNABLE_JOBS[name], {}
    if name == "weather_csv_load":
        lines_df = spark.read.parquet(f"{data_dir}/weather_csv.parquet")
        options = {
            "csv_dir": write_csv(lines_df, Warehouse(spark), "weather"),
            "multiline": True,
        }
    assert_matches_sql_spec(job, job(spark, data_dir, **options), data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if load_sql_spec(name)])
def test_job_matches_sql_spec(spark, sample_data, awkward_data, empty_data, name):
    data_dirs = (sample_data, awkward_data, empty_data)
    run_concurrently(
        spark, *[partial(check, spark, name, data_dir) for data_dir in data_dirs]
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 3000], ids=["no broadcast", "hot keys only"]
)
def test_large_data_plans_match_sql_spec(
    spark, awkward_data, as_if_large, broadcast_bytes
):
    as_if_large(broadcast_bytes)
    job_names = [
        "answer_requests",
        "request_hourly_fares",
        "request_fallback_day",
        "weather_revision_history",
        "trips_with_weather",
        "legacy_trip_load",
        "route_fare_outliers",
        "refund_netted_fares",
    ]
    run_concurrently(
        spark, *[partial(check, spark, name, awkward_data) for name in job_names]
    )


@pytest.mark.parametrize(
    "name", ["request_validation", "weather_csv_load", "weather_series_validation"]
)
def test_parsing_matches_sql_spec_with_ansi_mode_disabled(
    spark, awkward_data, settings, name
):
    settings("spark.sql.ansi.enabled", "false")
    check(spark, name, awkward_data)
