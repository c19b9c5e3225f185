"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from mobility import cli
from mobility.jobs import JOBS
from tests.support import day, rows, trip


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: mobility {name}" in capsys.readouterr().out


def test_option_types_match_job_parameters(tmp_path):
    parse = cli.build_parser().parse_args
    backfill_args = parse(
        [
            "monthly_tripcount_weather_backfill",
            "data",
            "--run-date",
            "2024-05-06",
            "--rebuild",
        ]
    )
    assert (backfill_args.run_date, backfill_args.rebuild) == (day("2024-05-06"), True)
    assert parse(["route_fares_by_distance_cap", "data", "--caps", "2", "4"]).caps == [
        2,
        4,
    ]
    (tmp_path / "layout.json").write_text(json.dumps({"total_amount": "paid"}))
    load_args = parse(
        ["legacy_trip_load", "data", "--layout", str(tmp_path / "layout.json")]
    )
    assert load_args.layout == {"total_amount": "paid"}


def test_result_is_printed_or_written_to_output(spark, data, tmp_path, capsys):
    command = [
        "day_hourly_trip_count",
        data(trips=[trip("2024-02-01 07:30")]),
        "--date",
        "20240201",
    ]
    assert cli.main(command) == 0 and "07:00" in capsys.readouterr().out
    assert cli.main([*command, "--output", str(tmp_path / "result")]) == 0
    assert rows(pq.read_table(tmp_path / "result")) == [("07:00", 1)]


def test_written_report_preserves_title_and_status(spark, data, tmp_path):
    args = [
        "--date",
        "20240201",
        "--puid",
        "1",
        "--doid",
        "2",
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(["day_route_fare_report", data(), *args]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()
    [heading_file] = (tmp_path / "out" / "_heading").glob("part-*")
    status, title, note = map(
        json.loads(heading_file.read_text()).get, ["status", "title", "note"]
    )
    assert (status, title, note[:7]) == (
        "NO_DATA",
        "Average Fare For Each Hour",
        "No data",
    )


def test_scheduled_job_requires_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_weather_insert", "data"])
    assert "required: --target-date" in capsys.readouterr().err


def test_invalid_request_exits_with_error_message(spark, tmp_path, capsys):
    args = ["--date", "20240201", "--puid", "300", "--doid", "1"]
    assert cli.main(["day_route_fare_report", str(tmp_path), *args]) == 2
    assert (
        "ZONE_OUT_OF_RANGE: Zones are numbered from 1 to 265."
        in capsys.readouterr().err
    )
