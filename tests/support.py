"""Helpers for building small tables and comparing results."""

import contextlib
import datetime as dt
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from mobility import schemas
from mobility.sources.weather_csv import CSV_COLUMNS
from mobility.sql_specs import load_sql_spec, prepend_shared_definitions

NAN, INF = float("nan"), float("inf")

_LEGACY_SCHEMA = pa.schema(
    {
        "file_month": pa.int32(),
        "passenger_count": pa.int64(),
        **dict.fromkeys(["vendor_name", "payment_type"], pa.string()),
        **dict.fromkeys(["trip_pickup_datetime", "trip_dropoff_datetime"], pa.string()),
        **dict.fromkeys(
            ["trip_distance", "start_lon", "start_lat", "end_lon", "end_lat"],
            pa.float64(),
        ),
        **dict.fromkeys(
            ["fare_amt", "tip_amt", "tolls_amt", "total_amt"], pa.float64()
        ),
    }
)
_CSV_LINES_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "location_id": pa.int64(),
        **dict.fromkeys(CSV_COLUMNS, pa.string()),
    }
)
TABLE_SCHEMAS = {
    "trips": to_arrow_schema(schemas.TRIPS),
    "trip_deliveries": to_arrow_schema(schemas.TRIP_DELIVERIES),
    "trips_legacy": _LEGACY_SCHEMA,
    "zones": to_arrow_schema(schemas.ZONES),
    "requests": to_arrow_schema(schemas.REQUESTS),
    "weather_series": to_arrow_schema(schemas.WEATHER_SERIES),
    "weather_csv": _CSV_LINES_SCHEMA,
    "daily_weather": to_arrow_schema(schemas.DAILY_WEATHER),
    "location_weather": to_arrow_schema(schemas.LOCATION_WEATHER),
}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(pickup, total=10.0, route=(1, 2), miles=1.0, **others) -> dict:
    """Build a trip row. ``file_month`` defaults to the pickup month."""
    pickup_time = moment(pickup) if isinstance(pickup, str) else pickup
    return {
        "file_month": pickup_time and pickup_time.year * 100 + pickup_time.month,
        "tpep_pickup_datetime": pickup_time,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "trip_distance": miles,
        "total_amount": total,
        **others,
    }


def make_request(
    request_id,
    date,
    puid=None,
    doid=None,
    max_distance=None,
    received_at="2024-08-01 12:00",
) -> dict:
    return {
        "request_id": request_id,
        "received_at": (
            moment(received_at) if isinstance(received_at, str) else received_at
        ),
        "date": date,
        "puid": puid,
        "doid": doid,
        "max_distance": max_distance,
    }


def make_reading(load_seq, date, value=5.0, **others) -> dict:
    """Build a weather row with every variable set to ``value`` unless overridden by keyword."""
    date = day(date) if isinstance(date, str) else date
    return {
        "load_seq": load_seq,
        "date": date,
        **dict.fromkeys(schemas.WEATHER_VARIABLES, value),
        **others,
    }


def make_response(
    response_id, first_day, values, fetched="2024-08-01 02:00", **others
) -> dict:
    """Build a valid city weather response with ``values`` for all nine variables."""
    first_day = day(first_day) if isinstance(first_day, str) else first_day
    offset = others.get("utc_offset_s")
    start = (first_day - day("1970-01-01")).days * 86400 - (
        -14400 if offset is None else offset
    )
    return {
        "response_id": response_id,
        "location_id": 1,
        "fetched_at": moment(fetched) if isinstance(fetched, str) else fetched,
        "start_epoch": start,
        "end_epoch": start + 86400 * len(values),
        "interval_s": 86400,
        "variables": [list(values)] * len(schemas.WEATHER_VARIABLES),
        **others,
    }


def write_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table]), path)


def write_month_file(
    path, pickups: list[str], without: str | None = None, **overrides: list
) -> None:
    """Write a minimal monthly trip file in the published format.

    The file has mixed-case column names, 32-bit integers and no ``file_month`` column.
    """
    columns = {
        "TPEP_PICKUP_DATETIME": pa.array([moment(pickup) for pickup in pickups]),
        "PULocationID": pa.array([1] * len(pickups), pa.int32()),
        "DOLocationID": pa.array([None] * len(pickups), pa.int32()),
        "Trip_Distance": [1.0] * len(pickups),
        "total_amount": [10.0] * len(pickups),
        **overrides,
    }
    columns.pop(without, None)
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write the given tables to ``data_dir``, creating any missing tables as empty."""
    for table in TABLE_SCHEMAS:
        path = data_dir / f"{table}.parquet"
        if table in rows or not path.exists():
            write_file(path, table, rows.get(table, []))
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    query = prepend_shared_definitions(query)
    with duckdb.connect() as conn:
        for table in [name for name in TABLE_SCHEMAS if name in query]:
            path = Path(data_dir) / f"{table}.parquet"
            conn.register(table, pq.read_table(path))
            # Materialize the table: filters in an Arrow scan don't follow SQL NaN semantics.
            conn.execute(f"CREATE TABLE loaded AS FROM {table}")
            conn.unregister(table)
            conn.execute(f"ALTER TABLE loaded RENAME TO {table}")
        return conn.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: list[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_spec(job, result: DataFrame, data_dir: str) -> None:
    actual = result.toArrow()
    expected = query_duckdb(data_dir, load_sql_spec(job.__name__))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(rows(actual), rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_records(df: DataFrame) -> int:
    """Execute a query and return the total shuffle records written by its exchanges."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        count = metric.get().value() if metric.isDefined() else 0
        return count + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def list_data_files(directory: Path) -> set[str]:
    """List Parquet part files recursively. File names change on every rewrite."""
    return {
        str(path.relative_to(directory)) for path in directory.rglob("part-*.parquet")
    }


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return (a != a and b != b) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
