"""Readers for monthly trip files, with validation on read."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    translate,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from mobility.schemas import SOURCE_FILE, TRIPS
from mobility.session import derive_sorting_session
from mobility.sources.files import Folder
from mobility.sources.warehouse import exclude_retired_partitions

# Columns required for reporting, mapped to sentinel defaults. Spark fills a column missing from a
# file with its default value, so a sentinel distinguishes a missing column from a null. This
# validates every file during the scan, without a separate pass over the footers.
_REQUIRED_COLUMNS = {
    "tpep_pickup_datetime": "TIMESTAMP_NTZ'0001-02-03 04:05:06.070809'",
    "trip_distance": "-1.234567E300D",
    "pulocationid": "-9123456789123456789L",
    "dolocationid": "-9123456789123456789L",
    "total_amount": "-1.234567E300D",
}
_MONTH_IN_FILE_NAME = r"(?:^|[^0-9])([0-9]{4}-?(?:0[1-9]|1[0-2]))\.parquet$"


def read_month_files(
    spark: SparkSession, landing_dir: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read trips from ``landing_dir`` with the declared schema, ignoring column name case.

    The month comes from the ``file_month`` column or partition, falling back to the file name
    suffix, as in ``trips_2024-03.parquet`` or ``202403.parquet``. Missing optional columns are
    null, and ``column_types`` gives the SQL type of optional columns stored with a different type.
    Validation is lazy: an action fails and reports the file if it is unreadable, has no month or
    lacks a required column. Each row includes ``SOURCE_FILE``, and input splits are small enough
    for a task to sort when writing to the trip store.
    """
    type_overrides = {
        name.lower(): DataType.fromDDL(ddl)
        for name, ddl in (column_types or {}).items()
    }
    if invalid_columns := set(type_overrides) - (
        set(TRIPS.names) - set(_REQUIRED_COLUMNS)
    ):
        raise ValueError(
            f"only optional trip columns can have another type, not {sorted(invalid_columns)}"
        )
    schema = StructType([_with_stored_type(field, type_overrides) for field in TRIPS])
    reader = derive_sorting_session(spark).read.schema(schema)
    reader = reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)

    columns = {field.name: col(field.name).cast(field.dataType) for field in TRIPS}
    month_from_name = translate(
        regexp_extract("_metadata.file_name", _MONTH_IN_FILE_NAME, 1), "-", ""
    )
    columns["file_month"] = coalesce(
        columns["file_month"],
        month_from_name.try_cast("int"),
        _file_error("names no month"),
    )
    for name, sentinel in _REQUIRED_COLUMNS.items():
        missing_check = when(
            col(name) == F.expr(sentinel), _file_error(f"lacks the column {name}")
        )
        columns[name] = missing_check.otherwise(col(name))
    trips = reader.parquet(landing_dir).select(
        [expr.alias(name) for name, expr in columns.items()]
    )
    return exclude_retired_partitions(with_source_file(trips), landing_dir)


def month_file_name(month: int) -> str:
    """Return the published file name for a ``yyyymm`` month."""
    return f"trips_{month // 100:04}-{month % 100:02}.parquet"


def read_month_file(
    spark: SparkSession, path: str, month: int, sourced: bool = False
) -> DataFrame:
    """Read one monthly file, using ``month`` if it has no ``file_month`` column.

    Supports predicate pushdown. Fails fast if the file is unreadable or lacks a required column.
    """
    file_columns = Folder(spark, path).parquet_columns() or set()
    if missing_columns := sorted(_REQUIRED_COLUMNS.keys() - file_columns):
        raise ValueError(f"month file {path} lacks the columns {missing_columns}")
    trips = _scan(spark, [path], sourced)
    return (
        trips
        if "file_month" in file_columns
        else trips.withColumn("file_month", lit(month))
    )


def read_trips(spark: SparkSession, path: str, sourced: bool = False) -> DataFrame:
    """Read trips for reporting from a trip table, a trip store or a directory of monthly files.

    Unlike with ``read_month_files``, filters prune files and row groups. Files with no month in
    either a column or the file name are rejected. ``sourced`` adds the ``SOURCE_FILE`` column.
    """
    folder = Folder(spark, path)
    files = [folder.path]
    if folder.glob("*[0-9][0-9][0-9][0-9]{,-}[01][0-9].parquet"):
        files = [f"{folder.path}/{name}" for name in folder.glob("[!._]*")]
    month_matches = {file: re.search(_MONTH_IN_FILE_NAME, file) for file in files}
    dfs = [
        read_month_file(spark, file, int(match[1].replace("-", "")), sourced)
        for file, match in month_matches.items()
        if match
    ]
    if unmatched_files := [file for file, match in month_matches.items() if not match]:
        dfs.append(
            exclude_retired_partitions(_scan(spark, unmatched_files, sourced), path)
        )
        _require_month_column(spark, unmatched_files)
    return reduce(DataFrame.unionByName, dfs)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a column with each row's source file path."""
    return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def _scan(spark: SparkSession, paths: list[str], sourced: bool) -> DataFrame:
    trips = spark.read.schema(TRIPS).parquet(*paths)
    if trips.columns != TRIPS.names:
        trips = trips.selectExpr(*TRIPS.names)
    return with_source_file(trips) if sourced else trips


def _require_month_column(spark: SparkSession, paths: list[str]) -> None:
    for folder in (Folder(spark, path) for path in paths):
        columns = None if folder.glob("file_month=*") else folder.parquet_columns()
        if columns is not None and "file_month" not in columns:
            raise ValueError(
                f"{folder.path} has no file_month column, and its name gives no month"
            )


def _with_stored_type(
    field: StructField, type_overrides: Mapping[str, DataType]
) -> StructField:
    sentinel = _REQUIRED_COLUMNS.get(field.name)
    metadata = {"EXISTS_DEFAULT": sentinel} if sentinel else None
    return StructField(
        field.name, type_overrides.get(field.name, field.dataType), metadata=metadata
    )


def _file_error(reason: str) -> Column:
    return raise_error(format_string(f"month file %s {reason}", "_metadata.file_path"))
