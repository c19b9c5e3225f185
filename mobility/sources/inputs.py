"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mobility import schemas
from mobility.session import derive_sorting_session
from mobility.sources.files import Folder
from mobility.sources.month_files import read_trips, with_source_file
from mobility.sources.warehouse import PartitionedTable, exclude_retired_partitions


class InputTables:
    """Reads input tables with their declared schemas. Column names are case-insensitive.

    ``path_overrides`` maps table names to paths for tables stored outside ``data_dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **path_overrides: str | None
    ):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._elsewhere = path_overrides

    def for_storing(self) -> InputTables:
        """Return a copy whose input splits are small enough to sort during a partitioned write."""
        return InputTables(
            derive_sorting_session(self.spark), self._data_dir, **self._elsewhere
        )

    def path(self, table: str) -> str:
        return str(self._elsewhere.get(table) or f"{self._data_dir}/{table}.parquet")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read only the columns in ``schema``, dropping any extra partition columns."""
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return exclude_retired_partitions(df, self.path(table)).selectExpr(
            *schema.names
        )

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def trips(self) -> DataFrame:
        """Read trips from plain Parquet, monthly files or a trip store, skipping retired months."""
        return read_trips(self.spark, self.path("trips"))

    def sourced_trips(self) -> DataFrame:
        """Read trips with the source file column that the trip store records."""
        return read_trips(
            derive_sorting_session(self.spark), self.path("trips"), sourced=True
        )

    def trip_versions(self, months: Iterable[int]) -> dict[int, str]:
        """Return a version string per month that changes whenever its trips may have changed."""
        folder = Folder(self.spark, self.path("trips"))
        if not folder.glob("file_month=*"):
            return dict.fromkeys(months, folder.version())
        stored_months = PartitionedTable(
            folder, schemas.TRIPS, ["file_month"]
        ).partitions()
        return {
            month: (
                (folder / f"file_month={month}").version()
                if month in stored_months
                else "none"
            )
            for month in months
        }

    def trip_deliveries(self) -> DataFrame:
        return self.read("trip_deliveries", schemas.TRIP_DELIVERIES)

    def sourced_deliveries(self) -> DataFrame:
        return with_source_file(self.for_storing().trip_deliveries())

    def trips_legacy(self) -> DataFrame:
        """Read legacy monthly files, which use a column mapping instead of a declared schema."""
        return self.spark.read.parquet(self.path("trips_legacy"))

    def zones(self) -> DataFrame:
        return self.read("zones", schemas.ZONES)

    def requests(self) -> DataFrame:
        return self.read("requests", schemas.REQUESTS)

    def weather_series(self) -> DataFrame:
        return self.read("weather_series", schemas.WEATHER_SERIES)

    def daily_weather(self) -> DataFrame:
        return self.read("daily_weather", schemas.DAILY_WEATHER)

    def location_weather(self) -> DataFrame:
        return self.read("location_weather", schemas.LOCATION_WEATHER)
