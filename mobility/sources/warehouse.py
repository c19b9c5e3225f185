"""The Parquet warehouse that stores job results.

Partitioned tables are written with Spark's dynamic partition overwrite. New files go to a staging
directory and are committed partition by partition once the whole job has succeeded. A failed job
therefore leaves the table unchanged, and a job can read the partitions that it overwrites. Each
table assumes a single writer at a time.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mobility.sources.files import Folder, ScratchFolder

log = logging.getLogger(__name__)

# An empty marker file with this name retires (soft-deletes) its partition.
RETIRED_MARKER = "_RETIRED"


def exclude_retired_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Filter out rows in the retired partitions of ``path``. Every reader applies this filter."""
    retired_values = defaultdict(list)
    for marker in Folder(rows.sparkSession, path).glob(f"*=*/{RETIRED_MARKER}"):
        key, _, value = marker.split("/")[0].partition("=")
        retired_values[key].append(int(value))
    for key, values in retired_values.items():
        rows = rows.filter(~col(key).isin(values))
    return rows


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table that is updated by partition, usually one partition per month.

    The first partition column must be a non-null, low-cardinality integer, such as a month or
    batch ID, because its values are handled as Python lists on the driver.

    Write methods accept ``rebalance``, which evens out file sizes and splits large partitions
    across tasks, using the ``spread_by`` columns if given. This requires a shuffle, so disable it
    for trip-level data and read that with a session from ``derive_sorting_session`` instead.
    Rows within each file are sorted by ``sort_by``.
    """

    folder: Folder
    schema: StructType
    partition_by: Sequence[str]
    spread_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    scratch: ScratchFolder | None = None

    @property
    def key(self) -> str:
        return self.partition_by[0]

    def partitions(self) -> list[int]:
        """Return the active partition values in ascending order, using only directory listings."""
        return sorted(self._listed().difference(self.retired()))

    def retired(self) -> list[int]:
        """Return the partitions that were dropped but whose files have not been purged."""
        return sorted(self._listed(f"/{RETIRED_MARKER}"))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values in ``rows``, in ascending order."""
        return sorted(row[0] for row in rows.select(self.key).distinct().collect())

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current table, optionally filtered to the given partitions."""
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        df = exclude_retired_partitions(df, self.folder.path)
        if partitions is not None:
            df = df.filter(col(self.key).isin(list(partitions)))
        return (
            df if df.columns == self.schema.names else df.selectExpr(*self.schema.names)
        )

    def replace(
        self, rows: DataFrame, covering: Iterable[int] = (), *, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        ``covering`` lists the partitions this write is meant to replace. Any of them that receive
        no rows are dropped, so no stale data remains.
        """
        covering = set(covering)
        existing_partitions = covering and covering.intersection(self.partitions())
        # File names include the write job ID, so an unchanged name means an untouched partition.
        old_file_names = {
            value: self._partition(value).any_file_name()
            for value in existing_partitions
        }
        self._write(rows, "overwrite", rebalance)
        for value, name in old_file_names.items():
            if self._partition(value).any_file_name() == name:
                self.drop([value])

    def rebuild(
        self, rows: DataFrame, source: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Replace every partition present in ``source`` with the ``rows`` derived from it."""
        covering = self.partitions_of(source) if self.partitions() else ()
        self.replace(rows, covering, rebalance=rebalance)

    def refresh(self, rows: DataFrame, versions: Mapping[int, str]) -> None:
        """Overwrite the partitions that were not built from the given source version."""
        markers = {value: f"_FROM_{version}" for value, version in versions.items()}
        stale = [
            value
            for value in markers
            if not self._partition(value).glob(markers[value])
        ]
        if stale:
            self.replace(
                rows.filter(col(self.key).isin(stale)), covering=stale, rebalance=False
            )
        for value in stale:
            self._partition(value).mark(markers[value])

    def add_missing(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Write only the partitions of ``rows`` that are neither already stored nor retired."""
        known_partitions = sorted(self._listed())
        self._write(
            rows.filter(~col(self.key).isin(known_partitions)), "overwrite", rebalance
        )

    def append(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        self._write(rows, "append", rebalance)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], touched: Sequence[int] | None = None
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same non-null ``keys``.

        Only partitions that receive rows are rewritten; pass them as ``touched`` if they are
        already known. ``rows`` is evaluated more than once.
        """
        if touched := self.partitions_of(rows) if touched is None else touched:
            unchanged_df = self.read(touched).join(rows, list(keys), "left_anti")
            self.replace(unchanged_df.unionByName(rows.selectExpr(*self.schema.names)))

    def drop(self, partitions: Iterable[int]) -> None:
        """Drop partitions from the table.

        A marker file retires each partition atomically, so readers never see a partial delete. In
        a scratch warehouse, this run owns the files and deletes them too. In a caller-supplied
        directory, they are left for the owner to purge; ``retired`` lists those partitions.
        """
        for value in sorted(self._listed().intersection(partitions)):
            partition = self._partition(value)
            if partition.mark(RETIRED_MARKER):
                log.info("retired %s", partition.path)
            if self.scratch:
                self.scratch.remove(partition)

    def _partition(self, value: int) -> Folder:
        return self.folder / f"{self.key}={value}"

    def _listed(self, suffix: str = "") -> set[int]:
        matches = self.folder.glob(f"{self.key}=*{suffix}")
        return {int(match.split("/")[0].partition("=")[2]) for match in matches}

    def _write(self, rows: DataFrame, mode: str, rebalance: bool) -> None:
        rows = rows.to(self.schema)
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by, *self.spread_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.folder.path)


class Warehouse:
    """A collection of named tables under one root directory.

    Tables use the same ``<name>.parquet`` layout as the input tables, so one job's warehouse can
    be another job's data directory. If no root is given, a new scratch folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._scratch = None if root else ScratchFolder(spark)
        self.root = self._scratch or Folder(spark, root)

    def table(
        self, name: str, schema: StructType, *partition_by: str, **layout: Sequence[str]
    ) -> PartitionedTable:
        """Open a partitioned table, creating an empty one if it does not exist.

        ``layout`` accepts the ``spread_by`` and ``sort_by`` options.
        """
        folder = self._folder(name)
        if folder.is_file() or folder.glob("*.parquet"):
            raise ValueError(
                f"{folder.path} holds a table without partitions; it is left as it is"
            )
        folder.create()
        return PartitionedTable(
            folder, schema.toNullable(), partition_by, scratch=self._scratch, **layout
        )

    def has_partitions(self, name: str) -> bool:
        """Return whether the named table has partition directories, without creating it."""
        return bool(self._folder(name).glob("*=*"))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows`` and read it back.

        Use this only for results recomputed on every run, since a failed write loses the table.
        """
        path = self._folder(name).path
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def load(self, name: str) -> DataFrame:
        """Read a table that was stored in this run or an earlier one."""
        path = self._folder(name).path
        return exclude_retired_partitions(self.spark.read.parquet(path), path)

    def save_months(
        self, name: str, rows: DataFrame, source: DataFrame, *, rebalance: bool = True
    ) -> DataFrame:
        """Write the ``rows`` derived from ``source`` by ``file_month`` and read the table back."""
        table = self.table(name, rows.schema, "file_month")
        table.rebuild(rows, source, rebalance=rebalance)
        return table.read()

    def _folder(self, name: str) -> Folder:
        return self.root / f"{name}.parquet"
