"""Shared streaming utilities: file sources and queries that process all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import IntegerType, StructType

from mobility.schemas import schema
from mobility.session import derive_session, materialize, materialize_and_observe
from mobility.sources.files import Folder
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import (
    PartitionedTable,
    Warehouse,
    exclude_retired_partitions,
)

# The first run splits its backlog into this many batches, or more if they exceed the file limit.
_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000

# Running totals are keyed by calendar period and zone, so state stays small at any data volume.
_MAX_STATE_PARTITIONS = 64


class StreamJob:
    """The session, sources, tables and checkpoints for one run of a streaming job."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse_dir: str | None):
        self.spark = spark
        self.inputs = InputTables(spark, data_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)

    @classmethod
    def with_state(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> StreamJob:
        """Create a job that keeps running totals in Spark's state store.

        Spark opens one state store per shuffle partition for the life of the checkpoint, so the
        partition count is sized for the state rather than the cluster's largest batch job.
        """
        num_partitions = min(
            spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS
        )
        session = derive_session(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        return cls(session, data_dir, warehouse_dir)

    def feed(
        self, table: str, source_schema: StructType, landing_dir: str | None
    ) -> DataFrame:
        """Stream Parquet files from ``landing_dir``, defaulting to the input table's path."""
        path = str(landing_dir or self.inputs.path(table))
        num_files = len(
            self.spark.read.schema(source_schema).parquet(path).inputFiles()
        )
        reader = self.spark.readStream.schema(source_schema).options(
            maxFilesPerTrigger=min(
                math.ceil(num_files / _BATCHES) or 1, _MAX_FILES_PER_BATCH
            ),
            # By default Spark ignores a file that is a week older than the newest one it has seen.
            maxFileAge="36500d",
        )
        if Folder(self.spark, path).is_file():
            # Spark can only stream a single file if its path is a glob pattern.
            return reader.parquet(f"{path[:-1]}[{path[-1]}]")
        return exclude_retired_partitions(reader.parquet(path), path)

    def run(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` on every pending micro-batch, then stop the query."""
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option(
                "checkpointLocation", (self.warehouse.root / f"checkpoints/{name}").path
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, name: str, totals: DataFrame, partition_col: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a table and return the table's contents.

        Each batch holds the full totals for the keys that changed, so the write is idempotent.
        """
        table = self.warehouse.table(name, totals.schema, partition_col)

        def upsert_batch(updates: DataFrame, _: int) -> None:
            table.upsert(materialize(updates), keys)

        self.run(name, totals, upsert_batch, mode="update")
        return table.read()

    def batch_log(
        self,
        name: str,
        table_schema: StructType,
        *partition_by: str,
        **layout: Sequence[str],
    ) -> PartitionedTable:
        """Open a table partitioned by batch ID, so a replayed batch overwrites its own output."""
        table_schema = schema_with_batch_id(table_schema)
        return self.warehouse.table(
            name, table_schema, *partition_by, "batch_id", **layout
        )

    def running_counts(self, name: str, counts: DataFrame) -> RunningCounts:
        """Open a running totals table for ``counts``, a ``trip_count`` by month and other keys."""
        return RunningCounts(
            self.warehouse.table(
                name, schema_with_batch_id(counts.schema), "file_month"
            )
        )


@dataclass(frozen=True)
class RunningCounts:
    """Running totals that record the last applied batch ID to make replays idempotent."""

    table: PartitionedTable

    def add(self, counts: DataFrame, batch_id: int) -> None:
        counts, metrics = materialize_and_observe(
            counts, months=collect_set("file_month")
        )
        keys = counts.drop("trip_count").columns
        # A stored total that already includes this batch is at least the batch's count, so
        # taking the max avoids double counting on replay.
        totals = (
            self.table.read(metrics["months"])
            .unionByName(add_batch_id(counts, batch_id))
            .repartition("file_month")
            .groupBy(*keys, "batch_id")
            .agg(F.max("trip_count").alias("trip_count"))
            .groupBy(*keys)
            .agg(
                F.sum("trip_count").alias("trip_count"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        self.table.replace(totals, rebalance=False)

    def read(self) -> DataFrame:
        return self.table.read().drop("file_month", "batch_id")


def schema_with_batch_id(base_schema: StructType) -> StructType:
    return schema(base_schema, batch_id=IntegerType())


def add_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id))
