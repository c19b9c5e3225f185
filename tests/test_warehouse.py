"""Tests for partitioned tables: partition overwrite, failed writes and safe deletion."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import IntegerType

from mobility.schemas import schema
from mobility.sources.files import Folder, ScratchFolder
from mobility.sources.warehouse import RETIRED_MARKER, Warehouse
from tests.support import list_data_files, rows

TABLE_SCHEMA = schema(month=IntegerType(), value=IntegerType())


def values(spark, *pairs):
    return spark.sql(f"VALUES {', '.join(map(str, pairs))}").toDF(*TABLE_SCHEMA.names)


def create_populated_table(spark, root=None):
    table = Warehouse(spark, root).table("numbers", TABLE_SCHEMA, "month")
    table.replace(values(spark, (1, 10), (2, 20), (3, 30)))
    return table


def test_replace_overwrites_only_partitions_present_in_input(spark):
    table = create_populated_table(spark)
    partition_dir = Path(table.folder.local_path()) / "month=1"
    files_before = list_data_files(partition_dir)
    table.replace(values(spark, (2, 21), (4, 40)))
    assert files_before and list_data_files(partition_dir) == files_before
    assert rows(table.read()) == [(1, 10), (2, 21), (3, 30), (4, 40)]


def test_replace_drops_covered_partitions_without_new_rows(spark, warehouse):
    table = create_populated_table(spark, warehouse)
    table.replace(values(spark, (2, 21)), covering=[1, 2, 9])
    assert rows(table.read()) == [(2, 21), (3, 30)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = create_populated_table(spark, warehouse)
    files_before = list_data_files(warehouse)
    value = when(col("id") < 999, col("id")).otherwise(raise_error(lit("disk full")))
    failing_df = spark.range(1000).select(
        (col("id") % 4).alias("month"), value.alias("value")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df, covering=[1, 2, 3], rebalance=False)
    assert (
        rows(table.read()) == [(1, 10), (2, 20), (3, 30)]
        and list_data_files(warehouse) >= files_before
    )


def test_unpartitioned_input_table_is_rejected_as_warehouse_table(spark, data):
    with pytest.raises(ValueError, match="without partitions"):
        Warehouse(spark, data()).table("trips", TABLE_SCHEMA, "month")


def test_drop_soft_deletes_partitions_in_caller_owned_warehouse(spark, warehouse):
    table = create_populated_table(spark, warehouse)
    files_before = list_data_files(warehouse)
    table.drop([1])
    assert (table.partitions(), table.retired()) == ([2, 3], [1])
    assert (
        rows(table.read()) == [(2, 20), (3, 30)]
        and list_data_files(warehouse) == files_before
    )

    table.add_missing(values(spark, (1, 11), (2, 21), (4, 40)))
    assert rows(table.read()) == [(2, 20), (3, 30), (4, 40)]
    table.replace(values(spark, (1, 12)))
    assert rows(table.read([1])) == [(1, 12)] and table.retired() == []


def test_drop_deletes_files_in_scratch_warehouse(spark):
    table = create_populated_table(spark)
    table_dir = Path(table.folder.local_path())
    (table_dir / "month=2" / RETIRED_MARKER).touch()
    assert table.partitions() == [1, 3]
    table.drop([1, 2])
    assert [path.name for path in table_dir.glob("month=*")] == ["month=3"]


def test_scratch_folder_rejects_deletes_outside_its_root(spark, tmp_path):
    scratch = ScratchFolder(spark)
    for external_folder in (
        Folder(spark, tmp_path),
        scratch / "../other",
        Folder(spark, f"{scratch.path}-2/table"),
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            scratch.remove(external_folder)
    assert tmp_path.exists()
