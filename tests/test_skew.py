"""Tests that hot keys and large window partitions are split across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from mobility.operators import joins, ordering
from tests.support import get_query_plan, rows


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed rows: a third with key 7, a third with a null key, the rest across 100 keys."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 100 END")
    return spark.range(6000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark) -> DataFrame:
    """Return a lookup table with 80 keys and two rows per key."""
    return spark.range(160).selectExpr("id div 2 AS key", "id AS value")


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_avoids_skew_when_lookup_is_too_large_to_broadcast(
    skewed, lookup, as_if_large, how
):
    as_if_large(broadcast_bytes=200, group_limit=100)
    baseline_df = skewed.join(lookup, "key", how)
    joined_df = joins.look_up(skewed, lookup, ["key"], how, matches_per_key=2)
    assert rows(joined_df) == rows(baseline_df)
    assert (
        get_largest_task_share(joined_df)
        < 0.15
        < 0.4
        < get_largest_task_share(baseline_df)
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed, lookup):
    plan = get_query_plan(joins.look_up(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "content", ["repeat('x', 2000)", "array_repeat(struct(id), 200)"]
)
def test_broadcast_size_estimate_includes_strings_and_arrays(
    spark, skewed, as_if_large, content
):
    as_if_large(broadcast_bytes=1000)
    narrow_df = spark.range(1).selectExpr("id AS key")
    wide_df = spark.range(1).selectExpr("id AS key", f"{content} AS content")
    assert "Broadcast" in get_query_plan(
        skewed.join(joins.broadcast_if_small(narrow_df), "key")
    )
    assert "Broadcast" not in get_query_plan(
        skewed.join(joins.broadcast_if_small(wide_df), "key")
    )


def test_running_totals_carry_over_between_chunks(skewed, as_if_large):
    as_if_large()
    amounts_df = skewed.fillna(7).withColumn(
        "amount", expr("if(id % 5 = 4 AND id > 2000, id, NULL)")
    )
    args = (amounts_df, ["key"], ["id"], ["amount"])
    chunked_df = ordering.chunked_running_totals(*args)
    assert rows(chunked_df, *amounts_df.columns) == rows(ordering.running_totals(*args))


def test_global_lag_crosses_chunk_boundaries(skewed, as_if_large):
    as_if_large()
    lagged_df = ordering.with_global_lag(skewed, ["id"], "id", "previous")
    assert rows(lagged_df, "id", "previous") == list(enumerate([None, *range(5999)]))
