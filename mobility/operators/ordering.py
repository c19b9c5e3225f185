"""Window computations over groups that are too large for a single task.

Spark processes each window partition in one task. Here a large group is range-partitioned into
consecutive chunks, the window runs within each chunk, and one summary row per chunk carries
state forward to the following chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    max_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from mobility.session import materialize

# Maximum number of rows per group to process in a single task.
GROUP_LIMIT = 1_000_000


def has_oversized_group(
    rows: DataFrame, keys: Sequence[str], max_row_count: int
) -> bool:
    """Check whether any group exceeds ``GROUP_LIMIT``. Skip the scan if ``max_row_count`` is within it."""
    return (
        max_row_count > GROUP_LIMIT and not find_oversized_groups(rows, keys).isEmpty()
    )


def find_oversized_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have more than ``GROUP_LIMIT`` rows, with their ``count``."""
    return rows.groupBy(*keys).count().filter(col("count") > GROUP_LIMIT)


def assign_range_chunks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into similarly sized chunks and add an increasing ``chunk`` ID.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("chunk", spark_partition_id())
    )


def with_global_lag(
    rows: DataFrame, order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``name``. ``order`` must be unique across all rows."""
    rows = assign_range_chunks(rows, order)
    # One entry per chunk, so both the list and the broadcast are bounded.
    boundary_values = (
        rows.groupBy("chunk")
        .agg(max_by(value_col, struct(*order)).alias("last"))
        .agg(sort_array(collect_list(struct("chunk", "last"))).alias("endings"))
        .select("endings", posexplode("endings.chunk").alias("place", "chunk"))
        .select("chunk", get("endings.last", col("place") - 1).alias("carried"))
    )
    chunk_window = Window.partitionBy("chunk").orderBy(*order)
    first_row_lag = when(row_number().over(chunk_window) == 1, col("carried"))
    return (
        rows.join(broadcast(boundary_values), "chunk")
        .withColumn(name, first_row_lag.otherwise(lag(value_col).over(chunk_window)))
        .drop("chunk", "carried")
    )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its cumulative sum within the group, including the current row.

    ``order`` must be unique within a group. A total is null until the first non-null value.
    """
    cumulative_window = _ordered_window(keys, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return rows.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )


def chunked_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` in chunks to handle skewed groups. Keys must be non-null."""
    rows = assign_range_chunks(rows, [*keys, *order])
    chunk_keys = [*keys, "chunk"]
    preceding_window = _ordered_window(keys, ["chunk"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a group continuing from an earlier chunk needs an offset: at most one row per chunk.
    chunk_offsets = (
        rows.groupBy(*chunk_keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns({name: F.sum(name).over(preceding_window) for name in measures})
        .dropna(how="all", subset=list(measures))
        .select(*chunk_keys, struct(*measures).alias("carried"))
    )
    totals = {
        name: coalesce(col(name) + col(f"carried.{name}"), name, f"carried.{name}")
        for name in measures
    }
    return (
        running_totals(rows, chunk_keys, order, measures)
        .join(broadcast(chunk_offsets), chunk_keys, "left")
        .withColumns(totals)
        .drop("chunk", "carried")
    )


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)
