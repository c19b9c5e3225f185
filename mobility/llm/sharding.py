"""Deterministic shuffling and sharding using a Feistel permutation of global row indices.

The permutation is the cycle-walking Feistel cipher of Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002). A row's shard and slot depend only on its index, the row count and the
seed, so they can be computed anywhere without the data. Only built-in functions are used.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from mobility.llm.columns import (
    array_literal,
    evaluate_once,
    quoted,
    unique_column_name,
)

FEISTEL_ROUNDS = 6
ROWS_PER_RANGE = 50_000
SAMPLES_PER_RANGE = 20
# These limit the size of the range boundary list and the broadcast offsets table.
MIN_RANGES, MAX_RANGES = 1024, 100_000


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, a contiguous 0-based index in the shard.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on row
    order or partitioning. Rows are indexed by ``doc_id`` (nulls first) and then by content hash,
    so duplicate ids and duplicate rows each get their own slot. Text is not otherwise used, and
    empty input gives empty output. Full rows are shuffled once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = unique_column_name(docs, "position")
    indexed_df, row_count = _with_row_index(docs, index_col)
    return (
        indexed_df.withColumn(index_col, permute_index(col(index_col), row_count, seed))
        .withColumns(
            {
                "shard": (col(index_col) % shards).cast("int"),
                "slot": _integer_divide(col(index_col), shards),
            }
        )
        .drop(index_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order.

    A large shard is written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, size: int, seed: int = 0) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``size`` - 1.

    The cipher's domain is ``size`` rounded up to a perfect square. Out-of-range results are
    re-encrypted until they are in range (cycle walking). A walk visits each excess value at most
    once, and there are fewer than twice the domain's square root, so total time is linear.
    """
    radix = math.isqrt(max(size, 1) - 1) + 1
    excess = radix * radix - size

    def cycle_walk(start: Column) -> Column:
        steps = array_repeat(lit(0), when(start < size, 0).otherwise(excess))
        return aggregate(
            steps,
            start,
            lambda acc, _: when(acc < size, acc).otherwise(_feistel(acc, radix, seed)),
        )

    return evaluate_once(_feistel(index.cast("long"), radix, seed), cycle_walk)


def _feistel(value: Column, radix: int, seed: int) -> Column:
    def make_state(left: Column, right: Column) -> Column:
        return struct(left.alias("left"), right.alias("right"))

    def apply_round(state: Column, round_id: Column) -> Column:
        hashed = pmod(
            xxhash64(lit(seed).cast("long"), round_id, state["right"]), lit(radix)
        )
        return make_state(state["right"], (state["left"] + hashed) % radix)

    return aggregate(
        sequence(lit(1), lit(FEISTEL_ROUNDS)),
        make_state(_integer_divide(value, radix), value % radix),
        apply_round,
        lambda state: state["left"] * radix + state["right"],
    )


def _with_row_index(docs: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Add a 0-based global row index and return the DataFrame with its row count.

    The index is the row's position in its id range plus the row count of all preceding ranges.
    Range boundaries come from a bounded sample of ids and affect only load balancing.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    values = [quoted(column).cast("string") for column in docs.columns]
    row_hash = xxhash64(*values, *[value.isNull() for value in values])
    row_count = docs.count()
    num_ranges = min(max(row_count // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)
    quantiles = array_literal([i / num_ranges for i in range(1, num_ranges)], "double")
    sample_df = docs.select("doc_id").sample(
        min(SAMPLES_PER_RANGE * num_ranges / (row_count or 1), 1.0), 0
    )
    boundaries = (
        sample_df.agg(percentile_approx(doc_id, quantiles, 4 * num_ranges)).first()[0]
        or []
    )

    range_col = unique_column_name(docs, "part")
    offset_col = unique_column_name(docs, "before")
    keyed_df = docs.withColumn(
        range_col, _range_partition_key(doc_id, row_hash, boundaries)
    )
    preceding_ranges = Window.orderBy(range_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        keyed_df.groupBy(range_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(
            offset_col, coalesce(F.sum(offset_col).over(preceding_ranges), lit(0))
        )
    )
    local_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(doc_id, row_hash)) - 1
    )
    indexed_df = keyed_df.join(broadcast(offsets_df), range_col).withColumn(
        index_col, col(offset_col) + local_index
    )
    return indexed_df.drop(range_col, offset_col), row_count


def _range_partition_key(
    doc_id: Column, row_hash: Column, boundaries: list[int]
) -> Column:
    """Build a partition key monotonic in id and row hash, with at most a few values per boundary.

    An id that appears as multiple boundaries is a hot key, so its rows are split further by hash.
    """
    boundary_counts = Counter(boundaries)
    hot_keys = {key: count for key, count in boundary_counts.items() if count > 1}
    starts = sorted(
        {-(2**63), *boundary_counts, *(key + 1 for key in hot_keys if key + 1 < 2**63)}
    )
    range_starts = array_literal(starts, "long")
    split_counts = array_literal([hot_keys.get(start, 1) for start in starts], "int")

    strides = lit([2**power for power in reversed(range(len(starts).bit_length()))])
    range_id = aggregate(
        strides,
        lit(0),
        lambda acc, step: when(
            get(range_starts, acc + step) <= doc_id, acc + step
        ).otherwise(acc),
    )
    if not hot_keys:
        return range_id
    split_id = shiftright(
        (shiftright(row_hash, 32) + 2**31) * get(split_counts, range_id), 32
    )
    return struct(range_id, split_id)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("long"))
