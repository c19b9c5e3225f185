"""Joins of a large table to a smaller lookup, with the strategy chosen by the lookup's size.

Measuring the size evaluates the lookup, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from mobility.operators.ordering import find_oversized_groups
from mobility.session import materialize, materialize_and_observe

# Maximum size of a broadcast table.
BROADCAST_LIMIT_BYTES = 64 * 2**20

_FIELD_BYTES = 8

# Maximum number of 64-bit cells in a Bloom filter, which keeps it within the broadcast limit.
_BLOOM_FILTER_CELLS = 2**21


class TableSize(NamedTuple):
    """In-memory size of a table and of its widest row, in bytes."""

    total: int
    widest: int

    def fits_broadcast(self) -> bool:
        return self.total <= BROADCAST_LIMIT_BYTES


def materialize_and_measure(lookup: DataFrame) -> tuple[DataFrame, TableSize]:
    """Materialize a lookup table and measure its size in the same job."""
    materialized, metrics = materialize_and_observe(lookup, **_size_aggregates(lookup))
    return materialized, TableSize(**metrics)


def fits_broadcast(row_count: int, column_count: int) -> bool:
    """Return whether a table of fixed-width columns fits within the broadcast limit."""
    return row_count * (column_count + 1) * _FIELD_BYTES <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits within the limit, or a sort-merge hint otherwise.

    Adaptive query execution splits skewed partitions in the sort-merge join. Intended for tables
    expected to stay small, such as zones. For a table that grows with the data, use ``look_up``.
    """
    return (
        broadcast(lookup)
        if measure_size(lookup).fits_broadcast()
        else lookup.hint("merge")
    )


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    matches_per_key: int = 1,
    size: TableSize | None = None,
) -> DataFrame:
    """Perform a skew-aware ``inner`` or ``left`` join that never shuffles a hot key to one task.

    A small ``lookup`` is broadcast. For a larger one, only the matches for the most frequent keys
    are broadcast and the remaining keys use a shuffle join, which evaluates ``rows`` three times
    in total. Pass a known ``size``, or an upper bound, to skip measuring the lookup.
    """
    keys = list(keys)
    size = size or measure_size(lookup)
    if size.fits_broadcast():
        return rows.join(broadcast(lookup), keys, how)

    max_hot_keys = BROADCAST_LIMIT_BYTES // (size.widest * matches_per_key)
    most_frequent = (
        find_oversized_groups(rows, keys).orderBy(desc("count")).limit(max_hot_keys)
    )
    # Struct equality treats null fields as equal, so null keys can be hot keys too.
    hot_keys = broadcast(
        materialize(most_frequent.select(struct(*keys).alias("hot_key")))
    )
    is_hot = struct(*keys) == col("hot_key")
    hot_matches = broadcast(lookup.join(hot_keys, is_hot, "left_semi"))
    broadcast_joined = rows.join(hot_keys, is_hot, "left_semi").join(
        hot_matches, keys, how
    )
    shuffle_joined = rows.join(hot_keys, is_hot, "left_anti").join(
        lookup.hint("merge"), keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def bloom_semi_join(
    rows: DataFrame, build_side: DataFrame, key_hash: Column
) -> DataFrame:
    """Return the ``rows`` whose 64-bit ``key_hash`` may occur in ``build_side``.

    This semi-join uses a Bloom filter of bounded size and does not shuffle ``rows``. The false
    positive rate climbs beyond tens of millions of keys, but there are no false negatives.
    """
    return split_by_bloom_filter(rows, build_side, key_hash)[0]


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``build_side`` and definite non-matches."""
    cell_index = pmod(key_hash, lit(_BLOOM_FILTER_CELLS))
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (48, 56)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_side.groupBy(cell_index.alias("filter_cell")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (cell_index == col("filter_cell")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def measure_size(lookup: DataFrame) -> TableSize:
    return TableSize(*lookup.agg(*_size_aggregates(lookup).values()).collect()[0])


def _size_aggregates(lookup: DataFrame) -> dict[str, Column]:
    fixed_bytes = lit((len(lookup.columns) + 1) * _FIELD_BYTES)
    variable_bytes = [
        _content_bytes(field)
        for field in lookup.schema
        if isinstance(field.dataType, StringType | BinaryType | ArrayType)
    ]
    row_bytes = sum(variable_bytes, fixed_bytes)
    return {
        "total": zeroifnull(F.sum(row_bytes)),
        "widest": zeroifnull(F.max(row_bytes)),
    }


def _content_bytes(field: StructField) -> Column:
    """Estimate the byte size of a string, a binary value or an array of numbers or flat structs."""
    if isinstance(field.dataType, StringType | BinaryType):
        size = octet_length(field.name)
    else:
        element_type = field.dataType.elementType
        fields_per_element = (
            len(element_type) + 2 if isinstance(element_type, StructType) else 1
        )
        size = array_size(field.name) * (fields_per_element * _FIELD_BYTES)
    return coalesce(size, lit(0))
