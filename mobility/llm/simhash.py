"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks of bits, two fingerprints that differ in at most d bits differ in at most
d blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
Fingerprints are therefore bucketed on every combination of all but d blocks, and candidate pairs
are verified by Hamming distance. No matches are missed, regardless of bucket size.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from mobility.llm.batches import apply_text_udf, rebatch_by_key
from mobility.llm.columns import (
    join_annotations,
    join_document_annotations,
    document_key,
    unique_column_name,
)
from mobility.llm.components import find_component_roots
from mobility.operators.joins import broadcast_if_small, look_up
from mobility.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
# Comparing this many randomly colliding fingerprints is cheaper than another shuffle.
TYPICAL_BUCKET_SIZE = 64
# Buckets with more fingerprints than this are split further.
BUCKET_LIMIT = 2048


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the ``text`` column as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. Text shorter than a shingle is treated as
    a single shingle. Null text and text with no words have a fingerprint of zero.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return apply_text_udf(simhash_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Null and empty texts are duplicates of each other. Duplicate rows are preserved, and
    empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by a hash of the text, and only one copy of a duplicated row is kept.
    """
    components_df = materialize(
        _assign_components(docs, shingle_words, max_distance, with_root=True)
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "document")
    canonical_df = (
        components_df.groupBy("root")
        .agg(F.min(sort_key)["document"].alias("winner"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    keep_flags_df = materialize(
        look_up(components_df, materialize(canonical_df.drop("rows")), ["root"])
        .groupBy(col("document").alias("key"))
        .agg(
            F.max(col("document") == col("winner")).alias("wins"),
            F.count("*").alias("rows"),
        )
        .filter("NOT wins OR rows > 1")
    )
    keep_col = unique_column_name(docs, "wins")
    key_col = unique_column_name(docs, "document")
    flagged_df = join_document_annotations(
        docs, keep_flags_df.select("key", col("wins").alias(keep_col))
    )
    deduped_df = flagged_df.filter(col(keep_col).isNull())
    if not keep_flags_df.filter("wins").isEmpty():
        exact_duplicates_df = flagged_df.filter(col(keep_col)).withColumn(
            key_col, document_key()
        )
        deduped_df = deduped_df.union(
            exact_duplicates_df.dropDuplicates([key_col]).drop(key_col)
        )
    return deduped_df.drop(keep_col)


def build_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build (``high``, ``low``) edges between distinct near-duplicate fingerprints.

    Each bucket emits a spanning forest instead of all its matching pairs, which gives the same
    connected components.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"the distance must be 0 to {BITS // 4 - 1} bits")
    masks = lit(block_masks(fingerprints_df.count(), max_distance)).cast("array<long>")
    bucketed_df = _rebucket(
        fingerprints_df.select("fingerprint", lit(0).alias("bucket")), masks
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            buckets = batch["bucket"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            roots = fingerprints[
                _find_bucket_roots(buckets, fingerprints.view(np.uint64), max_distance)
            ]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"high": fingerprints[is_non_root], "low": roots[is_non_root]}
            )

    return (
        _split_oversized_buckets(bucketed_df, max_distance)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(verify_candidates, "high long, low long")
    )


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return the bit masks that define the blocking keys for ``count`` fingerprints.

    Any pair within ``max_distance`` matches under at least one mask. More blocks mean more masks
    but longer keys. This uses the fewest blocks that keep buckets near ``TYPICAL_BUCKET_SIZE``,
    so comparisons per mask grow linearly with the corpus.
    """
    num_blocks = max_distance + 1
    while BITS * (num_blocks - max_distance) / num_blocks < math.log2(
        count / TYPICAL_BUCKET_SIZE + 1
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(start, BITS, num_blocks))
        for start in range(num_blocks)
    ]
    return [
        _to_signed_int64(sum(subset))
        for subset in combinations(blocks, num_blocks - max_distance)
    ]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, with_root: bool = False
) -> DataFrame:
    key_cols = [document_key().alias("document")] if with_root else []
    hashed_docs_df = materialize(
        docs.select(
            "doc_id", fingerprint(shingle_words).alias("fingerprint"), *key_cols
        )
    )
    fingerprints_df = materialize(
        hashed_docs_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    roots_df = find_component_roots(build_spanning_edges(fingerprints_df, max_distance))
    nodes_df = roots_df.union(roots_df.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    # Most documents are singletons and need no entry here.
    duplicates_df = materialize(
        fingerprints_df.join(broadcast_if_small(nodes_df), "fingerprint", "left")
        .filter("root IS NOT NULL OR n > 1")
        .select("fingerprint", coalesce("root", "fingerprint").alias("root"), "first")
    )
    component_ids_df = duplicates_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    annotations_df = look_up(duplicates_df, component_ids_df, ["root"]).selectExpr(
        "fingerprint key", "root", "component_id"
    )
    defaults = {"root": col("fingerprint"), "component_id": col("doc_id")}
    components_df = join_annotations(
        hashed_docs_df, col("fingerprint"), annotations_df, defaults
    )
    return components_df if with_root else components_df.drop("root")


def _rebucket(bucketed_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = bucketed_df.select(
        "fingerprint", "bucket", posexplode(masks).alias("table", "mask")
    )
    bucket = xxhash64("bucket", "table", col("fingerprint").bitwiseAND(col("mask")))
    return exploded_df.select("fingerprint", bucket.alias("bucket"))


def _split_oversized_buckets(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    """Recursively split oversized buckets by pigeonhole blocking on the bits that vary in each.

    The recursion terminates because each pass makes some of those bits constant, and a bucket
    with few varying bits can hold only a few distinct fingerprints.
    """
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    oversized_df = materialize(
        bucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("members"), varying_bits.alias("varying"))
        .filter((col("members") > BUCKET_LIMIT) & (bit_count("varying") > max_distance))
        .select("bucket", _split_mask(col("varying"), max_distance + 1).alias("masks"))
    )
    if oversized_df.isEmpty():
        return bucketed_df
    joined_df = bucketed_df.join(broadcast_if_small(oversized_df), "bucket", "left")
    rebucketed_df = materialize(_rebucket(joined_df, col("masks")))
    unsplit_df = joined_df.filter(col("masks").isNull()).drop("masks")
    return unsplit_df.unionByName(_split_oversized_buckets(rebucketed_df, max_distance))


def _split_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    all_bits = lit([_to_signed_int64(1 << bit) for bit in range(BITS)]).cast(
        "array<long>"
    )
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)
    return transform(
        sequence(lit(0), lit(num_blocks - 1)),
        lambda block: aggregate(
            F.filter(set_bits, lambda _, index: index % num_blocks == block),
            lit(0).cast("long"),
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _find_bucket_roots(
    buckets: np.ndarray, value: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find within each bucket and return the lowest row index in each row's component.

    Rows must be sorted by bucket.
    """
    roots = np.arange(len(buckets))
    rows_after = np.searchsorted(buckets, buckets, side="right") - roots - 1
    left = np.flatnonzero(rows_after)
    for offset in range(1, rows_after.max() + 1):
        left = left[rows_after[left] >= offset]
        matches = left[
            np.bitwise_count(value[left] ^ value[left + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            edge_roots = roots[matches], roots[matches + offset]
            roots[np.maximum(*edge_roots)] = np.minimum(*edge_roots)
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _to_signed_int64(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
