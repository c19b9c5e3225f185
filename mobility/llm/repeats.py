"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

The suffix array of a large corpus does not fit on one machine, so the corpus is partitioned into
blocks such that identical windows of the minimum length always land in the same block:

1. A window's anchor is its minimizer, the smallest hash of its fixed-length substrings, so
   identical windows have the same anchor (Roberts et al., 2004). Text whose anchor occurs only
   once is unique and is skipped.
2. Each remaining anchor is assigned a bucket (the ``home`` column): the first text segment that
   contains it. This co-locates the anchors of a long shared passage, so the passage is shuffled
   as one chunk (the ``piece`` column).
3. Identical chunks are deduplicated and counted. Whole buckets are packed into blocks, and each
   block's repeats are found with the Burrows-Wheeler transform.
4. A bucket too large for one block is salted across several. Each block finds its own repeats and
   emits only the first occurrence of each window as an excerpt, so a common passage is emitted
   once per block rather than once per text.
5. The excerpts are searched recursively with longer anchors to find repeats across those blocks.
   The recursion terminates because an anchor as long as the window identifies one distinct window.

Hashes only determine partitioning. Anchor collisions cost time but do not affect the result.

The same algorithm finds repeated word sequences, with windows and offsets measured in words
instead of bytes.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    first,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mobility.llm.batches import (
    run_start_mask,
    build_list_array,
    slice_by_bytes,
    rebatch_by_key,
)
from mobility.llm.burrows_wheeler import find_repeat_and_first_starts
from mobility.llm.columns import (
    join_document_annotations,
    document_key,
    join_sparse_results,
    unique_column_name,
    text_bytes,
)
from mobility.llm.symbols import ByteTokens, TokenUnit, WordTokens
from mobility.operators.joins import broadcast_if_small, look_up
from mobility.session import materialize

MIN_LENGTH = 400
# Segment size, which caps the number of window starts in a chunk.
STRETCH_BYTES = 4096
# An anchor that occurs more often than this gets its own bucket.
FREQUENT_ANCHOR = 256
BLOCK_BYTES = 2**19
HOME_LIMIT_BYTES = 3 * 2**19

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEARCH_RESULT_SCHEMA = f"piece binary, spans {_SPANS_TYPE}, excerpts array<struct<key: binary, data: binary>>"
_CHUNK_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "home": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
        "piece": pa.binary(),
        "data": pa.binary(),
    }
)
# An excerpt's key is its chunk ID followed by its offset within that chunk.
_NAME_BYTES, _OFFSET_BYTES = 16, 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, *, min_words: int | None = None
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes``, the UTF-8 text without those spans.

    A byte is removed if it is in a window of ``min_length`` bytes that also occurs elsewhere in
    the input, in the same row or another, including overlapping matches. Every occurrence is
    removed, so duplicate rows lose their entire text. Matches never cross document boundaries.
    Spans are sorted, maximal, end-exclusive byte ranges and may split a multi-byte character.
    Null text is treated as empty, and text shorter than the minimum length is unchanged.

    Byte matching can miss a passage of many short words, or one whose lines were rewrapped,
    because its matches fall below ``min_length``. If ``min_words`` is set, a second search adds
    ``repeated_word_spans``: the maximal zero-based word ranges covered by windows of ``min_words``
    words that also occur elsewhere, ignoring differences in ASCII whitespace. These spans are
    reported but not removed.
    """
    span_configs = {"repeated_spans": (min_length, ByteTokens)}
    if min_words is not None:
        span_configs["repeated_word_spans"] = (min_words, WordTokens)
    annotated_df = _with_spans(docs, span_configs)
    return annotated_df.withColumn(
        "kept_bytes", _remove_spans("repeated_spans", mend=bytes)
    )


def strip_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace ``text`` with the output of ``remove_repeats``, dropping characters split by a span.

    Null text stays null, and no columns are added.
    """
    spans_col = unique_column_name(docs, "spans")
    cleaned_text = _remove_spans(
        spans_col, mend=lambda part: part.decode(errors="ignore").encode()
    ).cast("string")
    annotated_df = _with_spans(docs, {spans_col: (min_length, ByteTokens)})
    return annotated_df.withColumn("text", when(isnotnull("text"), cleaned_text)).drop(
        spans_col
    )


def _with_spans(
    docs: DataFrame, span_configs: dict[str, tuple[int, TokenUnit]]
) -> DataFrame:
    """Add a spans column for each named (length, unit) pair, joining to the documents only once."""
    span_dfs = [
        _find_document_spans(docs, *config).toDF("key", name)
        for name, config in span_configs.items()
    ]
    annotations_df = materialize(
        reduce(lambda left, right: left.join(right, "key", "full"), span_dfs)
    )
    return join_document_annotations(
        docs, annotations_df, dict.fromkeys(span_configs, array().cast(_SPANS_TYPE))
    )


def _find_document_spans(docs: DataFrame, length: int, unit: TokenUnit) -> DataFrame:
    if length < 1:
        raise ValueError("the minimum length must be positive")
    texts_df = docs.where(F.length(text_bytes()) >= length).select(
        document_key().alias("key"), text_bytes().alias("data")
    )
    return _find_repeat_spans(texts_df, length, max(2 * length // 3, 1), unit)


def _find_repeat_spans(
    texts_df: DataFrame, length: int, choices: int, unit: TokenUnit
) -> DataFrame:
    """Return ``key`` and ``spans`` for each text that contains a repeat.

    ``choices`` is the number of candidate anchor positions per window.
    """
    segments_df = materialize(_find_shared_segments(texts_df, length, choices, unit))
    candidates_df = join_sparse_results(texts_df, segments_df, "key", "inner")
    chunks_df = materialize(
        candidates_df.mapInArrow(
            partial(_split_into_chunks, unit=unit), from_arrow_schema(_CHUNK_SCHEMA)
        )
    )
    skewed_buckets_df = materialize(
        chunks_df.select("home", "piece", "size")
        .distinct()
        .groupBy("home")
        .agg(F.sum("size").alias("size"))
        .where((col("size") > HOME_LIMIT_BYTES) & lit(choices > 1))
        .select("home", ceil(2 * col("size") / HOME_LIMIT_BYTES).alias("shares"))
    )
    results_df = materialize(
        _search_buckets(
            _salt_skewed_buckets(_deduplicate_chunks(chunks_df), skewed_buckets_df),
            length,
            unit,
        )
    )
    spans_df = results_df.select("piece", "spans")
    if not skewed_buckets_df.isEmpty():
        excerpts_df = results_df.select(inline("excerpts"))
        cross_block_df = _find_repeat_spans(
            excerpts_df, length, max(choices // 16, 1), unit
        )
        chunk_id = substring("key", 1, _NAME_BYTES)
        offset = conv(F.hex(substring("key", _NAME_BYTES + 1, _OFFSET_BYTES)), 16, 10)
        cross_block_df = cross_block_df.select(chunk_id, "spans", offset.cast("int"))
        spans_df = materialize(
            _offset_spans(
                spans_df.withColumn("offset", lit(0)).union(cross_block_df), "piece"
            )
        )

    chunk_offsets_df = chunks_df.select("key", "piece", col("start").alias("offset"))
    return _offset_spans(look_up(chunk_offsets_df, spans_df, ["piece"]), "key")


def _find_shared_segments(
    texts_df: DataFrame, length: int, choices: int, unit: TokenUnit
) -> DataFrame:
    """Return ``cuts`` for each ``key``: ranges of windows with shared anchors, and their buckets.

    No window is fully contained in two ranges; otherwise it would match itself as a repeat.
    """
    anchor_lists_df = materialize(
        texts_df.mapInArrow(
            partial(_find_anchors, length=length, choices=choices, unit=unit),
            "key binary, anchors array<long>, starts array<int>, ends array<int>",
        )
    )
    anchors_df = anchor_lists_df.select(
        "key",
        inline(arrays_zip("anchors", "starts", "ends")).alias("anchor", "start", "end"),
    ).withColumn("stretch", floor(col("start") / STRETCH_BYTES))

    segment_id = shiftleft(xxhash64("key"), 20).bitwiseOR(col("stretch"))
    needs_own_bucket = (col("uses") > FREQUENT_ANCHOR) | lit(choices == 1)
    buckets_df = materialize(
        anchors_df.groupBy("anchor")
        .agg(count("*").alias("uses"), F.min(segment_id).alias("home"))
        .where("uses > 1")
        .select(
            "anchor",
            coalesce(when(needs_own_bucket, col("anchor")), "home").alias("home"),
        )
    )
    return (
        _merge_spans(
            look_up(anchors_df, buckets_df, ["anchor"]), "key", "home", "stretch"
        )
        .select("key", "home", inline("spans"))
        .withColumn("end", col("end") + (length - 1))
        .groupBy("key")
        .agg(collect_list(struct("home", "start", "end")).alias("cuts"))
    )


def _deduplicate_chunks(chunks_df: DataFrame) -> DataFrame:
    copies = least(count("*"), lit(2)).cast("int")
    return chunks_df.groupBy("home", col("piece").alias("key")).agg(
        first("data", ignorenulls=True).alias("data"), copies.alias("copies")
    )


def _salt_skewed_buckets(
    chunks_df: DataFrame, skewed_buckets_df: DataFrame
) -> DataFrame:
    """Salt each skewed bucket to distribute its chunks across ``shares`` new buckets."""
    is_salted = isnotnull("shares")
    salted_bucket = xxhash64("home", pmod(xxhash64("key"), "shares"))
    return chunks_df.join(broadcast_if_small(skewed_buckets_df), "home", "left").select(
        when(is_salted, salted_bucket).otherwise(col("home")).alias("home"),
        is_salted.alias("is_dealt"),
        "key",
        "data",
        "copies",
    )


def _search_buckets(chunks_df: DataFrame, length: int, unit: TokenUnit) -> DataFrame:
    return (
        chunks_df.repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(
            partial(_search_batches, length=length, unit=unit), _SEARCH_RESULT_SCHEMA
        )
    )


def _offset_spans(relative_spans_df: DataFrame, key: str) -> DataFrame:
    """Shift each row's ``spans`` by its ``offset``, then merge them by ``key``."""
    spans = relative_spans_df.select(key, "offset", inline("spans"))
    return _merge_spans(
        spans.selectExpr(key, "offset + start AS start", "offset + end AS end"), key
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's ranges into ``spans``, merging overlapping or adjacent ranges."""

    def has_gap(end: Column, next_start: Column) -> Column:
        return coalesce(end < next_start, lit(True))

    merged_starts = F.filter(
        "starts", lambda start, i: has_gap(get("ends", i - 1), start)
    )
    merged_ends = F.filter("ends", lambda end, i: has_gap(end, get("starts", i + 1)))
    return (
        spans.groupBy(*keys)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .select(
            *keys,
            arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE).alias("spans"),
        )
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch],
    length: int,
    choices: int,
    unit: TokenUnit = ByteTokens,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchors and the range of window starts that each anchor covers."""
    for batch in (
        full_batch[part]
        for full_batch in batches
        for part in slice_by_bytes(full_batch["data"], 2**16)
    ):
        tokens = unit(batch["data"])
        hashes, minimizer_positions = _compute_minimizers(
            tokens.hashes(), length, choices
        )
        text_starts = tokens.offsets[:-1]
        text_ends = tokens.offsets[1:]
        limits = np.maximum(text_ends - length, text_starts)
        is_boundary = np.full(len(minimizer_positions), choices == 1)
        minimizer_changed = run_start_mask(minimizer_positions)
        for text_start, limit, text_end in zip(
            text_starts.tolist(), limits.tolist(), text_ends.tolist()
        ):
            is_boundary[text_start:limit:STRETCH_BYTES] = True
            is_boundary[limit:text_end] = minimizer_changed[limit:text_end] = False
        starts = np.flatnonzero(is_boundary | minimizer_changed)
        anchors = hashes[minimizer_positions[starts]]

        # Periodic text repeats the same anchor every period. Two entries suffice to mark it shared.
        is_new = run_start_mask(anchors) | is_boundary[starts]
        keep_mask = is_new | np.roll(is_new, 1)
        starts = starts[keep_mask]
        anchors = anchors[keep_mask]
        rows = tokens.rows_at(starts)
        ends = np.minimum(np.append(starts[1:], len(minimizer_positions)), limits[rows])
        offsets = np.searchsorted(starts, tokens.offsets).astype(np.int32)
        columns = {
            "anchors": anchors.view(np.int64),
            "starts": (starts - text_starts[rows]).astype(np.int32),
            "ends": (ends - text_starts[rows]).astype(np.int32),
        }
        columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        yield pa.record_batch({"key": batch["key"], **columns})


def _compute_minimizers(
    data: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position and the position of each window's minimizer."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        combined = left * np.uint64(pow(_HASH_MULTIPLIER, shift, 2**64))
        combined += right
        return combined

    token_hashes = np.multiply(data, _HASH_MULTIPLIER, dtype=np.uint64)
    hashes = _sliding_window_reduce(token_hashes, length - choices + 1, combine_hashes)
    # Compare by the upper 32 bits of the hash. The position in the lower 32 bits breaks ties.
    sort_keys = hashes & np.uint64(2**64 - 2**32)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    min_keys = _sliding_window_reduce(
        sort_keys, choices, lambda left, right, _: np.minimum(left, right)
    )
    return hashes, min_keys.astype(np.uint32)


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining windows that double in size."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], shift)
        current_width += shift
    return values


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], unit: TokenUnit
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks identified by a hash of their bucket and content.

    Only the first occurrence of a chunk in each input batch includes its data.
    """
    for batch in batches:
        seen = set()
        for part in slice_by_bytes(batch["data"]):
            rows = []
            for record in batch[part].to_pylist():
                tokens = unit.split(record["data"])
                for bucket, start, end in map(dict.values, record["cuts"]):
                    data = unit.join(tokens[start:end])
                    chunk_id = hashlib.blake2b(
                        b"%d:" % bucket + data, digest_size=_NAME_BYTES
                    ).digest()
                    metadata = record["key"], bucket, start, len(data)
                    rows.append(
                        (*metadata, chunk_id, None if chunk_id in seen else data)
                    )
                    seen.add(chunk_id)
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)


def _search_batches(
    batches: Iterator[pa.RecordBatch], length: int, unit: TokenUnit = ByteTokens
) -> Iterator[pa.RecordBatch]:
    """Search each block and yield the chunks that have repeated spans or excerpts.

    The excerpts contain each distinct window of a block's salted chunks exactly once.
    """
    for block in _pack_blocks(batches):
        tokens = unit(block["data"])
        window_counts = np.diff(tokens.offsets) - length
        # A chunk's trailing positions cannot start a full window, so their copy count is zero.
        copies = np.repeat(
            np.column_stack(
                [block["copies"].to_numpy(), np.zeros_like(window_counts)]
            ).astype(np.int8),
            np.column_stack(
                [window_counts, np.full_like(window_counts, length)]
            ).ravel(),
        )
        is_repeated, is_first = find_repeat_and_first_starts(
            tokens.data, copies, length
        )
        is_first &= np.repeat(
            block["is_dealt"].to_numpy(zero_copy_only=False), window_counts + length
        )
        rows, start, end = _find_marked_ranges(tokens, is_repeated, length)
        excerpt_ranges = _find_marked_ranges(tokens, is_first, length)
        columns = {
            "piece": block["key"],
            "spans": build_list_array(rows, len(block), start=start, end=end),
            "excerpts": _extract_excerpts(block, *excerpt_ranges, unit),
        }
        yield pa.record_batch(columns).take(np.union1d(rows, excerpt_ranges[0]))


def _find_marked_ranges(
    tokens: ByteTokens | WordTokens, mask: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index and covered range for each run of window starts set in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    rows = tokens.rows_at(boundaries[::2])
    start = (boundaries[::2] - tokens.offsets[rows]).astype(np.int32)
    end = (boundaries[1::2] + length - 1 - tokens.offsets[rows]).astype(np.int32)
    return rows, start, end


def _extract_excerpts(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    unit: TokenUnit,
) -> pa.ListArray:
    """Extract the given ranges of the block's chunks as standalone texts, grouped by chunk."""
    chunks = block.select(["key", "data"]).take(rows).to_pylist()
    keys, data = [], []
    for chunk, start, end in zip(chunks, starts.tolist(), ends.tolist()):
        keys.append(chunk["key"] + start.to_bytes(_OFFSET_BYTES))
        data.append(unit.join(unit.split(chunk["data"])[start:end]))
    return build_list_array(
        rows,
        len(block),
        key=pa.array(keys, pa.binary()),
        data=pa.array(data, pa.binary()),
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack whole buckets into blocks that exceed ``BLOCK_BYTES`` by at most one bucket."""
    for batch in rebatch_by_key(batches, "home"):
        sizes = pc.binary_length(batch["data"]).to_numpy()
        bucket_starts = np.flatnonzero(run_start_mask(batch["home"].to_numpy()))
        starts = bucket_starts[
            run_start_mask((np.cumsum(sizes) - sizes)[bucket_starts] // BLOCK_BYTES)
        ].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def _remove_spans(spans: str, mend: Callable[[bytes], bytes]) -> Column:
    """Remove ``spans`` from the text and apply ``mend`` to each remaining fragment.

    Only texts with at least one span are sent to the Python UDF.
    """

    def strip_text(text: bytes, text_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            mend(text[start:end])
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def strip_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and strip_text(text, text_spans) for text, text_spans in pairs],
            pa.binary(),
        )

    affected_text = when(size(spans) > 0, text_bytes())
    return coalesce(
        arrow_udf(strip_batch, "binary")(affected_text, spans), text_bytes()
    )
