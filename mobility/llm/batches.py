"""Helpers for processing Arrow text batches as NumPy arrays in Python UDFs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mobility.llm.columns import text_or_empty

# Process texts in slices of about this size, so peak memory depends on the longest single text.
SLICE_BYTES = 2**19


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function to the ``text`` column as an Arrow UDF.

    The function never receives nulls or invalid UTF-8. Null texts are passed as empty strings.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            function(texts[chunk]).cast(arrow_type) for chunk in slice_by_bytes(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)(make_valid_utf8(text_or_empty()))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    starts = np.flatnonzero(run_start_mask(slice_ids)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        if len(keys):
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
    yield from pending


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def build_list_array(row_indices: np.ndarray, row_count: int, **fields) -> pa.ListArray:
    """Group flat ``fields`` into one list of structs per row. ``row_indices`` must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, build_struct_array(**fields))


def build_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking ASCII letters, ASCII digits and all non-ASCII bytes."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


class TextBuffer:
    """A contiguous byte buffer of texts, each terminated by a newline.

    Text ``i`` starts at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        _, offsets, data = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position. ``positions`` must be sorted."""
        counts_per_text = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts_per_text)), counts_per_text)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substrings at sorted, non-overlapping byte ranges."""
        offsets = np.zeros(2 * len(starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = starts, ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_strings = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return gaps_and_strings.take(np.arange(1, len(offsets) - 1, 2))

    def words(self, word_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the words (runs of bytes marked by ``word_mask``) and their row indices.

        ``word_mask`` must be false at newlines.
        """
        bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        return self.cut(bounds[::2], bounds[1::2]), self.rows_at(bounds[::2])


def lookup_vocabulary_indices(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    """Return each word's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary words."""
    indices = pc.index_in(words, pa.array(vocabulary, words.type))
    return indices.fill_null(len(vocabulary)).to_numpy()
