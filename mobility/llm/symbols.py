"""Byte and word tokenization with a common interface for duplicate sequence detection."""

import numpy as np
import pyarrow as pa
import xxhash

from mobility.llm.batches import TextBuffer


class ByteTokens(TextBuffer):
    """Byte-level tokens for a batch. ``split`` tokenizes a text and ``join`` reassembles it."""

    split = join = staticmethod(bytes)

    def hashes(self) -> np.ndarray:
        """Return a hash for each token that is stable across batches."""
        return self.data


class WordTokens:
    """Word-level counterpart of ``ByteTokens`` that splits on ASCII whitespace.

    ``data`` holds batch-local word ids starting at 1, with a 0 separator after each text.
    """

    split, join = staticmethod(bytes.split), staticmethod(b" ".join)

    def __init__(self, texts: pa.Array):
        buffer = TextBuffer(texts)
        words, rows = buffer.words((buffer.data != 0x20) & (buffer.data - 0x09 > 4))
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        separators = np.arange(len(texts) + 1)
        word_offsets = np.searchsorted(rows, separators)
        self.offsets = word_offsets + separators
        self.data = np.insert(encoded.indices.to_numpy() + 1, word_offsets[1:], 0)
        self._vocabulary = encoded.dictionary

    def hashes(self) -> np.ndarray:
        vocabulary = [b"", *self._vocabulary.to_numpy(zero_copy_only=False)]
        return np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
            self.data
        ]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


TokenUnit = type[ByteTokens] | type[WordTokens]
