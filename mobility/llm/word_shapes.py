"""Vectorized tokenization and word-shape features for each token and its context window."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mobility.llm.batches import TextBuffer, is_alphanumeric, lookup_vocabulary_indices

# Words that precede or appear in PII. Words in the same entry share a shape id.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "dear hello regards sincerely signed",
    "name named surname",
    "phone tel telephone mobile cell fax call telefon téléphone teléfono",
    "card visa mastercard amex",
    "ssn passport security",
    "street road avenue lane drive boulevard",
    "at",
    "dot",
    "com org net edu gov",
)
# A token's features are the shapes at these relative offsets, plus these shape n-grams.
CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2, 3)
NGRAM_OFFSETS = ((-2, -1, 0), (0, 1, 2))
MAX_SEQUENCE_TOKENS = 1024

_LOWER = 1
_INNER_UPPER = 2
_DIGIT = 4
_FIRST_UPPER = 8
# Digit counts distinguish types of numbers, while word length only needs to identify initials.
_NUMBER_LENGTH_BINS = np.digitize(np.arange(21), [2, 3, 4, 5, 6, 9, 12, 20])
_WORD_LENGTH_BINS = np.digitize(np.arange(21), [2])

# Shape id layout: punctuation by byte value, then case and length combinations, then cue words.
_LINE_END = ord("\n")
_WORD_SHAPE_OFFSET = 128
_CUE_SHAPE_OFFSET = _WORD_SHAPE_OFFSET + 16 * 9
_SHAPE_COUNT = 2 * (_CUE_SHAPE_OFFSET + len(CUE_WORDS))
_NGRAM_HASH_BITS = 14
FEATURE_COUNT = (
    1 + len(CONTEXT_OFFSETS) * _SHAPE_COUNT + (len(NGRAM_OFFSETS) << _NGRAM_HASH_BITS)
)


class Tokens:
    """Alphanumeric runs and single punctuation characters, stored as byte ranges of ``texts``."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBuffer(texts)
        data = self.texts.data
        in_word = is_alphanumeric(data)
        continues_word = in_word[1:] & in_word[:-1]
        in_token = data > ord(" ")
        self.starts = np.flatnonzero(in_token & ~np.append(False, continues_word))
        self.ends = np.flatnonzero(in_token & ~np.append(continues_word, False)) + 1
        is_line_start = np.zeros(len(self.starts) + 1, bool)
        is_line_start[
            np.searchsorted(self.starts, np.flatnonzero(data == _LINE_END))
        ] = True
        is_line_start[0] = True
        self.opens_line = is_line_start[:-1]

    def opens_chain(self) -> np.ndarray:
        """Return a mask of the tokens that start a sequence.

        Each line is one sequence, split every ``MAX_SEQUENCE_TOKENS`` tokens. Features and spans
        can cross these splits.
        """
        indices = np.arange(len(self.starts))
        return (
            indices - np.maximum.accumulate(indices * self.opens_line)
        ) % MAX_SEQUENCE_TOKENS == 0

    def features(self) -> np.ndarray:
        """Return a matrix of feature ids, one column per token. Features never cross lines."""
        padding = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(self.starts)) + padding * np.cumsum(self.opens_line)
        padded_shapes = np.full(
            positions.max(initial=0) + padding + 1, 2 * _LINE_END, np.uint32
        )
        padded_shapes[positions] = self._shapes()
        context_shapes = {
            offset: padded_shapes[positions + offset] for offset in CONTEXT_OFFSETS
        }

        feature_rows = [np.zeros(len(positions), np.uint32)]
        base_id = 1
        for shapes in context_shapes.values():
            feature_rows.append(shapes + base_id)
            base_id += _SHAPE_COUNT
        for ngram in NGRAM_OFFSETS:
            ngram_hash = np.zeros(len(positions), np.uint32)
            for offset in ngram:
                ngram_hash = (ngram_hash + context_shapes[offset]) * np.uint32(
                    0x9E3779B1
                )
            feature_rows.append((ngram_hash >> (32 - _NGRAM_HASH_BITS)) + base_id)
            base_id += 1 << _NGRAM_HASH_BITS
        return np.array(feature_rows)

    def code_points(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of each text."""
        continuations = np.flatnonzero(self.texts.data >> 6 == 2)
        byte_offsets = np.array([positions, self.texts.offsets[rows]])
        char_offsets, text_starts = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return char_offsets - text_starts

    def _shapes(self) -> np.ndarray:
        """Encode each token as 2 * shape id, plus 1 if it directly adjoins the previous token."""
        data, starts = self.texts.data, self.starts
        in_word = is_alphanumeric(data)
        is_upper = data - ord("A") < 26
        is_digit = data - ord("0") < 10
        # In UTF-8, the uppercase letters À to Þ are encoded as C3 80 to C3 9E.
        is_upper[:-1] |= (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
        char_flags = (in_word & ~is_upper & ~is_digit) * np.uint8(_LOWER)
        char_flags |= is_upper * np.uint8(_INNER_UPPER) | is_digit * np.uint8(_DIGIT)
        char_flags[starts[is_upper[starts]]] = _FIRST_UPPER
        token_flags = np.bitwise_or.reduceat(char_flags, starts)

        length = np.minimum(self.ends - starts, len(_WORD_LENGTH_BINS) - 1)
        length = np.where(
            token_flags & _DIGIT, _NUMBER_LENGTH_BINS[length], _WORD_LENGTH_BINS[length]
        )
        shapes = np.where(
            token_flags, _WORD_SHAPE_OFFSET + 16 * length + token_flags, data[starts]
        )

        cues = {
            word: _CUE_SHAPE_OFFSET + i
            for i, words in enumerate(CUE_WORDS)
            for word in words.split()
        }
        cue_indices = lookup_vocabulary_indices(
            pc.ascii_lower(self.texts.cut(starts, self.ends)), list(cues)
        )
        shapes = np.maximum(shapes, np.array([*cues.values(), 0])[cue_indices])
        return 2 * shapes + (starts == np.append(-1, self.ends)[:-1])
