"""Finding personal data with a conditional random field over word shapes, on top of patterns.

Patterns find the well-formed e-mail addresses, IPv4 addresses, card and international phone
numbers. The field adds what only shape and context reveal: names, street addresses, identity
numbers, national phone numbers, disguised e-mail addresses and whatever else it was shown.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, make_valid_utf8, when

from mobility.llm import crf
from mobility.llm.batches import apply_text_udf
from mobility.llm.columns import text_or_empty
from mobility.llm.fitting import deterministic_sample
from mobility.llm.word_shapes import FEATURE_COUNT, Tokens

MAX_EXAMPLES = 5000
REG_PARAM = 0.1

# A pattern that fails at the start of a character run fails at every later position in it. The
# second alternative in the email and IP patterns consumes such runs to keep matching linear-time.
PATTERNS = {
    "email": re.compile(
        r"(?P<found>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"(?P<found>[0-9]+(?:\.[0-9]+){3})|[0-9]+"),
    "card": re.compile(r"(?P<found>[0-9](?:[\x20-]?[0-9])+)"),
    "phone": re.compile(r"(?P<found>\+[0-9][\x20().0-9-]+[0-9])"),
}

# (start, end, kind, by_pattern), where by_pattern is True for regex matches.
Span = tuple[int, int, str, bool]


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO encoding: tag 0 is O; 2k + 1 and 2k + 2 are B and I for ``kinds[k]``."""

    kinds: list[str]
    field: crf.LinearChainCRF

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str]]:
        """Return ``(row, start, end, kind)`` for each predicted span."""
        tokens = Tokens(texts)
        tags = self.field.decode(tokens.features(), tokens.opens_chain())
        kind_ids = (tags - 1) >> 1
        is_continuation = (
            (tags & 1 == 0) & (kind_ids == np.roll(kind_ids, 1)) & ~tokens.opens_line
        )
        first_token_idx = np.flatnonzero((tags > 0) & ~is_continuation)
        last_token_idx = np.flatnonzero((tags > 0) & ~np.roll(is_continuation, -1))
        rows = tokens.texts.rows_at(tokens.starts[first_token_idx])
        starts = tokens.code_points(tokens.starts[first_token_idx], rows)
        ends = tokens.code_points(tokens.ends[last_token_idx], rows)
        kinds = [self.kinds[kind_id] for kind_id in kind_ids[first_token_idx]]
        return zip(rows.tolist(), starts.tolist(), ends.tolist(), kinds)


def train(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on up to ``max_examples`` short passages with ``text`` and ``spans`` columns.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and labels the
    tokens that start inside it. Null texts and null spans are ignored. A tagger trained without
    any spans predicts none.
    """
    valid_spans = expr("filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end)")
    examples = labelled.select(
        make_valid_utf8(text_or_empty()).alias("text"), valid_spans.alias("spans")
    )
    table = deterministic_sample(examples, max_examples).toArrow()
    spans = [row_spans or [] for row_spans in table["spans"].to_pylist()]
    kinds = sorted({span["kind"] for row_spans in spans for span in row_spans})

    tokens = Tokens(table["text"].combine_chunks())
    starts = tokens.code_points(tokens.starts, tokens.texts.rows_at(tokens.starts))
    row_bounds = np.searchsorted(tokens.starts, tokens.texts.offsets)
    tags = np.zeros(len(starts), np.int64)
    for row_start, row_end, row_spans in zip(row_bounds, row_bounds[1:], spans):
        for span in row_spans:
            low, high = row_start + np.searchsorted(
                starts[row_start:row_end], [span["start"], span["end"]]
            )
            tags[low:high] = (
                2 * kinds.index(span["kind"]) + 1 + (np.arange(low, high) > low)
            )

    shape = (FEATURE_COUNT, 2 * len(kinds) + 1)
    layout = crf.SequenceLayout(tokens.opens_chain())
    return Tagger(kinds, crf.fit(tokens.features(), tags, layout, shape, REG_PARAM))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: spans with ``start``, ``end``, ``kind`` and ``by_pattern``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by ``start``, with ties
    in ``PATTERNS`` order. Regex spans of different kinds may overlap; CRF spans that overlap a
    regex span are dropped. Null and empty texts have no spans. Each text is tagged in full,
    independently and without a shuffle, so duplicate rows get the same spans.
    """
    fields = {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }

    def tag_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(texts, tagger), pa.list_(pa.struct(fields)))

    return_type = (
        "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"
    )
    return docs.withColumn("personal_data", apply_text_udf(tag_batch, return_type))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def redact_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for start, end, kind, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), _find_all_spans(texts, tagger)),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), apply_text_udf(redact_batch, "string"))
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each regex that pass validation."""
    validators = {
        "ip": _is_ip_address,
        "card": _is_card_number,
        "phone": _is_phone_number,
    }
    return [
        (*match.span(), kind, True)
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match["found"] and validators.get(kind, bool)(match[0])
    ]


def _find_all_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    regex_masks = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row].as_py()
        spans[row], regex_masks[row] = find_pattern_spans(text), np.zeros(
            len(text), bool
        )
        for start, end, *_ in spans[row]:
            regex_masks[row][start:end] = True
    for row, start, end, kind in tagger.spans(texts):
        if row not in regex_masks or not regex_masks[row][start:end].any():
            spans[row].append((start, end, kind, False))
    return [sorted(row_spans, key=lambda span: span[0]) for row_spans in spans]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15
