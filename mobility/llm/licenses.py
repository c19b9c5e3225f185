"""License detection by exact template matching of license texts and notices."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mobility.llm.batches import (
    TextBuffer,
    is_alphanumeric,
    build_list_array,
    apply_text_udf,
    build_struct_array,
)
from mobility.llm.columns import with_struct_fields
from mobility.llm.license_templates import TEMPLATES
from mobility.llm.templates import MAX_REPLACED_WORDS, Automaton

# Keywords that refer to a license family without stating its terms.
LICENSE_KEYWORDS = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    mentions: Mapping[str, Sequence[str]] = LICENSE_KEYWORDS,
    max_replaced: int = MAX_REPLACED_WORDS,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of template matches and keyword mentions.

    Each match has a ``label``, ``is_mention``, and zero-based ``first_word`` and ``last_word``
    positions. Matches are sorted by ``first_word``. All required words must appear in order;
    punctuation, whitespace and ASCII case are ignored. A wildcard, such as the copyright holder's
    name, matches up to ``max_replaced`` words.

    Null and empty texts have no words. Each text is scanned in full, independently and without a
    shuffle, so duplicate rows get the same matches.
    """
    patterns = [
        (label, is_mention, markup)
        for is_mention, by_label in ((True, mentions), (False, templates))
        for label, markups in by_label.items()
        for markup in markups
    ]
    automaton = Automaton([markup for *_, markup in patterns], max_replaced)
    labels = pa.array([label for label, *_ in patterns], pa.string())
    mention_flags = pa.array([is_mention for _, is_mention, _ in patterns], pa.bool_())

    def scan_batch(batch: pa.Array) -> pa.Array:
        texts = TextBuffer(pc.ascii_lower(batch))
        words, word_rows = texts.words(is_alphanumeric(texts.data))
        pattern_ids, first_word_idx, last_word_idx = automaton.matches(
            words, word_rows
        ).T
        word_counts = np.bincount(word_rows, minlength=len(batch))
        match_rows = word_rows[first_word_idx]
        row_offsets = (np.cumsum(word_counts) - word_counts)[match_rows]
        matches = build_list_array(
            match_rows,
            len(batch),
            label=labels.take(pattern_ids),
            is_mention=mention_flags.take(pattern_ids),
            first_word=first_word_idx - row_offsets,
            last_word=last_word_idx - row_offsets,
        )
        return build_struct_array(n_words=word_counts, licenses=matches)

    match_schema = (
        "struct<label: string, is_mention: boolean, first_word: long, last_word: long>"
    )
    return with_struct_fields(
        docs,
        apply_text_udf(
            scan_batch, f"struct<n_words: long, licenses: array<{match_schema}>>"
        ),
    )
