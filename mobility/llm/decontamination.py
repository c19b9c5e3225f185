"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). The corpus is joined to the benchmark on the seed hash, and
each candidate match is verified by comparing the surrounding words. The masks must form a lossless
family (Kucherov, Noé and Roytberg, 2005): for any allowed set of substitutions, at least one mask
placement avoids them all. Only built-in functions are used, and the search does not shuffle the
corpus.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    stack,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mobility.llm.columns import (
    join_document_annotations,
    evaluate_once,
    document_key,
    drop_documents,
    tokenize_lowercase,
)
from mobility.operators.joins import broadcast_if_small, bloom_semi_join
from mobility.session import materialize


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Masks that detect every ``window``-word alignment with up to ``substitutions`` mismatches."""

    masks: tuple[str, ...] = ("1011111", "1110001101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if any(mask != mask.strip("0") or set(mask) - set("01") for mask in self.masks):
            raise ValueError("a mask is ones and zeros, and begins and ends with a one")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to a seed's start, that a window containing the seed can cover."""
        return range(self.shortest - self.window, self.window)


DEFAULT_SEEDS = SeedFamily()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Words are alphanumeric runs, compared case-insensitively. By default, an overlap is a window of
    13 aligned words in which at least 11 match. Items of 7 to 10 words must match in full. Shorter,
    empty or null items are not evidence of contamination and never match. Items with identical
    context around a seed match are deduplicated to the minimum ``item_id``.

    The output columns are ``document`` (see ``document_key``), ``doc_id``, ``item_id``,
    ``equal_words`` (the match count in the best window), and ``first_word`` and ``last_word``
    (the range of document positions matched by seeds).
    """
    min_matches = least(size("words"), lit(seeds.window - seeds.substitutions))
    context_hashes = transform(_seed_context(seeds), _hash_word)
    seed_index = materialize(
        _explode_seeds(benchmark, seeds, col("item_id"))
        .filter(col("place") + col("span") <= size("words"))
        .groupBy("seed", context_hashes.alias("expected"), min_matches.alias("needed"))
        .agg(F.min("item_id").alias("item_id"))
    )
    corpus_seeds = _explode_seeds(
        docs, seeds, document_key().alias("document"), col("doc_id")
    )
    # The Bloom filter limits the shuffle to likely matches if the index is too large to broadcast.
    candidates = (
        bloom_semi_join(corpus_seeds, seed_index, col("seed"))
        .select(
            "document",
            "doc_id",
            "place",
            "span",
            "seed",
            _seed_context(seeds).alias("found"),
        )
        .join(broadcast_if_small(seed_index), "seed")
    )
    return (
        candidates.withColumn("equal_words", _best_window(seeds))
        .filter("equal_words >= needed")
        .groupBy("document", "doc_id", "item_id")
        .agg(
            F.max("equal_words").alias("equal_words"),
            F.min("place").alias("first_word"),
            F.max(col("place") + col("span") - 1).alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Add a ``contaminated`` flag and a per-document summary of ``find_benchmark_overlaps``.

    ``n_items`` counts the overlapping items. ``item_id`` is their minimum ID, and ``first_word``
    and ``last_word`` bound all overlaps; these three are null for uncontaminated documents. Null
    and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate rows get
    the same result.
    """
    summary = materialize(
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy(col("document").alias("key"))
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )
    defaults = {"contaminated": lit(False), "n_items": lit(0)}
    return join_document_annotations(docs, summary, defaults)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving the input columns."""
    return drop_documents(docs, find_benchmark_overlaps(docs, benchmark, seeds))


def _explode_seeds(
    df: DataFrame, seeds: SeedFamily, *passthrough_cols: Column
) -> DataFrame:
    """Explode to one row per word and mask. Codegen shares ``words`` across rows without copies."""
    stack_args = []
    for mask_id, mask in enumerate(seeds.masks):
        stack_args += [
            xxhash64(lit(mask_id), *map(_word_at, _mask_offsets(mask))),
            lit(len(mask)),
        ]
    # posexplode_outer stops Spark from tokenizing each text again to check for an empty array.
    return (
        df.select(*passthrough_cols, tokenize_lowercase().alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select("*", stack(lit(len(seeds.masks)), *stack_args).alias("seed", "span"))
    )


def _seed_context(seeds: SeedFamily) -> Column:
    """Return the words around a seed, left-padded with nulls before the start of the text.

    A single slice keeps the generated per-word loop small enough for the JVM to compile.
    """
    start = col("place") + seeds.surroundings.start
    pad_length = greatest(-start, lit(0))
    context = F.slice(
        "words", start + pad_length + 1, len(seeds.surroundings) - pad_length
    )
    return concat(array_repeat(lit(None).cast("string"), pad_length), context)


def _hash_word(word: Column) -> Column:
    return when(word.isNotNull(), xxhash64(word))


def _best_window(seeds: SeedFamily) -> Column:
    is_match = zip_with(
        "found", "expected", lambda word, hashed: _hash_word(word) == hashed
    )
    starts = sequence(lit(1), lit(len(seeds.surroundings) - seeds.window + 1))

    def max_match_count(flags: Column) -> Column:
        counts = transform(
            starts,
            lambda start: size(
                F.filter(F.slice(flags, start, seeds.window), lambda x: x)
            ),
        )
        return array_max(counts)

    return evaluate_once(is_match, max_match_count)


def _word_at(offset: int) -> Column:
    return get("words", col("place") + offset)
