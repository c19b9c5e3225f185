"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling rate is its target token count divided by its actual token count. Each document
is emitted floor(rate) times, plus once more with probability equal to the rate's fractional part.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from mobility.llm.columns import (
    WORD_PATTERN,
    join_annotations,
    unique_column_name,
    text_or_empty,
)
from mobility.operators.ordering import chunked_running_totals
from mobility.session import materialize

MAX_RATE = 3.0


def word_count() -> Column:
    """Count the words in ``text``, the default measure of document size. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` into ``source_size`` for each ``source``, including the null source."""
    total = F.sum(word_count() if size is None else size)
    return materialize(
        docs.groupBy("source").agg(coalesce(total, lit(0)).alias("source_size"))
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``, assigned round-robin to sources sorted by code point with nulls last."""
    rank_input = sources.withColumns(
        {"whole": lit(0), "unnamed": col("source").isNull(), "place": lit(1)}
    )
    ranked = chunked_running_totals(
        rank_input, ["whole"], ["unnamed", "source"], ["place"]
    )
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_idx)
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, budget_share: float = 1.0, max_rate: float = MAX_RATE
) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` and ``rate`` for sources with a ``weight``.

    The token budget, ``budget_share`` times the total size, is allocated by weight. Each target is
    capped at ``max_rate`` times the source's size. The excess is redistributed by weight, or left
    unallocated if every source is capped. Sources with no tokens or no positive weight get a
    target and rate of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    cap = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _solve_tokens_per_weight(sources, cap, budget_share), cap
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's ``source_size``, ``target`` and ``rate``, and the document's ``copies``.

    Sampling hashes the seed and ``doc_id``, so it is deterministic across reruns and task retries.
    Rows with the same ID, including null, get the same random value. Sources missing from
    ``rates`` get zero copies.
    """
    lookup = rates.select(
        _null_safe_source_key().alias("key"), "source_size", "target", "rate"
    )
    return join_annotations(docs, _null_safe_source_key(), lookup).withColumn(
        "copies", _sample_copy_count(col("rate"), seed)
    )


def resample_corpus(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row, unchanged, the number of times given by ``with_copy_counts``.

    Duplicate rows count as separate documents, null and empty texts use their source's rate, and
    empty input gives empty output. Texts are not shuffled as long as ``rates`` can be broadcast.
    """
    rate_col = unique_column_name(docs, "rate")
    lookup = rates.select(
        _null_safe_source_key().alias("key"), col("rate").alias(rate_col)
    )
    copies = array_repeat(lit(0), _sample_copy_count(col(rate_col), seed).cast("int"))
    return (
        join_annotations(docs, _null_safe_source_key(), lookup)
        .withColumn(rate_col, explode(copies))
        .drop(rate_col)
    )


def _null_safe_source_key() -> Column:
    """Build a join key on which a null source matches only other null sources."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sample_copy_count(rate: Column, seed: int) -> Column:
    rate = coalesce(rate, lit(0.0))
    uniform_sample = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(
        2**53
    )
    return floor(rate) + (uniform_sample < rate - floor(rate)).cast("long")


def _solve_tokens_per_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Find tokens per unit weight by water-filling, iterating until no new source is capped."""
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * tokens_per_weight
        total_size, n_capped, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = (total_size * budget_share - allocated) / uncapped_weight
        prev_n_capped = n_capped
