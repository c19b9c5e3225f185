"""Quality rules: fixed limits on length and repetition, then robust multivariate outliers.

What is usual differs between languages and sources, so each pair of them gets its own minimum
covariance determinant estimate of a few text statistics. Junk cannot pull that estimate towards
itself, and is rejected by its Mahalanobis distance. Only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from mobility.llm import robust
from mobility.llm.columns import (
    WORD_PATTERN,
    join_annotations,
    evaluate_once,
    document_key,
    drop_documents,
    text_or_empty,
)
from mobility.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The statistics, transformed towards a normal shape, each with the least standard deviation that
# it is granted: differences of that size say nothing about quality. Repeats are counted as if the
# text had one more ordinary paragraph, since a share of very few lines is mostly chance.
STATISTICS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / (n_lines + 8)))": 0.12,
    "asin(sqrt(n_repeat_words / (n_words + 150)))": 0.10,
}
# The share of normally distributed vectors that would be kept.
CONFIDENCE = 0.9999
MIN_GROUP_SIZE = 30


def compute_text_counts(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """The ``carried`` columns and these counts over each whole text, all 0 for a null one.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` and
    ``n_capitals`` such characters. ``n_lines`` counts lines with a word, ``n_dup_lines`` those
    equal to an earlier one. ``n_repeat_words`` counts the words that lie in a three-word window
    which the text holds more than once.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = docs.select(
        struct(*carried).alias("carried"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
    }
    return parts.select(
        "carried.*", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def evaluate_quality(
    docs: DataFrame, confidence: float = CONFIDENCE, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Per row: ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept``, ``distance``, ``document``.

    A text fails the base rules with under 50 words, as null and empty ones do, or with over half
    its words in repeated windows. Each other text is kept if its distance is within the
    chi-square quantile ``confidence``. Estimates use all texts that pass the base rules, and
    count those with equal counts once, so that a flood of copies cannot become the norm.

    A null language or source is a value like any other. A source with under ``min_group`` such
    texts is judged by its whole language. If that has too few as well, its texts are kept with a
    null distance. Repeated rows stay repeated, and an empty table gives no rows.
    """
    counts = materialize(
        compute_text_counts(
            docs,
            "doc_id",
            document_key().alias("document"),
            _group_key("lang", "source").alias("own_group"),
            _group_key("lang").alias("wider_group"),
        )
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    vector = when(~base_failed, array(*map(expr, STATISTICS)))
    measured = counts.withColumns({"base_failed": base_failed, "vector": vector})

    points = materialize(
        measured.filter("NOT base_failed")
        .select(
            explode(array("own_group", "wider_group")).alias("key"), "vector", "n_words"
        )
        .distinct()
    )
    estimates = materialize(
        robust.fit_mcd(points, list(STATISTICS.values()))
        .filter(col("n") >= min_group)
        .select("key", "centre", "precision")
    )
    own = estimates.select("key", col("key").alias("judged_by"))
    grouped = join_annotations(
        measured, col("own_group"), own, {"judged_by": col("wider_group")}
    )
    is_judged = ~col("base_failed") & col("centre").isNotNull()
    distance = when(is_judged, sqrt(robust.squared_distance(len(STATISTICS))))
    limit = robust.chi_square_quantile(confidence, len(STATISTICS)) ** 0.5
    kept = coalesce(col("distance") <= limit, ~col("base_failed"))
    return (
        join_annotations(grouped, col("judged_by"), estimates)
        .withColumn("distance", distance)
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            kept.alias("kept"),
            "distance",
            "document"
        )
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """The rows that ``quality_verdicts`` keeps, with their columns unchanged."""
    return drop_documents(docs, evaluate_quality(docs, **settings).filter("NOT kept"))


def _group_key(*columns: str) -> Column:
    return xxhash64(to_json(array(*[col(name).cast("string") for name in columns])))


def _count_repeated_words(words: Column) -> Column:
    """Sort a text's three-word windows, so that equal ones become neighbours.

    Numbers of half hash and half place sort fast and rule out most windows. The rest are sorted
    again by their wording, so no collision counts.
    """

    def numbered(first: Column, place: Column) -> Column:
        return (
            shiftleft(xxhash64(first, words[place + 1], words[place + 2]), 32) + place
        )

    def spelled(number: Column) -> Column:
        place = number.bitwiseAND(2**31 - 1).cast("int")
        wording = concat_ws(" ", words[place], words[place + 1], words[place + 2])
        return struct(wording.alias("wording"), place.alias("place"))

    numbers = transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), numbered)
    likely = _filter_duplicates_by_key(numbers, lambda number: shiftright(number, 32))
    repeated = _filter_duplicates_by_key(
        transform(likely, spelled), lambda window: window["wording"]
    )
    places = transform(repeated["place"], lambda at: array(at, at + 1, at + 2))
    return size(array_distinct(flatten(places)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their ``key``, which is what they sort by first, with another."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, i: key(one).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return evaluate_once(sort_array(values), beside_an_equal)
