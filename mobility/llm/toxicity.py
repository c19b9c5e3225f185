"""Toxicity severity scoring using cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of the terms it contains. All grades share these weights
and differ by their ordered thresholds: P(grade > k) = sigmoid(score - threshold k). Feature
selection and scoring run in Spark; only the sparse rows of a bounded sample reach the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_position,
    avg,
    broadcast,
    col,
    exp,
    explode,
    length,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from mobility.llm.batches import lookup_vocabulary_indices
from mobility.llm.columns import (
    array_literal,
    evaluate_once,
    tokenize_lowercase,
    with_struct_fields,
)
from mobility.llm.fitting import deterministic_sample, minimise
from mobility.session import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 1024
MAX_TERM_CHARS = 64
# Minimum G-test statistic for a candidate term, corresponding to p = 0.001.
MIN_CHI_SQUARE = 10.83
REG_PARAM = 0.1
REJECT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression model in which grade 0 is non-toxic.

    ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``.
    """

    terms: list[str]
    weights: list[float]
    grades: list[int]
    thresholds: list[float]

    def verdict(self) -> Column:
        """Predict ``severity`` (expected grade) and ``p_toxic`` (P(grade > 0)) for ``text``."""
        terms = array_literal(self.terms, "string")
        weights = array_literal(self.weights, "double")
        score_expr = aggregate(
            array_intersect(tokenize_lowercase(), terms),
            lit(0.0),
            lambda acc, term: acc + weights[array_position(terms, term) - 1],
        )

        def expected_value(values: list[int], raw_score: Column) -> Column:
            result = lit(float(values[0]))
            for increment, threshold in zip(np.diff(values).tolist(), self.thresholds):
                result += increment / (1 + exp(threshold - raw_score))
            return result

        return evaluate_once(
            score_expr,
            lambda raw_score: struct(
                expected_value(self.grades, raw_score).alias("severity"),
                expected_value(
                    [int(grade > 0) for grade in self.grades], raw_score
                ).alias("p_toxic"),
            ),
        )


@dataclass(frozen=True)
class _TermMatrix:
    """A sparse binary document-term matrix: example ``rows[i]`` contains term ``columns[i]``."""

    terms: list[str]
    rows: np.ndarray
    columns: np.ndarray
    count: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count)

    def per_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], len(self.terms))


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    toxic_grades: int | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> SeverityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels`` (``doc_id``, 0-based ``grade``).

    Binary labels (1 toxic, 0 non-toxic) can be refined into ``toxic_grades`` grades: an initial
    fit identifies abusive terms, and toxic texts are graded by how many of them they contain.

    Labels with nulls or no matching document are ignored. Identical texts are deduplicated,
    keeping the highest grade. If only one grade is present the model always predicts it, and with
    no training data it predicts grade 0.
    """
    valid_labels_df = labels.select(
        "doc_id", col("grade").cast("int").alias("grade")
    ).dropna()
    sample_df = broadcast(deterministic_sample(valid_labels_df, max_examples))
    train_df = materialize(
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("grade").alias("grade"))
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .select("grade", array_distinct(tokenize_lowercase()).alias("words"))
    )
    terms = _select_terms(train_df, max_terms)
    matched_terms = array_intersect("words", array_literal(terms, "string"))
    table = train_df.select(
        xxhash64("words").alias("order"), "grade", matched_terms.alias("terms")
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("grade", "ascending")])
    term_lists = table["terms"].combine_chunks()
    grades = table["grade"].to_numpy()
    rows = pc.list_parent_indices(term_lists).to_numpy()
    columns = lookup_vocabulary_indices(term_lists.flatten(), terms)
    examples = _TermMatrix(terms, rows, columns, len(table))

    model = _fit(examples, grades)
    if toxic_grades and model.grades == [0, 1]:
        return _fit(
            examples, _grade_by_abusive_terms(examples, grades, model, toxic_grades)
        )
    return model


def score(
    docs: DataFrame, model: SeverityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Add ``severity``, ``p_toxic`` and a ``toxic`` flag, true when ``p_toxic >= threshold``.

    Each full text is scored independently without a shuffle, so duplicate rows get the same score.
    Null or empty text scores the same as text with no in-vocabulary terms.
    """
    return with_struct_fields(docs, model.verdict()).withColumn(
        "toxic", col("p_toxic") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score`` would flag as toxic, leaving the columns unchanged."""
    return docs.filter(model.verdict()["p_toxic"] < threshold)


def _select_terms(train_df: DataFrame, max_terms: int) -> list[str]:
    """Select the top terms by G-test statistic among those with an above-average toxic rate."""
    is_toxic = (col("grade") > 0).cast("double")
    base_rate = train_df.agg(avg(is_toxic)).first()[0]
    if base_rate in (None, 0, 1):
        return []

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    toxic_rate = col("share")
    g_statistic = (
        2
        * col("texts")
        * (kl_term(toxic_rate, base_rate) + kl_term(1 - toxic_rate, 1 - base_rate))
    )
    top_terms_df = (
        train_df.select(explode("words").alias("term"), "grade")
        .filter(length("term") <= MAX_TERM_CHARS)
        .groupBy("term")
        .agg(F.count("*").alias("texts"), avg(is_toxic).alias("share"))
        .filter((toxic_rate > base_rate) & (g_statistic >= MIN_CHI_SQUARE))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms_df.collect()]


def _fit(examples: _TermMatrix, grades: np.ndarray) -> SeverityModel:
    """Maximise the penalised likelihood, fitting threshold gaps in log space to enforce order."""
    levels, level_ids = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return SeverityModel([], [], levels.tolist() or [0], [])
    num_terms = len(examples.terms)
    # Apply a stronger L2 penalty to terms that also appear in non-toxic texts.
    penalty = REG_PARAM * (1 + examples.per_term(grades == 0))

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_terms], *np.exp(params[num_terms + 1 :])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_terms]
        bounds = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = examples.scores(weights)
        upper = bounds[level_ids + 1] - scores
        lower = bounds[level_ids] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_upper = -_sigmoid(-upper) - (1 / gap_factor - 1)
        grad_lower = _sigmoid(lower) + (1 / gap_factor - 1)
        grad_thresholds = (
            np.bincount(level_ids, grad_upper)[:-1]
            + np.bincount(level_ids, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.exp(params[num_terms + 1 :]),
        ]
        grad_weights = penalty * weights - examples.per_term(grad_upper + grad_lower)
        return loss.sum() + penalty @ weights**2 / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    with np.errstate(all="ignore"):
        solution = minimise(objective, np.zeros(num_terms + len(levels) - 1))
    return SeverityModel(
        examples.terms,
        solution[:num_terms].tolist(),
        levels.tolist(),
        unpack_thresholds(solution).tolist(),
    )


def _grade_by_abusive_terms(
    examples: _TermMatrix,
    binary_labels: np.ndarray,
    model: SeverityModel,
    toxic_grades: int,
) -> np.ndarray:
    """Bin toxic examples into similarly sized grades by quantiles of their abusive term count."""
    is_abusive = np.array(model.weights) >= model.thresholds[0] / 3
    abusive_counts = examples.scores(is_abusive.astype(float))
    bin_edges = np.quantile(
        abusive_counts[binary_labels > 0], np.arange(1, toxic_grades) / toxic_grades
    )
    return binary_labels * (1 + np.searchsorted(bin_edges, abusive_counts))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
