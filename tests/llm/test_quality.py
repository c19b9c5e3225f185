"""Check text counts against a pure Python reference and robust estimates against NumPy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mobility.llm import jobs, quality, robust
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    read_rows,
    split,
)
from tests.support import get_query_plan, rows


def reference_counts(text: str | None) -> tuple:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        duplicate_lines,
        len(repeated),
    )


def reference_log_det(points: np.ndarray, floor: float, correction: float) -> float:
    """Return the lowest covariance log-determinant reached by MCD C-steps from random starts."""
    rng = np.random.default_rng(0)
    min_log_det = np.inf
    for _ in range(30):
        subset = rng.choice(points, 5)
        for _ in range(25):
            scatter = correction * np.cov(subset.T, bias=True) + floor**2 * np.eye(3)
            offsets = points - subset.mean(axis=0)
            distances = (offsets @ np.linalg.inv(scatter) * offsets).sum(axis=1)
            subset = points[np.argsort(distances)[: int(np.ceil(0.75 * len(points)))]]
        min_log_det = min(min_log_det, np.linalg.slogdet(scatter)[1])
    return min_log_det


def test_text_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b",
        "a b c\na b c d\n\n \n \na b c\na b c\r\n#<é>|",
    ]
    texts += [prose(1), prose(2, 30) + "\n" + prose(2, 60), prose(3, 60_000)]
    counts = quality.compute_text_counts(
        make_df(spark, make_documents(texts)).repartition(2), "doc_id"
    )
    expected = [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    assert rows(counts, "doc_id", *quality.COUNT_COLUMNS) == expected
    assert "Python" not in get_query_plan(counts)


def test_chi_square_quantiles_match_published_values():
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert robust.chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


@pytest.mark.parametrize("large", [False, True])
def test_mcd_tolerates_20_percent_outliers_and_minimizes_determinant(
    spark, as_if_large, large
):
    if large:
        as_if_large()
    rng = np.random.default_rng(1)
    transform = np.array([[1, 0.8, 0], [0, 0.6, 0], [0, 0.3, 2]])
    groups = {key: rng.normal(size=(1500, 3)) @ transform + 10 * key for key in (0, 1)}
    groups[1][:300] = rng.normal(size=(300, 3)) / 10 + [14, 6, 10]
    groups[2] = np.ones((4, 3))
    records = [
        {"key": key, "vector": list(x)}
        for key, points in groups.items()
        for x in points
    ]
    points = spark.createDataFrame(pa.Table.from_pylist(records))
    estimates = {row.key: row for row in robust.fit_mcd(points, [0.01] * 3).collect()}

    correction = 0.75 / robust.chi_square_cdf(robust.chi_square_quantile(0.75, 3), 5)
    for key, estimate in estimates.items():
        min_log_det = reference_log_det(groups[key], 0.01, correction)
        assert estimate.log_det == pytest.approx(min_log_det, abs=0.03)
        assert estimate.centre == pytest.approx([[0, 10, 1][key]] * 3, abs=0.25)
    covariance = np.linalg.inv(np.reshape(estimates[0].precision, (3, 3)))
    assert covariance == pytest.approx(transform.T @ transform, rel=0.25, abs=0.25)


def test_outlier_detection_is_per_group_and_robust_to_duplicates(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed, 100 + seed).replace(" ", "| ")

    inliers = make_documents(prose(seed, 100 + seed) for seed in range(60))
    inliers += make_documents(
        map(make_table_text, range(35)), 100, lang=None, source=None
    )
    inliers += make_documents([prose(70, 50)], 200, source="small")
    inliers += make_documents([make_table_text(71)], 300, lang="too rare to judge")
    outliers = make_documents(
        [make_table_text(72)] * 200
        + [prose(73).upper(), prose(74, 49), *EDGE_CASE_TEXTS],
        400,
    )
    outliers += make_documents([prose(75)], 700, lang=None, source=None)
    outliers += make_documents([make_table_text(76)], 800, source="small")
    filtered = quality.drop_low_quality(make_df(spark, inliers + outliers))
    assert rows(filtered, "doc_id") == [(doc["doc_id"],) for doc in inliers]


def test_quality_filter_agrees_with_held_out_labels(spark, sample_data):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_data, "labels")}
    predictions = jobs.quality_outliers(spark, sample_data).collect()
    for row in predictions:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    confusion = Counter(
        (labels.get(row.doc_id), row.kept) for row in predictions if not row.base_failed
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 2 * confusion[0, True]
    )
