"""Test source mixing: target sizes, sampling rates and resampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from mobility.llm import jobs, mixing
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, split, write_corpus
from tests.support import assert_same_rows, rows


def compute_source_rates(spark, *sources: tuple, **options):
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return mixing.compute_sampling_rates(sources_df, **options)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a10", "a2", "é", "￿", "😀", None]
    sources = spark.createDataFrame(
        [(n, 1) for n in names], "source string, source_size long"
    )
    weights = dict(
        rows(mixing.with_cyclic_weights(sources, [1, 2, 3]), "source", "weight")
    )
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # From a budget of 1000, b and c initially get 333 and 500. Redistributing c's excess then
    # pushes b over its cap of 450.
    rates = compute_source_rates(
        spark, ("a", 840, 1.0), ("b", 150, 2.0), ("c", 10, 3.0), ("d", 0, 1.0)
    )
    assert_same_rows(
        rows(rates, "source", "target", "rate"),
        [("a", 520.0, 520 / 840), ("b", 450.0, 3.0), ("c", 30.0, 3.0), ("d", 0.0, 0.0)],
    )


def test_weighted_sources_get_max_rate_when_budget_exceeds_all_caps(spark):
    rates = compute_source_rates(
        spark, ("a", 10, 1.0), ("b", 20, 5.0), ("c", 5, None), budget_share=9
    )
    assert rows(rates, "source", "rate") == [("a", 3.0), ("b", 3.0), ("c", 0.0)]


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    source = when(col("id") % 4 > 0, "large")
    docs = spark.range(20_000).select(col("id").alias("doc_id"), source.alias("source"))
    rates = compute_source_rates(spark, ("large", 15_000, 2.0), (None, 5000, 3.0))
    resampled = rows(mixing.resample_corpus(docs, rates))
    for name, min_copies, target in [("large", 0, 8000), (None, 2, 12_000)]:
        copies = Counter(
            doc_id for doc_id, doc_source in resampled if doc_source == name
        )
        assert set(copies.values()) <= {min_copies, min_copies + 1}
        assert copies.total() == pytest.approx(target, rel=0.03)
    assert rows(mixing.resample_corpus(docs.repartition(3), rates)) == resampled
    assert rows(mixing.resample_corpus(docs, rates, seed=1)) != resampled
    copy_counts = rows(
        mixing.with_copy_counts(docs, rates).filter("copies > 0"), "doc_id", "copies"
    )
    assert dict(copy_counts) == Counter(doc_id for doc_id, _ in resampled)


def test_source_mix_counts_all_words(spark, tmp_path):
    docs = make_documents(EDGE_CASE_TEXTS) + make_documents(
        ["a b", "c"], 100, source=None
    )
    result = rows(jobs.source_mix(spark, write_corpus(tmp_path, documents=docs)))
    word_counts = [len(split(doc["text"])) for doc in docs]
    assert [row[1] for row in result] == word_counts
    assert result[-2:] == [(100, 2, 3, 9.0, 6, 3), (101, 1, 3, 9.0, 3, 3)]
    assert {row[2:4] for row in result[:-2]} == {
        (sum(word_counts) - 3, sum(word_counts) - 9)
    }
