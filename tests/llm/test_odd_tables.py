"""Test every operator with empty input, nulls, duplicate rows and conflicting column names."""

from functools import partial

import pytest
from pyspark.sql.functions import col, create_map, lit

from mobility.llm import (
    decontamination,
    jobs,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from mobility.llm.pii_examples import generate_synthetic_examples
from mobility.session import run_concurrently
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_df, prose
from tests.support import rows

# Column names that the operators use internally or that need special handling, such as quoting.
CONFLICTING_COLUMNS = """key data words seed place part before position root document fingerprint rate weight
    wins leaks faults vector spans cuts fields_ noted_key noted_rate Copies grade a.b""".split()
ROWS = [
    *make_documents([*EDGE_CASE_TEXTS, prose(1)]),
    *make_documents([prose(2)], 50) * 2,
    {},
    {"text": prose(3)},
]


def scored(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("grade"))
    return toxicity.score(docs, toxicity.train(docs, labels))


def make_benchmark_df(docs):
    return make_df(
        docs.sparkSession, [{"item_id": 1, "text": prose(2, 30)}, {}], "benchmark"
    )


def doubled(docs):
    return mixing.resample_corpus(
        docs, jobs.compute_mixing_rates(docs).withColumn("rate", lit(2))
    )


def tagged(docs):
    return pii.find_personal_data(
        docs, pii.train(generate_synthetic_examples(docs.sparkSession, 20))
    )


# Each entry is (operator, expected row count, a column it adds or None).
OPERATORS = {
    "personal data": (tagged, 13, "personal_data"),
    "toxicity": (scored, 13, "severity"),
    "flag leaks": (
        lambda df: decontamination.flag_contaminated(df, make_benchmark_df(df)),
        13,
        "item_id",
    ),
    "drop leaks": (
        lambda df: decontamination.drop_contaminated(df, make_benchmark_df(df)),
        11,
        None,
    ),
    "sharding": (partial(sharding.assign_shards, shards=3), 13, "shard"),
    "near duplicates": (simhash.drop_near_duplicates, 9, None),
    "repeats": (repeats.remove_repeats, 13, "repeated_spans"),
    "quality": (quality.drop_low_quality, 4, None),
    "licenses": (licenses.scan_licenses, 13, "n_words"),
    "mixing": (doubled, 26, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_and_empty_input(spark, name):
    operator, expected_count, added_col = OPERATORS[name]
    extra_cols = {column: lit(column) for column in CONFLICTING_COLUMNS}
    extra_cols |= {
        "nested": create_map(lit("a"), lit(1)),
        added_col or "spare": lit("stale"),
    }

    def check_output(input_rows: list[dict], row_count: int) -> None:
        docs = make_df(spark, input_rows).withColumns(extra_cols)
        result = operator(docs).toArrow()
        assert (
            result.column_names[: len(docs.columns) if added_col else None]
            == docs.columns
        )
        assert len(set(result.column_names)) == result.num_columns
        assert (
            rows(result, *CONFLICTING_COLUMNS)
            == [tuple(CONFLICTING_COLUMNS)] * row_count
        )
        assert not added_col or "stale" not in result[added_col].to_pylist()

    run_concurrently(
        spark, partial(check_output, ROWS, expected_count), partial(check_output, [], 0)
    )
