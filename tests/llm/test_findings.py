"""Test that joins with findings too large to broadcast shuffle only the matching documents."""

import pytest
from pyspark.sql.functions import expr, lit

from mobility.llm.columns import (
    join_document_annotations,
    document_key,
    drop_documents,
    join_sparse_results,
)
from mobility.session import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, write_corpus
from tests.support import get_query_plan, rows, count_shuffled_records

FINDING_CONDITION = "doc_id IS NULL OR doc_id % 100 = 0"


@pytest.fixture
def docs(spark, tmp_path, as_if_large):
    as_if_large()
    corpus = make_documents([*EDGE_CASE_TEXTS, *map(str, range(3000))])
    data_dir = write_corpus(
        tmp_path, documents=[*corpus, *corpus[:2], {"doc_id": None}]
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture
def findings(docs):
    annotations = docs.filter(FINDING_CONDITION).select(
        document_key().alias("key"), lit(1).alias("note")
    )
    return materialize(annotations.distinct())


def test_unannotated_documents_are_not_shuffled(docs, findings):
    annotated = join_document_annotations(docs, findings, {"note": lit(0)})
    assert rows(annotated) == rows(
        docs.withColumn("note", expr(FINDING_CONDITION).cast("int"))
    )
    assert count_shuffled_records(annotated) < 200


def test_retained_documents_are_not_shuffled(docs, findings):
    retained = drop_documents(docs, findings.withColumnRenamed("key", "document"))
    assert rows(retained) == rows(docs.filter(f"NOT ({FINDING_CONDITION})"))
    assert count_shuffled_records(retained) < 200


def test_inner_join_scans_corpus_once(docs, findings):
    joined = join_sparse_results(
        docs.withColumn("key", document_key()), findings, "key", "inner"
    )
    assert get_query_plan(joined).count("ReadSchema") == 1
    assert rows(joined, *docs.columns) == rows(docs.filter(FINDING_CONDITION))
    assert count_shuffled_records(joined) < 200
