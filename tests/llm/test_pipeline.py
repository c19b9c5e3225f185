"""End-to-end tests for the corpus pipeline. The toxic term is synthetic."""

from collections import Counter

import corpus_pipeline
from mobility.sources.warehouse import Warehouse
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents,
    prose,
    write_corpus,
)
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, warehouse):
    clean = make_documents(map(prose, range(60))) + make_documents(
        [prose(60, 20_000)], 60, source="books"
    )
    clean += make_documents(
        EDGE_CASE_TEXTS[:1] + EDGE_CASE_TEXTS[3:], 70, lang=None, source=None
    )
    toxic = make_documents([f"{prose(seed)} blarx" for seed in range(100, 120)], 100)
    duplicates = [
        clean[5],
        *make_documents(
            [prose(1), prose(60, 20_000) + " more", *EDGE_CASE_TEXTS[1:3]], 200
        ),
    ]
    contaminated = make_documents([f"{prose(300)} {prose(301, 25)}"], 300)
    labels = [
        {"doc_id": i, "toxic": int(i >= 100)} for i in [*range(50), *range(100, 115)]
    ]
    data_dir = write_corpus(
        tmp_path / "data",
        documents=clean + toxic + duplicates + contaminated,
        labels=labels,
        benchmark=[{"item_id": 0, "text": prose(301, 25)}],
    )
    corpus_pipeline.main(
        [data_dir, str(tmp_path / "shards"), "--warehouse-dir", str(warehouse)]
    )
    shards = spark.read.parquet(str(tmp_path / "shards"))

    stage_outputs = [
        Warehouse(spark, warehouse).load(name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.columns == TABLE_SCHEMAS["documents"].names for df in stage_outputs[:-1]
    )
    id_counts = [
        Counter(doc_id for (doc_id,) in rows(df, "doc_id")) for df in stage_outputs
    ]
    expected = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert id_counts[:3] == [
        Counter(doc["doc_id"] for doc in docs) for docs in expected
    ]
    assert id_counts[3] == id_counts[4] and id_counts[3].keys() <= id_counts[2].keys()
    assert {id_counts[3][doc_id] for doc_id in range(60)} == {2, 3} and id_counts[3][
        70
    ] == 3
    positions = sorted(
        slot * 8 + shard for shard, slot in rows(shards, "shard", "slot")
    )
    assert positions == list(range(id_counts[3].total()))


def test_empty_tables_produce_empty_shards(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert shards.isEmpty() and shards.columns == [
        *TABLE_SCHEMAS["documents"].names,
        "shard",
        "slot",
    ]
