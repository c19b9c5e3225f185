"""Check that the Feistel shuffle is a permutation and that row rank determines shard and slot."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from mobility.llm import jobs, sharding
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_df, write_corpus
from tests.support import get_query_plan, rows


def collect_permuted_ids(spark, total: int, seed: int = 0) -> list[int]:
    permuted = sharding.permute_index(col("id"), total, seed).alias("image")
    return [
        permuted_id
        for _, permuted_id in rows(spark.range(total).select("id", permuted))
    ]


@pytest.mark.parametrize("total", [1, 2, 3, 10, 64, 65, 10_001])
def test_cycle_walking_permutes_any_number_of_rows(spark, total):
    assert sorted(collect_permuted_ids(spark, total)) == list(range(total))


def test_permutation_is_well_shuffled_and_depends_on_seed(spark):
    permuted = collect_permuted_ids(spark, 5000)
    assert permuted != collect_permuted_ids(spark, 5000, seed=1)
    assert 0.47 < sum(a < b for a, b in zip(permuted, permuted[1:])) / 5000 < 0.53
    assert 2300 < sum(permuted[:500]) / 500 < 2700


def test_trillions_of_rows_do_not_overflow(spark):
    total = 2**44 + 12345
    ids = spark.range(total - 100, total)
    permuted = {
        row[0] for row in ids.select(sharding.permute_index(col("id"), total)).collect()
    }
    assert len(permuted) == 100 and all(
        0 <= permuted_id < total for permuted_id in permuted
    )


def test_shard_and_slot_are_derived_from_doc_id_rank(spark):
    ids = [None, -(2**63) + 1, *(i**3 - 999 for i in range(3000)), 2**63 - 1]
    docs = make_df(spark, [{"doc_id": doc_id} for doc_id in reversed(ids)]).repartition(
        5
    )
    sharded = sharding.assign_shards(docs, 7, seed=3)
    positions = collect_permuted_ids(spark, len(ids), seed=3)
    expected = [(doc_id, pos % 7, pos // 7) for doc_id, pos in zip(ids, positions)]
    assert rows(sharded, "doc_id", "shard", "slot") == expected
    assert "Python" not in get_query_plan(sharded)


def test_hot_key_and_duplicate_rows_get_contiguous_slots_regardless_of_partitioning(
    spark,
):
    hot_key_rows = [{"doc_id": 50, "text": str(i // 2)} for i in range(1000)]
    docs = make_df(spark, make_documents(map(str, range(2000))) + hot_key_rows)
    first, second = (
        rows(sharding.assign_shards(docs.repartition(n), 8)) for n in (1, 6)
    )
    assert first == second
    assert sorted(slot * 8 + shard for *_, shard, slot in first) == list(range(3000))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded = sharding.assign_shards(
        make_df(spark, make_documents(map(str, range(100)))), 3
    )
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_job_reports_size_and_checksum_and_balances_shards(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 3 + ["last"]
    result = jobs.shard_assignment(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (i, len(b) + 1, zlib.crc32(b), "rows", None) for i, b in enumerate(encoded)
    ]
    assert (
        rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
    assert sorted(Counter(rows(result, "shard")).values()) == [3] * 7 + [4]
