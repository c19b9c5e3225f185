"""Check SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from mobility.llm import jobs, simhash
from mobility.llm.components import find_component_roots
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    split,
    words,
    write_corpus,
)
from tests.support import rows


def plain_fingerprint(text: str | None) -> int:
    tokens = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + 4]).encode(), 42) for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups |= dict.fromkeys(groups[dst], groups[src])
    return {node: min(group) for node, group in groups.items()}


def reference_hamming_pairs(fingerprints: dict, max_distance: int = 4) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    tokens = words(seed, 300)
    near_duplicates = []
    for edit in range(count):
        tokens[rng.randrange(len(tokens))] = f"edit{edit}"
        near_duplicates.append(" ".join(tokens))
    return near_duplicates


def test_job_matches_all_pairs_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        *generate_near_duplicates(1, 60),
        *generate_near_duplicates(2, 30),
    ]
    texts += [prose(3).replace("a", "A"), "two words", prose(99, 40_000)]
    random.Random(0).shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = reference_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints)
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 4
        for i, root in roots.items()
    )
    result = jobs.simhash_groups(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    assert rows(result) == [
        (i, f"{fingerprints[i]:016x}", roots[i]) for i in fingerprints
    ]


@pytest.mark.parametrize("count", [0, 10**3, 10**6, 10**9, 10**11])
def test_near_duplicate_pairs_match_under_at_least_one_mask(count):
    masks = simhash.block_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 40)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rng = random.Random(5)
    fingerprints = {
        -7 ^ sum(1 << bit for bit in rng.sample(range(48), 5)) for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = reference_connected_components(
        fingerprints, reference_hamming_pairs({value: value for value in fingerprints})
    )
    assert 1 < len(set(expected.values())) < 300
    assert (
        reference_connected_components(
            fingerprints, rows(simhash.build_spanning_edges(fingerprints_df))
        )
        == expected
    )


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, as_if_large, large
):
    if large:
        as_if_large()
    rng = random.Random(7)
    chain = rng.sample(range(1000), 40 if large else 400)
    edges = [*zip(chain, chain[1:]), *((2500, leaf) for leaf in range(2000, 2200))]
    edges += [rng.sample(range(-300, -1), 2) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(find_component_roots(edges_df)) == sorted(
        x for x in roots.items() if x[0] != x[1]
    )


@pytest.mark.parametrize("large", [False, True])
def test_deduplication_keeps_one_row_per_group(spark, as_if_large, large):
    if large:
        as_if_large()
    docs = make_documents([prose(1), prose(2), prose(1), None, "", prose(3)])
    docs += [
        docs[1],
        docs[1],
        {"text": prose(3)},
        {"text": prose(4)},
        {"doc_id": 2, "text": "own"},
    ]
    deduplicated = simhash.drop_near_duplicates(make_df(spark, docs))
    expected = [(None, prose(4)), (0, prose(1)), (1, prose(2)), (2, "own"), (3, None)]
    assert rows(deduplicated, "doc_id", "text") == [*expected, (5, prose(3))]
