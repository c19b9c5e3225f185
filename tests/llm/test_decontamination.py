"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

import random
from itertools import combinations

import pytest
import regex

from mobility.llm import decontamination, jobs
from mobility.llm.decontamination import SeedFamily
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    words,
    write_corpus,
)
from tests.support import get_query_plan, rows


def has_overlap(text: str | None, item: str | None) -> bool:
    doc_words, item_words = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (x or "").lower()) for x in (text, item)
    )
    min_matches = min(len(item_words), 11)
    for offset in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 7 else ()
    ):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == w
            for i, w in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item_words))
        ):
            return True
    return False


def items(texts) -> list[dict]:
    return [{"item_id": i, "text": text} for i, text in enumerate(texts)]


def replace_words(passage: list[str], positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(passage)
    )


def test_seed_family_rejects_lossy_or_malformed_masks():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(masks=("111111",))
    with pytest.raises(ValueError, match="ones and zeros"):
        SeedFamily(masks=("0110",))


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark):
    passage = words(1, 13)
    edits = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    docs = make_df(
        spark,
        make_documents(
            f"{prose(2, 9)} {replace_words(passage, positions)} end"
            for positions in edits
        ),
    )
    benchmark = make_df(spark, items([" ".join(passage)]), "benchmark")
    flagged = decontamination.flag_contaminated(docs, benchmark)
    assert rows(flagged, "doc_id", "contaminated") == list(
        enumerate(len(e) == 2 for e in edits)
    )
    plan = get_query_plan(decontamination.find_benchmark_overlaps(docs, benchmark))
    assert "Python" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("large", [False, True])
def test_benchmark_leaks_matches_brute_force_reference(
    spark, tmp_path, as_if_large, large
):
    if large:
        as_if_large()
    rng = random.Random(3)
    passages = [words(100 + size, size) for size in (6, 7, 9, 11, 12, 14, 30, 45)]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(150):
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([10, 12, 99])
        ]
        edited = replace_words(
            passage, [rng.randrange(15) for _ in range(rng.randrange(4))]
        )
        formatted = rng.choice([edited, edited.upper(), edited.replace(" ", ",\n ")])
        texts.append(
            f"{prose(seed, rng.choice([0, 20]))} {formatted} {prose(seed, seed % 3)}"
        )
    item_texts = [
        *map(" ".join, passages),
        None,
        "",
        "again " * 20,
        " ".join(passages[-1]),
    ]
    expected = [
        (i, any(has_overlap(text, item) for item in item_texts))
        for i, text in enumerate(texts)
    ]
    assert 20 < sum(contaminated for _, contaminated in expected) < 130
    data_dir = write_corpus(
        tmp_path, documents=make_documents(texts), benchmark=items(item_texts)
    )
    assert (
        rows(jobs.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


def test_locates_overlap_at_end_of_long_document(spark):
    passage = " ".join(words(1, 20))
    docs = make_df(spark, make_documents([f"{prose(2, 100_000)} {passage}"]))
    benchmark = make_df(spark, items(["unrelated", passage]), "benchmark")
    overlaps = decontamination.find_benchmark_overlaps(docs, benchmark).drop("document")
    assert rows(overlaps) == [(0, 1, 13, 100_000, 100_019)]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    docs = [
        {"doc_id": i, "text": prose(seed, 20)} for i in (None, 1, 1) for seed in (1, 2)
    ]
    benchmark = make_df(spark, [{"text": prose(1, 20)}], "benchmark")
    clean_docs = decontamination.drop_contaminated(make_df(spark, docs), benchmark)
    assert rows(clean_docs, "doc_id", "text") == [
        (i, prose(2, 20)) for i in (None, 1, 1)
    ]
