"""Repeated passages against a count of every window."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from mobility.llm import burrows_wheeler, jobs, repeats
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


def reference_repeat_removal(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list]]:
    """Each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[at : at + length] for at in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for own in windows for window in own)
    results = []
    for data, own in zip(encoded, windows):
        removed = bytearray(len(data))
        for at, window in enumerate(own):
            if counts[window] > 1:
                removed[at : at + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removed)]
        results.append(
            (bytes(byte for byte, gone in zip(data, removed) if not gone), spans)
        )
    return results


def reference_word_spans(texts: list[str | None], length: int) -> list[list]:
    """Each text's ranges of words that lie in a repeated window."""
    worded = [tuple(split(text)) for text in texts]
    windows = [
        [own[at : at + length] for at in range(len(own) - length + 1)] for own in worded
    ]
    counts = Counter(window for own in windows for window in own)
    results = []
    for text, own in zip(worded, windows):
        covered = bytearray(len(text))
        for at, window in enumerate(own):
            if counts[window] > 1:
                covered[at : at + length] = b"\1" * length
        results.append([match.span() for match in re.finditer(b"\1+", covered)])
    return results


@search_settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=60), st.integers(1, 70)
)
def test_backward_extension_gives_the_common_prefixes_up_to_the_limit(values, limit):
    data = np.array(values, np.uint8)
    ring = bytes(values) * (limit + 1)
    prefixes = sorted(ring[at : at + limit] for at in range(len(data)))
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    order = burrows_wheeler.build_cyclic_suffix_array(data, limit)
    assert [ring[at : at + limit] for at in order] == prefixes
    assert burrows_wheeler.build_lcp_array(data[order - 1], limit).tolist() == expected


@search_settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("ab\n", min_size=1, max_size=9), min_size=1),
    st.integers(1, 12),
    st.data(),
)
def test_equal_windows_share_an_anchor_that_is_listed_twice(periods, length, more):
    texts = [period.encode() * length + b"ab"[: len(period) % 3] for period in periods]
    batch = pa.record_batch({"key": texts, "data": texts, "copies": [1] * len(texts)})
    [anchored] = repeats._find_anchors(
        [batch], length, choices=more.draw(st.integers(1, length))
    )
    uses = Counter(anchored["anchors"].flatten().to_pylist())
    anchors_of = defaultdict(list)
    for text, row in zip(texts, anchored.to_pylist()):
        assert [0, *row["ends"]] == [*row["starts"], len(text) - length + 1]
        for anchor, start, end in zip(row["anchors"], row["starts"], row["ends"]):
            for at in range(start, end):
                anchors_of[text[at : at + length]].append(anchor)
    for anchor, *again in anchors_of.values():
        assert not again or (set(again) == {anchor} and uses[anchor] > 1)


def test_a_block_too_large_for_packed_keys_is_sorted_all_the_same():
    data = np.random.default_rng(0).integers(0, 256, 2**21 + 500, np.uint8)
    data[-100:-50] = data[1000:1050]
    data[[999, 1050]] = ~data[[-101, -50]]
    found = burrows_wheeler.find_repeat_starts(data, np.ones(len(data), np.int8), 49)
    assert np.flatnonzero(found).tolist() == [
        1000,
        1001,
        len(data) - 100,
        len(data) - 99,
    ]


def test_the_job_removes_exactly_the_bytes_of_repeated_windows(spark, tmp_path):
    passage = prose(100, 150)
    plain = prose(101, 400).replace("ü", "u")
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{prose(i, 40)} {passage} {prose(i + 50, 90)}" for i in range(6)],
        *[
            f"1{plain[:399]}1",
            f"2{plain[:399]}2",
            f"3{plain[500:900]}3",
            f"4{plain[500:900]}",
        ],
        *[plain[1000:1200], plain[1200:1400], plain[1000:1400]],
        *["é" + plain[1500:1899], "©" + plain[1500:1899]],
        f"{prose(7)} between {prose(7)}",
        *[prose(8, 9000), prose(8, 9000).replace("zaza", "changed")],
        *[prose(9)] * 3,
    ]
    repeated = [
        sum(end - start for start, end in own)
        for own in reference_word_spans(texts, 51)
    ]
    expected = [
        (
            i,
            size,
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
            repeated[i],
        )
        for i, (kept, spans) in enumerate(reference_repeat_removal(texts, 400))
        for size in [len((texts[i] or "").encode())]
    ]
    result = jobs.repeated_passages(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    assert rows(result) == expected


def test_the_job_reports_passages_of_over_fifty_words_too_short_to_remove(
    spark, tmp_path
):
    long, short = (" ".join(words(seed, count)) for seed, count in [(1, 51), (2, 50)])
    assert len(long.encode()) < 390
    texts = [
        f"a {long} b",
        f"c {long}",
        long.replace(" ", "\n"),
        f"d {short} e",
        f"f {short} g",
    ]
    result = jobs.repeated_passages(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    found = rows(result, "doc_id", "n_removed", "n_repeated_words")
    assert found == [(0, 0, 51), (1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0)]


@pytest.mark.parametrize(("length", "large"), [(1, False), (6, True), (51, False)])
def test_repeated_words_are_exact_when_homes_overflow(
    spark, monkeypatch, as_if_large, length, large
):
    monkeypatch.setattr(repeats, "FREQUENT_ANCHOR", 4)
    monkeypatch.setattr(repeats, "HOME_LIMIT_BYTES", 150)
    if large:
        as_if_large()
    draw = random.Random(length)
    parts = [" ".join(words(seed, draw.randint(1, length))) for seed in range(8)]
    gaps = draw.choices([" ", "\n", " \t\r\x0b\x0c"], k=80)
    texts = [
        gap.join(draw.choices([*parts, *"123"], k=draw.randint(0, 9))) for gap in gaps
    ]
    texts += [*EDGE_CASE_TEXTS, "on and " * 60]

    result = repeats.remove_repeats(
        make_df(spark, make_documents(texts)), 10_000, min_words=length
    )
    found = [
        list(map(tuple, row.repeated_word_spans))
        for row in result.sort("doc_id").collect()
    ]
    assert found == reference_word_spans(texts, length)


@search_settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("aé \n", max_size=40), min_size=1), st.integers(1, 6), st.data()
)
def test_equal_word_windows_share_an_anchor_across_batches(texts, length, more):
    batches = [
        pa.record_batch({"key": some, "data": [text.encode() for text in some]})
        for at in range(0, len(texts), 3)
        for some in [texts[at : at + 3]]
    ]
    anchored = repeats._find_anchors(
        batches, length, more.draw(st.integers(1, length)), repeats.WordTokens
    )
    anchors_of = defaultdict(set)
    for text, row in zip(
        map(split, texts), pa.Table.from_batches(anchored).to_pylist()
    ):
        assert [0, *row["ends"]] == [*row["starts"], max(len(text) - length + 1, 0)]
        for anchor, start, end in zip(row["anchors"], row["starts"], row["ends"]):
            for at in range(start, end):
                anchors_of[tuple(text[at : at + length])].add(anchor)
    assert all(len(anchors) == 1 for anchors in anchors_of.values())


@pytest.mark.parametrize(("length", "large"), [(1, False), (12, True), (60, False)])
def test_overflowing_homes_start_over_without_losing_a_repeat(
    spark, monkeypatch, settings, as_if_large, length, large
):
    limits = dict(
        STRETCH_BYTES=64, FREQUENT_ANCHOR=4, BLOCK_BYTES=2000, HOME_LIMIT_BYTES=150
    )
    for name, limit in limits.items():
        monkeypatch.setattr(repeats, name, limit)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    if large:
        as_if_large()
    draw = random.Random(length)
    parts = [
        "".join(draw.choices("abé\n", k=draw.randint(1, length))) for _ in range(12)
    ]
    texts = [
        "".join(draw.choices([*parts, *"12345"], k=draw.randint(0, 9)))
        for _ in range(80)
    ]
    texts += ["a" * 300, "ab" * 100, "once: Ω"]
    docs = make_documents(texts)
    docs += [docs[0], {"text": texts[1] + "!"}, {"doc_id": 2, "text": "?" + texts[3]}]

    result = repeats.remove_repeats(make_df(spark, docs), length).collect()
    found = [
        (row.text, (row.kept_bytes, list(map(tuple, row.repeated_spans))))
        for row in result
    ]
    texts = [doc["text"] for doc in docs]
    assert sorted(found) == sorted(zip(texts, reference_repeat_removal(texts, length)))


@pytest.mark.parametrize(
    "common", [prose(1, 30), "on and " * 40], ids=["passage", "periodic"]
)
def test_text_that_many_documents_share_is_not_cut_up_for_each_of_them(
    spark, monkeypatch, common
):
    monkeypatch.setattr(repeats, "FREQUENT_ANCHOR", 16)
    monkeypatch.setattr(repeats, "HOME_LIMIT_BYTES", 12_000)
    look_up, pieces_by_level = repeats.look_up, []

    def counting_pieces(pieces, found, keys):
        if keys == ["piece"]:
            pieces_by_level.append(pieces.count())
        return look_up(pieces, found, keys)

    monkeypatch.setattr(repeats, "look_up", counting_pieces)
    # Some texts also share their opening, and only a search between blocks can show that.
    texts = [
        f"{prose(i % 380 + 2, 9)}{i % 380}{common}{i}{prose(i + 500, 9)}"
        for i in range(400)
    ]
    result = (
        repeats.remove_repeats(make_df(spark, make_documents(texts)), 100)
        .orderBy("doc_id")
        .collect()
    )
    found = [(row.kept_bytes, list(map(tuple, row.repeated_spans))) for row in result]
    assert found == reference_repeat_removal(texts, 100)
    assert len(pieces_by_level) > 1 and sum(pieces_by_level) < 10 * len(texts)


@search_settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("ab\n", min_size=4, max_size=20), min_size=1), st.integers(1, 4)
)
def test_a_dealt_block_passes_on_each_of_its_windows_once(pieces, length):
    def windows(data: bytes) -> list[bytes]:
        return [data[at : at + length] for at in range(len(data) - length + 1)]

    pieces = {
        number.to_bytes(16): piece.encode() for number, piece in enumerate(pieces)
    }
    block = [
        dict(home=0, is_dealt=True, key=key, data=pieces[key], copies=1)
        for key in pieces
    ]
    [searched] = repeats._search_batches([pa.RecordBatch.from_pylist(block)], length)
    passed_on = []
    for key, data in map(dict.values, searched["excerpts"].flatten().to_pylist()):
        assert pieces[key[:16]].startswith(data, int.from_bytes(key[16:]))
        passed_on += windows(data)
    assert sorted(passed_on) == sorted(
        {one for data in pieces.values() for one in windows(data)}
    )


def test_stripped_texts_lose_the_characters_that_a_span_divides(spark):
    docs = make_df(spark, make_documents(["1é shared é1", "2© shared è2", "own", None]))
    assert rows(repeats.strip_repeats(docs, 8), "text") == [
        (None,),
        ("11",),
        ("22",),
        ("own",),
    ]
