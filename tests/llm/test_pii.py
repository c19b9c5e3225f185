"""Tests for PII patterns, Viterbi decoding and the CRF tagger. All PII here is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from mobility.llm import crf, jobs, pii
from mobility.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def tagger(spark) -> pii.Tagger:
    return pii.train(generate_synthetic_examples(spark))


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        doubled = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 12 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 9 <= len(extract_digits(x)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_matches(spark, tagger, texts) -> list[list[tuple[str, str]]]:
    result = pii.find_personal_data(make_df(spark, make_documents(texts)), tagger).sort(
        "doc_id"
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.personal_data]
        for row in result.collect()
    ]


def test_viterbi_and_log_partition_match_brute_force():
    rng = np.random.default_rng(2)
    lengths = [3, 1, 6, 2, 6, 4]
    model = crf.LinearChainCRF(rng.normal(size=(20, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(0, 20, (2, sum(lengths)))
    layout = crf.SequenceLayout(
        np.concatenate([np.arange(length) == 0 for length in lengths])
    )
    best_labels, log_partition = [], 0.0
    for scores in np.split(
        model.emission[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        path_scores = {
            path: scores[range(len(path)), path].sum()
            + sum(model.transition[pair] for pair in zip(path, path[1:]))
            for path in product(range(3), repeat=len(scores))
        }
        best_labels += max(path_scores, key=path_scores.get)
        log_partition += np.logaddexp.reduce(list(path_scores.values()))
    assert model.viterbi(features, layout).tolist() == best_labels
    assert model.expectations(features[:, layout.order], layout)[0] == pytest.approx(
        log_partition
    )


def test_job_reports_exactly_the_valid_pattern_matches(spark, tmp_path):
    parts = [
        "a.b@c.de",
        "@",
        "x_y",
        "10.0.0.255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "é😀",
    ]
    parts += [
        "+1 (555) 010-9999",
        "+4111111111117",
        "4111-1111-1111-1112",
        *" .-+\n" * 2,
    ]
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=8)) for _ in range(300))]
    texts.append(prose(1, 20_000).replace("\n", " ") + " last@example.org")
    result = rows(
        jobs.personal_data(
            spark, write_corpus(tmp_path, documents=make_documents(texts))
        )
    )
    for text, (_, *counts, digest, spans) in zip(texts, result, strict=True):
        expected = reference_spans(text or "")
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in pii.PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in serialized] == serialized


def test_patterns_take_linear_time_on_long_runs():
    runs = ["a" * 10**6 + "@", "7" * 10**5 + ".1.1", "9" * 5000 + ".1.1.1"]
    assert pii.find_pattern_spans(" ".join(runs)) == []


def test_tagger_finds_held_out_spans(spark, tagger):
    tagged = pii.find_personal_data(
        generate_synthetic_examples(spark, 600, seed=1), tagger
    ).collect()
    expected = {(row.text, s.start, s.end, s.kind) for row in tagged for s in row.spans}
    predicted = {
        (row.text, *s[:3]): s.by_pattern for row in tagged for s in row.personal_data
    }
    tagger_spans = {span for span, by_pattern in predicted.items() if not by_pattern}
    assert len(expected & predicted.keys()) > 0.93 * len(expected)
    assert len(tagger_spans & expected) > 0.95 * len(tagger_spans)


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    texts = [
        "Über uns: please ask Dr. Órla Quenby about it, or call (555) 010-4477 today.",
        "write to quenby [at] example [dot] org\n"
        "they live at 42 Larkspur Street, with SSN 000-12-3456",
        "Released on 2024-03-16 as version 1.2.3 under the Apache License, Version 2.0.",
    ]
    assert collect_pii_matches(spark, tagger, texts) == [
        [("name", "Órla Quenby"), ("phone", "(555) 010-4477")],
        [
            ("email", "quenby [at] example [dot] org"),
            ("address", "42 Larkspur Street"),
            ("id", "000-12-3456"),
        ],
        [],
    ]


def test_false_positive_rate_is_low_on_texts_without_pii(spark, tagger, sample_data):
    texts = [
        doc["text"]
        for doc in read_rows(sample_data)
        if not reference_spans(doc["text"])
    ]
    assert (
        sum(map(bool, collect_pii_matches(spark, tagger, texts + EDGE_CASE_TEXTS)))
        <= len(texts) / 200
    )


def test_tagger_learns_entity_types_from_training_data(spark):
    examples = [
        (f"ünser badge ZX{n} opens door {n}", [("badge", 12, 17)])
        for n in range(100, 130)
    ]
    examples += [
        (None, None),
        ("", []),
        ("no span", [None, (None, 0, 2), ("badge", 50, 60)]),
    ]
    custom_tagger = pii.train(spark.createDataFrame(examples, LABELLED_SCHEMA))
    assert collect_pii_matches(
        spark, custom_tagger, ["my badge QQ777 opens gate 555"]
    ) == [[("badge", "QQ777")]]
    empty_tagger = pii.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_pii_matches(spark, empty_tagger, ["Mr. Quenby, a@b.co"]) == [
        [("email", "a@b.co")]
    ]


def test_redaction_replaces_spans_and_merges_overlaps(spark, tagger):
    texts = [None, "", "é 10.0.0.1@example.org and Mr. Quenby left"]
    redacted = pii.redact(make_df(spark, make_documents(texts)), tagger)
    assert rows(redacted, "text") == [
        (None,),
        ("",),
        ("é [EMAIL] and Mr. [NAME] left",),
    ]
