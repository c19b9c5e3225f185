"""Tests for WARC revisit resolution. All archive records are synthetic."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from mobility.llm.revisits import resolve_revisits
from mobility.llm.urls import canonical_url
from tests.support import rows

_STRING_COLUMNS = [
    "record_id",
    "warc_type",
    "target_uri",
    "profile",
    "truncated",
    "payload_digest",
]
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_STRING_COLUMNS, pa.string()),
        "warc_date": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
TAG = ("ETag", '"1"')
MONDAY = ("Last-Modified", "Monday")
FRIDAY = ("last-modified", "Friday")


def make_response(
    name: str, timestamp: int | None, *headers, url="http://a.example/", **overrides
) -> dict:
    return {
        "record_id": name,
        "warc_type": "response",
        "target_uri": url,
        "warc_date": (
            None if timestamp is None else dt.datetime.fromtimestamp(timestamp, dt.UTC)
        ),
        "http_status": 200,
        "headers": list(headers),
        "payload": f"body of {name}".encode(),
        **overrides,
    }


def make_revisit(*args, **overrides) -> dict:
    defaults = {
        "warc_type": "revisit",
        "profile": REVISIT_PROFILE_PREFIX + "server-not-modified",
        "http_status": 304,
    }
    return make_response(*args, **{**defaults, "payload": None, **overrides})


def make_archive_df(spark, records: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(records, RECORD_SCHEMA))


def test_url_variants_are_canonicalized(spark):
    expected = {
        " <HTTP://User:pw@WWW.Example.COM.:80#top> ": "http://www.example.com/",
        "https://a.example:443/x/./y/../Z/..": "https://a.example/x/",
        "https://a.example:80/../../x//y/": "https://a.example:80/x//y/",
        "http://a.example/%7euser%2f%c3%a9%2E%zz%": "http://a.example/~user%2F%C3%A9.%zz%",
        "http://a.example?b=2&utm_source=x&a=9&&a=1&gclid": "http://a.example/?a=9&a=1&b=2",
        "http://[2001:DB8::1]:8080?": "http://[2001:db8::1]:8080/",
        **dict.fromkeys([None, "", "a.example/x", "http://", "http://a.example:port/"]),
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == expected


def test_validators_determine_whether_payload_is_restored(spark):
    weak_etag = ("etag", ' W/"1" ')
    other_etag = ("ETag", '"2"')
    cases = [
        ([TAG, MONDAY], [TAG, FRIDAY], None, "resolved"),
        ([TAG], [weak_etag], None, "resolved"),
        ([weak_etag], [weak_etag], "md5:other", "resolved"),
        ([TAG, MONDAY], [MONDAY], None, "resolved"),
        ([], [], "SHA1:abc", "resolved"),
        ([TAG], [MONDAY], None, "unverified"),
        ([weak_etag], [TAG], None, "validator_mismatch"),
        ([TAG, MONDAY], [other_etag, MONDAY], None, "validator_mismatch"),
        ([MONDAY], [FRIDAY], None, "validator_mismatch"),
        ([TAG], [TAG], "sha1:xyz", "validator_mismatch"),
    ]
    records = []
    for case, (original_headers, revisit_headers, digest, _) in enumerate(cases):
        url = f"http://a.example/{case}"
        records.append(
            make_response(
                f"full{case}", 1, *original_headers, url=url, payload_digest="sha1:ABC"
            )
        )
        records.append(
            make_revisit(str(case), 2, *revisit_headers, url=url, payload_digest=digest)
        )
    for restore_unverified in (True, False):
        resolved = resolve_revisits(
            make_archive_df(spark, records), restore_unverified=restore_unverified
        )
        restored_outcomes = ["resolved", *["unverified"] * restore_unverified]
        assert rows(resolved, "record_id", "resolution", "payload") == [
            (
                str(case),
                outcome,
                (
                    f"body of full{case}".encode()
                    if outcome in restored_outcomes
                    else None
                ),
            )
            for case, (*_, outcome) in enumerate(cases)
        ]


def test_only_allowed_headers_override_original_headers(spark):
    preserved = [
        ("Content-Type", "text/html"),
        ("Content-Length", "9"),
        ("Server", "old"),
    ]
    updated = [
        ("cache-control", "max-age=9"),
        ("Set-Cookie", "b=2"),
        ("Set-Cookie", "c=3"),
        TAG,
    ]
    excluded = [
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "1"),
        (None, ""),
    ]
    stale = [("Cache-Control", "no-cache"), ("Set-Cookie", "a=1"), TAG]
    records = [
        make_response("full", 1, *stale, *preserved),
        make_revisit("again", 2, *excluded, *updated),
    ]
    [row] = resolve_revisits(make_archive_df(spark, records)).collect()
    assert (row.http_status, row.refers_to, row.headers) == (
        200,
        "full",
        preserved + updated,
    )


@pytest.mark.parametrize("chunks", ["1", "23"])
def test_each_revisit_resolves_to_latest_preceding_full_response(
    spark, settings, chunks
):
    settings("spark.sql.shuffle.partitions", chunks)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(9)
    full_responses = []
    ineligible = []
    revisits = []
    for index in range(900):
        url_kwargs = {"url": f"http://a.example/{rng.choice([0, rng.randrange(40)])}"}
        name = f"{index:03}"
        timestamp = rng.randrange(60)
        type_sample = rng.random()
        if type_sample < (0.01 if url_kwargs["url"].endswith("/0") else 0.3):
            full_responses.append(make_response(name, timestamp, TAG, **url_kwargs))
        elif type_sample > 0.9:
            overrides = rng.choice(
                [{"http_status": 206}, {"truncated": "time"}, {"warc_type": None}]
            )
            ineligible.append(
                make_response(name, timestamp, TAG, **url_kwargs, **overrides)
            )
        else:
            revisits.append(make_revisit(name, timestamp, TAG, **url_kwargs))

    def get_expected_row(revisit: dict) -> tuple:
        candidates = [
            (response["warc_date"], response["record_id"], response["payload"])
            for response in full_responses
            if response["target_uri"] == revisit["target_uri"]
            and response["warc_date"] < revisit["warc_date"]
        ]
        return revisit["record_id"], *max(candidates, default=[None] * 3)[1:]

    revisits += revisits[:5]
    resolved = resolve_revisits(
        make_archive_df(
            spark, full_responses + full_responses[:20] + ineligible + revisits
        )
    )
    actual = rows(resolved, "record_id", "refers_to", "payload")
    assert actual == sorted(map(get_expected_row, revisits))


def test_handles_nulls_other_profiles_and_column_name_collisions(spark):
    records = [
        make_response("full", 1, headers=None, payload=None),
        make_response("undated", None),
        make_response("nowhere", 1, url=None),
        make_revisit("bare", 2, headers=None, http_status=None),
        make_revisit("no address", 2, url=None),
        make_revisit("no date", None),
        make_revisit(
            "by digest",
            2,
            profile=REVISIT_PROFILE_PREFIX + "identical-payload-digest",
            http_status=200,
        ),
        {},
    ]
    extra_columns = [
        "url",
        "key",
        "chunk",
        "salt",
        "original",
        "revisit",
        "outcome",
        "fields_",
        "a.b",
    ]
    wide_df = make_archive_df(spark, records).withColumns(
        {n: lit(n) for n in [*extra_columns, "Resolution"]}
    )
    assert rows(
        resolve_revisits(wide_df), "record_id", "resolution", "headers", *extra_columns
    ) == [
        ("bare", "unverified", [], *extra_columns),
        ("no address", "no_earlier_response", [], *extra_columns),
        ("no date", "no_earlier_response", [], *extra_columns),
    ]
    assert resolve_revisits(make_archive_df(spark, [])).isEmpty()
