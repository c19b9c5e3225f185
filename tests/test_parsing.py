"""Fuzz the text parsers against Python's built-in parsers on thousands of near-valid strings.

All inputs are synthetic and deliberately corrupted.
"""

import datetime as dt
import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from mobility.functions import text
from mobility.sources import weather_csv
from mobility.sources.warehouse import Warehouse
from tests.support import rows

NOISE_CHARS = "0123456789" * 3 + "  ++--..eE::Tdfx_,#'\"\\\t\n\r\0 ٣"


def generate_corrupted_texts(*valid_texts: str) -> list[str]:
    """Generate input variants with up to three character insertions, deletions or substitutions."""
    rng, texts = random.Random(1), set()
    for _ in range(20_000):
        chars = list(rng.choice(valid_texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", *NOISE_CHARS])
        texts.add("".join(chars))
    return sorted(texts)


def whole_number(typed: str) -> int | None:
    return int(typed) if set(typed) <= set(" +-0123456789") else None


def decimal(typed: str) -> float | None:
    has_valid_chars = set(typed) <= set(" +-.eE0123456789")
    return float(typed) if has_valid_chars and math.isfinite(float(typed)) else None


def compact_date(typed: str) -> dt.date | None:
    return dt.date.fromisoformat(typed) if re.fullmatch("[0-9]{8}", typed) else None


def date(typed: str) -> dt.date | None:
    day = typed.strip(" ")[:10]
    suffix = typed.strip(" ")[10:]
    has_valid_suffix = not suffix or (suffix[0] in " T" and len(suffix) > 1)
    return (
        dt.date.fromisoformat(day) if has_valid_suffix and day.count("-") == 2 else None
    )


def timestamp(typed: str) -> dt.datetime | None:
    parsed = dt.datetime.fromisoformat(typed.strip(" "))
    return parsed if str(parsed)[:19] == typed.strip(" ") else None


@pytest.mark.parametrize(
    ("parser", "in_python", "sound_texts"),
    [
        (text.parse_whole_number, whole_number, ["7", " +265 ", "-0"]),
        (text.parse_decimal, decimal, ["3", "2.5", " -.5e1", "1e308"]),
        (text.parse_compact_date, compact_date, ["20240229", "00010101", "20231231"]),
        (text.parse_date, date, ["2024-02-29", " 2023-12-31T1", "0001-01-01 00:00"]),
        (
            text.parse_timestamp,
            timestamp,
            ["2009-02-28 23:59:59", " 2009-03-08 02:30:00"],
        ),
    ],
)
def test_parser_matches_python_reference(spark, parser, in_python, sound_texts):
    def parse_or_none(typed: str):
        try:
            return in_python(typed)
        except ValueError:
            return None

    inputs = spark.createDataFrame(
        pa.table({"typed": generate_corrupted_texts(*sound_texts)})
    )
    parsed = rows(inputs.repartition(2).withColumn("value", parser(col("typed"))))
    assert [
        (typed, value) for typed, value in parsed if value != parse_or_none(typed)
    ] == []
    assert 100 < sum(value is not None for _, value in parsed) < len(parsed) - 100


def test_csv_round_trip_preserves_arbitrary_text(spark):
    texts = generate_corrupted_texts("1.5", '"', "a,b")
    lines = spark.createDataFrame(
        pa.table(
            {
                "line_id": range(len(texts)),
                **dict.fromkeys(weather_csv.CSV_COLUMNS, texts),
            }
        )
    )
    csv_dir = weather_csv.write_csv(lines, Warehouse(spark), "lines")
    reloaded = weather_csv.read_raw_csv(
        spark, csv_dir, "line_id", multiline=True
    ).fillna("")
    assert set(rows(reloaded)) ^ set(rows(lines)) == set()
