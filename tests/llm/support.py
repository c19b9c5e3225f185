"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE İstanbul ß joined too 😀 \x00\x1c\x85 end",
    "x" * 3000,
    "again " * 700,
]

_SYLLABLES = [consonant + vowel for consonant in "bfgklmnpstvz" for vowel in "aeiouü"]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate ``count`` random words, with nine words per sentence and four sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **overrides
) -> list[dict]:
    common_fields = {"lang": "en", "source": "web", **overrides}
    return [
        {"doc_id": i, "text": text, **common_fields}
        for i, text in enumerate(texts, first_id)
    ]


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, TABLE_SCHEMAS[table]))


def write_corpus(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(rows_by_table.get(table, []), schema)
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
