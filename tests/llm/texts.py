"""Synthetic documents, edge-case data and helpers for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.llm.tables import SCHEMAS
from tests.support.frames import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Äpfel ÉTÉ İstanbul 😀 日本語 joined\x1fword\x00nul",
    "x" * 200_000,
    "again and " * 20_000,
]

# Covers nulls in every column, duplicate rows and duplicate keys. Chat turns are also synthetic.
EDGE_CASE_TABLES = {
    "documents": [
        *((doc_id, text, "en", "a", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[
            (None, None, None, None, None),
            (20, "a row that comes twice", None, None, None),
        ]
        * 2,
        (None, "a text without an id", "en", "b", None),
        (21, "one id with two texts", "en", "a", 1),
        (21, "two texts under one id", None, "b", 2),
    ],
    "labels": [
        (None, None, None),
        (None, 1, 1),
        (3, None, None),
        (20, 1, 0),
        (20, 0, 0),
    ],
    "benchmark": [(None, None), (1, ""), *[(2, "words that no document has")] * 2],
    "conversations": [
        *[(None, None, None, None), (1, None, None, None), (2, 0, "user", "hello")] * 2,
        (2, 0, "assistant", ""),
    ],
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def bare_words_of(text: str | None) -> list[str]:
    return words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    digit_to_letter = str.maketrans(string.digits, "aetonisrlu")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter) for _ in range(count)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional language and source."""
    return frame(
        spark, SCHEMAS["documents"], [(*row, None, None, None)[:5] for row in rows]
    )


def write_corpus(spark: SparkSession, data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        df = frame(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*column_names, "odd.name")}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}
