"""Shared helpers for the text operator tests. All sample texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "mo", "na", "shi", "ru"],
    "öl": ["öl", "sch", "ung", "ber", "ei", "lich", "tz", "äu"],
    "ру": ["по", "ст", "ра", "ни", "ов", "ель", "же", "да"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tthree",
    "12 345 !!!",
    "\x00 nul\x00byte",
    "ÉCOLE école İstanbul ǅ straße",
    "no\u00a0break\u2003wide\x1fspace\x85next",
    "😀 𠀀 e\u0301 漢字かな",
    "x" * 70_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DOCUMENT_SCHEMA DataFrame from texts (ids start at 0) or tuples. Missing trailing fields are null."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return (
        spark.createDataFrame([(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)
        .coalesce(3)
        .checkpoint()
    )


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns(
        {name: df[0].cast("string") for name in (*column_names, "odd.name")}
    )


def assert_agrees_with_sql(actual_df: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that `actual_df` matches the DuckDB result on the columns that `sql` returns, ignoring row order."""
    conn = duckdb.connect()
    for name, df in tables.items():
        conn.register(name, df.toArrow())
    expected = conn.sql(sql)
    assert sorted(map(tuple, actual_df.select(expected.columns).collect())) == sorted(
        expected.fetchall()
    )
