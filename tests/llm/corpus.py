"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
_STOPWORDS = "the of and to in is".split()


def prose(words: int, seed: int = 0) -> str:
    """Generate pseudowords mixed with English stopwords. Texts from different seeds share no passage."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(_STOPWORDS)
            if index % 4 == 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for index in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 !?",
    "É\x00😀\u00a0İß 日本語\u2028",
    "a" * 30_000,
    prose(150_000, 99),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def labels(
    spark: SparkSession, label_col: str, values: Iterable[int | None]
) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id long, {label_col} int"
    )


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def run_reference_sql(data_dir: Path, sql: str) -> list[dict]:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
    cursor = connection.execute(sql)
    return [
        dict(zip((column[0] for column in cursor.description), row))
        for row in cursor.fetchall()
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
