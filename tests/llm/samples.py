"""Small test corpora. All text is synthetic, including the deliberate edge cases."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.operators.rows import literal_rows
from tests.builders import read_rows
from tests.comparison import values
from tests.llm.brute_force import Document

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "row_key",
    "bucket",
    "salt",
    "pieces",
    "hot_key",
    "digest",
    "spans",
    "found",
    "draw",
    "a.b",
)


def random_text(num_words: int, seed: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, non-Latin scripts, long text, duplicate rows and IDs, and ID limits."""
    shared_text = random_text(70, seed=1)
    long_text = random_text(200_000, seed=2)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two  Words\n"),
        (6, " two Words "),
        (7, "two\tWords\r\n"),
        (8, "no break here \x1f\x85 İstanbul ΟΔΟΣ 日本語 \U0001f600 é \x00"),
        (9, shared_text),
        (9, shared_text),
        (9, random_text(60, seed=3)),
        (
            10,
            f"{random_text(5, seed=4)}\n{shared_text.replace(' ', '  ')}\n{random_text(5, seed=5)}",
        ),
        (10, random_text(80, seed=6)),
        (None, shared_text),
        (None, "nameless"),
        (None, "nameless"),
        (None, None),
        (-(2**63), long_text),
        (2**63 - 1, f"{long_text[500_000:]} ending"),
        (11, "x" * 300_000),
    ]


def make_documents_df(spark: SparkSession, docs: list[Document]) -> DataFrame:
    return literal_rows(spark, docs, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES],
        expr("map('a', 1) AS tags"),
    )


def assert_clashing_columns_survive(result: list[dict]) -> None:
    assert result and set(values(result, *INTERNAL_COLUMN_NAMES)) == {
        INTERNAL_COLUMN_NAMES
    }


def read_sample_documents(folder: Path) -> list[Document]:
    return values(read_rows(folder, "documents"), "doc_id", "text")


def row_multiset(result: DataFrame | list[dict], *columns: str) -> Counter:
    return Counter(values(result, *(columns or result.columns)))


def run_on_documents(sql: str, docs: list[Document]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table(dict(zip(("doc_id", "text"), zip(*docs))))
        )
        return connection.sql(sql).to_arrow_table()
