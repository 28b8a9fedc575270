"""Helpers for reading a corpus, building row keys and filtering to the rows an operator selected.

Operators work on narrow tables of keys and digests. The caller's columns are packed into one struct before the
results are joined back, so they cannot collide with internal column names.
"""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)

from riskloom.operators.joins import look_up
from riskloom.operators.rows import union_by_name
from riskloom.session import session_settings
from riskloom.sources.storage import Location, Workspace, materialize_temp, table_path

BLOOM_BITS_PER_KEY = 16
MAX_BLOOM_BITS = 1 << 26

# Shuffle files are not needed once a step is materialized, and full-text shuffles are as large as the corpus.
_STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# For steps that pass full texts to Python, where each batch is copied several times outside Spark's managed heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def read_table(spark: SparkSession, source: Location, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a corpus folder."""
    return spark.read.parquet(table_path(source, table))


def get_tokenizer_path(name: str, folder: Location | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder) / name


@contextmanager
def working_tables(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[Workspace]:
    """Yield a workspace whose steps run with ``settings`` and clean up their shuffle files once materialized."""
    with session_settings(spark, {**_STEP_CONF, **(settings or {})}), Workspace(
        spark
    ) as workspace:
        yield workspace


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null is treated as empty."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def row_key() -> Column:
    """Build ``row_key`` from the document id and a text hash, which distinguishes rows with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_key")
    ).alias("row_key")


def dedup_order_key() -> Column:
    """Build ``seniority``, a unique sort key that orders rows by id with nulls last.

    The key is nondeterministic, so materialize the rows before using it more than once.
    """
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        monotonically_increasing_id().alias("serial"),
    )
    return struct(*fields).alias("seniority")


def pack_row() -> Column:
    """Pack all input columns into a struct named ``row``."""
    return struct("*").alias("row")


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the struct from :func:`pack_row` and add ``extra_columns``, replacing any columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in extra_columns.items()}
        ).values()
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the materialized ``table`` and those that can skip the join.

    The Bloom filter is a broadcast bitmap of key hashes. Its size is capped, and it is skipped if it would saturate.
    """
    if (num_keys := table.count()) > MAX_BLOOM_BITS:
        return rows, rows.limit(0)
    bit = f"int(pmod(xxhash64({key}), {min(BLOOM_BITS_PER_KEY * num_keys + 1, MAX_BLOOM_BITS)}))"
    bitmap = table.groupBy(expr(f"{bit} div 64 AS word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit} % 64)) AS marks")
    )
    joined = rows.join(broadcast(bitmap), expr(f"word = {bit} div 64"), "left")
    may_match = f"bit_get(coalesce(marks, 0L), {bit} % 64) = 1"
    return joined.filter(may_match).select(rows.columns), joined.filter(
        f"NOT {may_match}"
    ).select(rows.columns)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, which has one ``row_key`` entry per input row.

    Among rows with the same id and text, at most one is kept, with ties broken by the remaining columns.
    """
    key_decisions = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize_temp(key_decisions.filter("NOT kept OR rows > 1"))
    candidates, unaffected = split_by_bloom_filter(
        docs.select(row_key(), pack_row()), affected_keys, "row_key"
    )
    false_positives = look_up(
        candidates, "left_anti", like=decisions, row_key=affected_keys.select("row_key")
    )
    duplicates = look_up(
        candidates,
        "left_semi",
        like=decisions,
        row_key=affected_keys.filter("kept").select("row_key"),
    )
    deduplicated = duplicates.groupBy("row_key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unpack_rows(union_by_name([unaffected, false_positives, deduplicated]))
