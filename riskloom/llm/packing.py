"""Build training sequences by power-of-two decomposition.

Each document is split into pieces following the binary representation of its length, and pieces are bucketed by length.
Every piece is one sequence, so a batch sampled from one bucket needs no padding and has no cross-document attention
(Pouransari et al., "Dataset decomposition", NeurIPS 2024).
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, when, xxhash64

from riskloom.llm.batches import with_memory_release
from riskloom.llm.corpus import SMALL_BATCH_CONF, working_tables
from riskloom.llm.token_ids import TokenEncoder
from riskloom.operators.joins import look_up
from riskloom.sources.storage import Location

# Buckets are split into groups (``lot``), each numbered by one task. A group holds about this many tokens, unless
# the bucket is small.
TOKENS_PER_GROUP = 1 << 22
MIN_GROUPS = 256
LOTS_PER_SHELF = 4096

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)


def binary_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return the fewest powers of two, each at most ``max_length``, that sum to ``num_tokens``, largest first."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << i for i in reversed(range(remainder.bit_length())) if remainder >> i & 1
    ]


def decompose(
    docs: DataFrame, tokenizer: Location, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize and split each row into pieces without a shuffle. Return ``doc_id, start, length, doc_tokens, ids``.

    The full ``text`` is encoded with the ``tokenizer`` file and ``eos_id`` is appended; a null or empty text yields
    only that id. ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers. ``doc_id`` is only
    passed through, so duplicate rows and rows with a null id are split like any other. Other columns are not read.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer).read_text(encoding="utf-8")
    )
    eos_bytes = eos_id.to_bytes(4, "little")

    def split_document(doc_id: int | None, token_ids: np.ndarray) -> Iterator[tuple]:
        num_tokens = len(token_ids) + 1
        token_bytes = token_ids.astype("<u4").tobytes() + eos_bytes
        start = 0
        for length in binary_lengths(num_tokens, max_length):
            yield doc_id, start, length, num_tokens, token_bytes[
                4 * start : 4 * (start + length)
            ]
            start += length

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        for doc_ids, documents in TokenEncoder(broadcast_tokenizer.value).of(
            chain([first_batch], batches)
        ):
            pieces = chain.from_iterable(map(split_document, doc_ids, documents))
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        with_memory_release(tokenize_and_split), schema
    )


def _compute_id_offsets(group_sizes: DataFrame) -> DataFrame:
    """Return ``lot, first_id``: the exclusive prefix sum of the group sizes.

    The sum is computed in two levels, within blocks of groups (``shelf``) and then across blocks.
    """

    def prefix_sum(column: str, order_by: str, *partition_by: str):
        return F.sum(column).over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col(column)

    groups = group_sizes.withColumn("shelf", expr(f"lot div {LOTS_PER_SHELF}"))
    block_sizes = groups.groupBy("shelf").agg(F.sum("size").alias("size"))
    with_offsets = groups.join(
        block_sizes.select("shelf", prefix_sum("size", "shelf").alias("shelf_id")),
        "shelf",
    )
    return with_offsets.select(
        "lot", (col("shelf_id") + prefix_sum("size", "lot", "shelf")).alias("first_id")
    )


def bucket_by_length(pieces: DataFrame) -> DataFrame:
    """Turn each piece from :func:`decompose` into a sequence by adding a ``sequence_id`` and an ``offset`` of 0.

    Ids are contiguous from 0 and ordered by bucket, shortest first. Within a bucket they are assigned by hash, which
    mixes the documents for training and is independent of the input partitioning. Empty input gives empty output.
    """
    with working_tables(pieces.sparkSession, SMALL_BATCH_CONF) as workspace:
        hashed = workspace.hand_over(
            pieces.withColumn("draw", xxhash64(*pieces.columns))
        )
        group_id, first_group = lit(None).cast("long"), 0
        for length, count in sorted(hashed.groupBy("length").count().collect()):
            num_groups = max(count * length // TOKENS_PER_GROUP, MIN_GROUPS)
            group_id = when(
                col("length") == length, first_group + pmod("draw", lit(num_groups))
            ).otherwise(group_id)
            first_group += num_groups
        with_groups = hashed.withColumn("lot", group_id)
        id_offsets = workspace.hand_over(
            _compute_id_offsets(
                with_groups.groupBy("lot").agg(F.count("*").alias("size"))
            )
        )
    row_idx = (
        row_number().over(Window.partitionBy("lot").orderBy("draw", "doc_id", "start"))
        - 1
    )
    sequence_id = (col("first_id") + row_idx).alias("sequence_id")
    offset = lit(0).cast("long").alias("offset")
    return look_up(with_groups, lot=id_offsets).select(
        *pieces.columns, sequence_id, offset
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the result of :func:`bucket_by_length` as Parquet partitioned by ``length``. ``path`` must not exist."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(path, compression="zstd")
