"""SimHash near-duplicate detection, linking documents whose fingerprints are within a small Hamming distance.

Documents with the same fingerprint are first collapsed into one node, so exact duplicates never generate pairs.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, lpad
from xxhash import xxh64_intdigest

from riskloom.llm.batches import Words, release_memory, slice_texts
from riskloom.llm.corpus import (
    SMALL_BATCH_CONF,
    row_key,
    dedup_order_key,
    filter_kept_documents,
    working_tables,
)
from riskloom.llm.gray_index import find_hamming_edges
from riskloom.operators.graph import connected_components
from riskloom.operators.joins import look_up

SHINGLE_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    is_short_text = (words.counts > 0) & (words.counts < shingle_words)
    starts = np.concatenate(
        [words.window_starts(shingle_words), words.first[:-1][is_short_text]]
    )
    text_indices = words.owner[starts]
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.first[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )

    # Per-text histograms of byte values take 8 passes, versus 64 for counting each bit separately.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, setting each bit that is set in over half of its shingle hashes.

    Shingles are hashed with XXH64 after lowercasing ASCII letters, and every occurrence counts. Text with fewer than
    ``shingle_words`` words is treated as a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_simhash(texts: pa.Array) -> pa.Array:
        return release_memory(
            pa.array(
                np.concatenate(
                    [
                        _compute_fingerprints(chunk, shingle_words)
                        for chunk in slice_texts(texts)
                    ]
                )
            )
        )

    return arrow_udf(compute_simhash, "long")(text)


def _compute_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    with working_tables(docs.sparkSession, SMALL_BATCH_CONF) as workspace:
        hashed = docs.select(
            "doc_id", row_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
        rows = workspace.keep(
            hashed.select("row_key", dedup_order_key(), "fingerprint")
        )
        nodes = workspace.keep(
            rows.groupBy("fingerprint").agg(F.min("seniority").alias("keeper"))
        )
        components = connected_components(
            find_hamming_edges(nodes, max_distance, workspace), workspace
        )
        linked_nodes = workspace.keep(
            nodes.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        canonical_by_component = linked_nodes.groupBy("component").agg(
            F.min("keeper").alias("keeper")
        )
        resolved_nodes = look_up(
            linked_nodes.drop("keeper"), component=canonical_by_component
        ).drop("component")
        canonical_by_node = (
            nodes.unionByName(resolved_nodes)
            .groupBy("fingerprint")
            .agg(F.min("keeper").alias("keeper"))
        )
        return workspace.hand_over(
            look_up(rows, fingerprint=canonical_by_node).select(
                "row_key.doc_id",
                lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                col("keeper.doc_id").alias("component_id"),
                (col("keeper") == col("seniority")).alias("kept"),
                "row_key",
            )
        )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept`` for each row of ``docs``.

    Rows are linked when their :func:`fingerprint` values (returned as hex) differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the row's connected component. Null and empty texts have fingerprint 0 and
    are linked like any other text. Exactly one row per component is marked ``kept``: the one with the smallest id,
    with nulls last. If that row is duplicated, only one copy is kept. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    return _compute_dedup_decisions(docs, shingle_words, max_distance).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicates`, with all columns unchanged."""
    return filter_kept_documents(
        docs, _compute_dedup_decisions(docs, shingle_words, max_distance)
    )
