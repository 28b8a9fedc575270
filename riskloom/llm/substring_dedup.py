"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size blocks as anchors.

If a document is split into blocks of half a window, every window contains at least one whole block. Only those
blocks are indexed, and every rolling block-sized n-gram of every document probes the index. Each hit is an anchor,
which is then extended word by word in both directions for as long as it matches an earlier document.

Extending an anchor against each matching document would be quadratic in the documents that share a passage. Instead
both sides emit every candidate window around the anchor, keyed by its 128-bit digest, so all matches are found in
one grouping. Confirmed windows are merged into maximal repeated spans.

Duplicates within one batch slice are resolved map-side, and only one representative is shuffled by content hash
alone. A passage that occurs in a third of all documents therefore causes no bucket skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, octet_length, when
from xxhash import xxh3_128_digest

from riskloom.llm.batches import (
    Words,
    mask_ranges,
    mixed,
    factorize,
    opened,
    pack_by_bucket,
    release_memory,
    with_memory_release,
    rolling_hashes,
    run_bounds,
    slice_batches,
    slice_texts,
)
from riskloom.llm.corpus import (
    SMALL_BATCH_CONF,
    row_key,
    split_by_bloom_filter,
    unpack_rows,
    pack_row,
    working_tables,
)
from riskloom.operators.joins import look_up
from riskloom.session import shuffle_partitions

# Bytes of input text per index bucket. This bounds the memory needed to process one bucket.
TEXT_BYTES_PER_BUCKET = 16 << 20

_BLOCK, _PROBE, _SETTLED = 0, 1, 2
_SPAN_SCHEMA = "row_key struct<doc_id: long, text_key: long>, spans array<struct<start: int, end: int>>"
_ID_RANGE = np.iinfo(np.int64)


def _min_doc_id_per_group(
    group_ids: np.ndarray, num_groups: int, doc_ids: np.ndarray
) -> np.ndarray:
    min_doc_ids = np.full(num_groups, _ID_RANGE.max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids


def _max_doc_id_per_group(
    group_ids: np.ndarray, num_groups: int, doc_ids: np.ndarray
) -> np.ndarray:
    max_doc_ids = np.full(num_groups, _ID_RANGE.min)
    np.maximum.at(max_doc_ids, group_ids, doc_ids)
    return max_doc_ids


def _has_earlier_occurrence(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    group_ids, num_groups = factorize(digests)
    return _min_doc_id_per_group(group_ids, num_groups, doc_ids)[group_ids] < doc_ids


def _distinct_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, indices = np.unique(
        np.column_stack([batch["doc_id"], batch["text_key"]]), axis=0, return_index=True
    )
    return batch if len(indices) == len(batch) else batch.take(indices)


@dataclass(frozen=True)
class _RepeatSearch:
    """Stages of the repeated-span search. Data is hashed into ``buckets`` between stages, by content or document."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.block)
        return starts, rolling_hashes(words.hashes(), self.block)[starts]

    def _bucket(
        self, hashes: np.ndarray, doc_ids: np.ndarray, is_resolved: np.ndarray
    ) -> np.ndarray:
        """Assign buckets by hash. Entries resolved map-side only pass through, so they are salted by document id."""
        salted_hashes = hashes.copy()
        salted_hashes[is_resolved] ^= mixed(doc_ids[is_resolved].astype(np.uint64))
        return (salted_hashes >> 32) * np.uint64(self.buckets) >> 32

    def _by_document(self, **columns: np.ndarray) -> pa.Table:
        distinct = (
            pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
        )
        columns = {name: distinct[name].to_numpy() for name in columns}
        return pa.table(
            pack_by_bucket(
                mixed(columns["doc_id"].astype(np.uint64)) % np.uint64(self.buckets),
                **columns,
            )
        )

    def blocks_and_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit index blocks and probes with a 32-bit ``key``. A hash collision only costs a failed extension."""
        for batch in map(_distinct_rows, slice_batches(batches)):
            words = Words(batch["text"])
            starts, hashes = self._stretches(words)
            row_indices = words.owner[starts]
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            is_aligned = (starts - words.first[row_indices]) % self.block == 0

            group_ids, num_groups = factorize(hashes)
            unique_hashes = np.empty(num_groups, np.uint64)
            unique_hashes[group_ids] = hashes
            block_groups = np.unique(group_ids[is_aligned])
            max_doc_ids = _max_doc_id_per_group(group_ids, num_groups, doc_ids)
            is_shared = (
                _min_doc_id_per_group(group_ids, num_groups, doc_ids) < max_doc_ids
            )[group_ids]
            min_block_doc_ids = _min_doc_id_per_group(
                group_ids[is_aligned], num_groups, doc_ids[is_aligned]
            )[block_groups]

            roles = np.repeat(
                np.array([_BLOCK, _PROBE, _SETTLED], np.uint8),
                [len(block_groups), num_groups, is_shared.sum()],
            )
            hashes = np.concatenate(
                [unique_hashes[block_groups], unique_hashes, hashes[is_shared]]
            )
            doc_ids = np.concatenate(
                [min_block_doc_ids, max_doc_ids, doc_ids[is_shared]]
            )
            bucket_ids = self._bucket(hashes, doc_ids, roles == _SETTLED)
            yield pack_by_bucket(
                bucket_ids, role=roles, key=hashes.astype(np.int32), doc_id=doc_ids
            )

    def hits(self, bucket: pa.Table) -> pa.Table:
        """Return probes that match an earlier document's block, the blocks they match, and map-side matches."""
        roles, keys, doc_ids = opened(bucket, role="u1", key="i4", doc_id="i8")
        is_block = roles == _BLOCK
        is_probe = roles == _PROBE
        is_hit = roles == _SETTLED
        index = pc.unique(keys[is_block])
        slots = pc.index_in(keys, index).fill_null(-1).to_numpy()
        is_probe &= slots >= 0
        is_hit[is_probe] = (
            _min_doc_id_per_group(slots[is_block], len(index), doc_ids[is_block])[
                slots[is_probe]
            ]
            < doc_ids[is_probe]
        )
        is_hit[is_block] = (
            _max_doc_id_per_group(slots[is_probe], len(index), doc_ids[is_probe])[
                slots[is_block]
            ]
            > doc_ids[is_block]
        )
        return self._by_document(doc_id=doc_ids[is_hit], key=keys[is_hit])

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit every full window that contains an anchor as a candidate, keyed by its digest."""
        for batch in map(_distinct_rows, slice_batches(batches)):
            words = Words(batch["text"])
            starts, hashes = self._stretches(words)
            is_anchor = pc.is_in(hashes.astype(np.int32), batch["anchors"].flatten())
            anchors = starts[is_anchor.to_numpy(zero_copy_only=False)]
            covers_anchor = mask_ranges(
                np.maximum(anchors + self.block - self.window, 0),
                anchors + 1,
                len(words),
            )
            starts = words.window_starts(self.window)
            starts = starts[covers_anchor[starts]]
            digests = np.frombuffer(
                b"".join(
                    map(xxh3_128_digest, words.phrases(starts, starts + self.window))
                ),
                "V16",
            )

            row_indices = words.owner[starts]
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            is_resolved = _has_earlier_occurrence(digests, doc_ids)
            yield pack_by_bucket(
                self._bucket(digests.view(np.uint64)[::2], doc_ids, is_resolved),
                settled=is_resolved,
                digest=digests,
                doc_id=doc_ids,
                text_key=batch["text_key"].to_numpy()[row_indices],
                start=(starts - words.first[row_indices]).astype(np.int32),
            )

    def confirmed(self, bucket: pa.Table) -> pa.Table:
        """Return the candidate windows that also occur in an earlier document."""
        is_resolved, digests, doc_ids = opened(
            bucket, settled="?", digest="V16", doc_id="i8"
        )
        text_keys, starts = opened(bucket, text_key="i8", start="i4")
        is_repeat = is_resolved | _has_earlier_occurrence(digests, doc_ids)
        return self._by_document(
            doc_id=doc_ids[is_repeat],
            text_key=text_keys[is_repeat],
            start=starts[is_repeat],
        )

    def chained(self, bucket: pa.Table) -> pa.Table:
        """Merge each text's confirmed windows into maximal spans."""
        columns = opened(bucket, start="i4", text_key="i8", doc_id="i8")
        order = np.lexsort(columns)
        starts, text_keys, doc_ids = (column[order] for column in columns)
        text_bounds = np.union1d(run_bounds(doc_ids), run_bounds(text_keys))
        span_bounds = np.union1d(
            text_bounds, np.flatnonzero(np.diff(starts) > self.window) + 1
        )
        spans = pa.record_batch(
            {
                "start": starts[span_bounds[:-1]],
                "end": starts[span_bounds[1:] - 1] + self.window,
            }
        )
        keys = pa.record_batch(
            {
                "doc_id": doc_ids[text_bounds[:-1]],
                "text_key": text_keys[text_bounds[:-1]],
            }
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(span_bounds, text_bounds), spans.to_struct_array()
        )
        return pa.table({"row_key": keys.to_struct_array(), "spans": spans_per_text})


def _collect_anchors(bucket: pa.Table) -> pa.Table:
    doc_ids, keys = opened(bucket, doc_id="i8", key="i4")
    grouped = pa.table({"doc_id": doc_ids, "key": keys}).group_by(
        "doc_id", use_threads=False
    )
    return grouped.aggregate([("key", "distinct")]).rename_columns(
        {"key_distinct": "anchors"}
    )


def _build_packed_schema(*names: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _apply_per_bucket(
    dealt: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    partitioned_df = dealt.repartitionById(
        shuffle_partitions(dealt.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda bucket: release_memory(step(bucket)), schema
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``row_key, spans`` for each document sharing ``window`` consecutive words with one that has a smaller id.

    ``spans`` lists the maximal repeats in text order, as zero-based word ranges from ``start`` to ``end`` (exclusive).
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    texts_df = (
        docs.select(row_key(), "text")
        .select("row_key.*", "text")
        .filter("doc_id IS NOT NULL")
    )
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    search = _RepeatSearch(
        window, max(text_bytes // TEXT_BYTES_PER_BUCKET, shuffle_partitions(spark))
    )

    with working_tables(spark, SMALL_BATCH_CONF) as workspace:
        anchors_df = workspace.keep(
            texts_df.mapInArrow(
                with_memory_release(search.blocks_and_probes),
                _build_packed_schema("role", "key", "doc_id"),
            )
            .transform(
                _apply_per_bucket, search.hits, _build_packed_schema("doc_id", "key")
            )
            .transform(
                _apply_per_bucket, _collect_anchors, "doc_id long, anchors array<int>"
            )
        )
        candidates_df, _ = split_by_bloom_filter(texts_df, anchors_df, "doc_id")
        extension_schema = _build_packed_schema(
            "settled", "digest", "doc_id", "text_key", "start"
        )
        return workspace.hand_over(
            look_up(candidates_df, "inner", doc_id=anchors_df)
            .mapInArrow(with_memory_release(search.extensions), extension_schema)
            .transform(
                _apply_per_bucket,
                search.confirmed,
                _build_packed_schema("doc_id", "text_key", "start"),
            )
            .transform(_apply_per_bucket, search.chained, _SPAN_SCHEMA)
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[bytes | None]:
    spans_iter = iter(spans.to_pylist())
    for text_slice in slice_texts(texts):
        words = Words(text_slice)
        for row_index, text_spans in zip(range(len(text_slice)), spans_iter):
            first_word = words.first[row_index]
            num_words = words.counts[row_index]
            offset = words.offsets[row_index]
            end = words.offsets[row_index + 1] - 1
            segments = []
            for span in text_spans or ():
                segments.append(
                    words.data[offset : words.starts[first_word + span["start"]]]
                )
                offset = (
                    words.starts[first_word + span["end"]]
                    if span["end"] < num_words
                    else end
                )
            deduped_text = b"".join([*segments, words.data[offset:end]])
            yield (
                (deduped_text.rstrip() if offset == end else deduped_text)
                if text_spans
                else None
            )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return release_memory(
        pa.array(_remove_spans(texts, spans), pa.binary()).view(pa.string())
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, count_as: str | None = "n_removed"
) -> DataFrame:
    """Return every row of ``docs``, with all words in repeated windows removed from ``text``.

    A window is ``window`` consecutive words, compared without normalisation. It is repeated if it also occurs in an
    input document with a smaller ``doc_id``. Each span is removed with its trailing whitespace, or with its leading
    whitespace at the end of a text; all other whitespace is preserved. The ``count_as`` column holds the number of
    words removed and overwrites any column of that name; other columns pass through.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the same id are not
    deduplicated against each other. Rows with a null id are unchanged and do not affect other rows. Empty input
    returns an empty result.
    """
    spans_df = find_repeated_spans(docs, window)
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs.select(row_key(), pack_row()), spans_df, "row_key"
    )
    deduped_text = arrow_udf(_cut, "string")(
        when(col("spans").isNotNull(), col("row.text")), "spans"
    )
    combined_df = (
        look_up(candidates_df, row_key=spans_df)
        .withColumn("remainder", deduped_text)
        .unionByName(unmatched_df, True)
    )
    num_removed = expr(
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)"
    )
    return unpack_rows(
        combined_df,
        text=coalesce("remainder", "row.text"),
        **({count_as: num_removed} if count_as else {}),
    )
