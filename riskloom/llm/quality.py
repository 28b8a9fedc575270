"""Quality filtering based on a text's likelihood ratio between a trusted target and the raw corpus.

Both distributions are multinomials over hashed unigrams and bigrams (Xie et al., "Data selection for language models
via importance resampling", NeurIPS 2023). Instead of resampling, a fixed threshold is applied to the ratio per
n-gram, so the result is deterministic and independent of length. Length and repetition heuristics are applied first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    xxhash64,
)

from riskloom.llm.batches import (
    Words,
    mask_ranges,
    mixed,
    factorize,
    rolling_hashes,
    slice_batches,
    slice_texts,
)
from riskloom.llm.corpus import unpack_rows, pack_row

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_WORDLIKE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. It is negative because a corpus of the same quality as the target scores
    around 0 and should be retained.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


def _hash_ngrams_to_buckets(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram. A run of ASCII punctuation is a separate token."""
    tokens = Words(texts, joints=lambda data: np.diff(_IS_WORDLIKE[data]))
    unigrams = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        [unigrams, mixed(unigrams[bigram_starts]) + unigrams[bigram_starts + 1]]
    )
    text_indices = np.concatenate([tokens.owner, tokens.owner[bigram_starts]])
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64), text_indices


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 16,
    max_trusted: int = 200_000,
    smoothing: float = 4.0,
) -> np.ndarray:
    """Compute each bucket's log probability ratio between the documents listed in ``trusted`` and all ``docs``.

    Both are counted in one pass. Raw counts cover every document, while the target is fitted on a hash-based sample
    of at most ``max_trusted`` ids to limit the broadcast size. Both multinomials are mixed with the uniform
    distribution using the same weight, equivalent to a pseudocount of ``smoothing`` per bucket in the target. If
    there is no trusted text, all log ratios are 0.
    """
    ids = trusted.select("doc_id").dropna()
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Only the lowest hashes can be sampled, so filter first to avoid sorting every id.
    cutoff = (
        2 * max_trusted / max(ids.agg(approx_count_distinct("doc_id")).first()[0], 1)
    )
    sampled = (
        ids.filter(sample_key <= cutoff)
        .distinct()
        .orderBy(sample_key, "doc_id")
        .limit(max_trusted)
    )
    labeled = docs.select("doc_id", "text").join(
        broadcast(sampled.withColumn("trusted", lit(1))), "doc_id", "left"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for batch in slice_batches(batches):
            buckets, text_indices = _hash_ngrams_to_buckets(batch["text"], num_buckets)
            counts += np.bincount(
                2 * buckets + batch["trusted"].fill_null(0).to_numpy()[text_indices],
                minlength=len(counts),
            )
        raw = counts[::2] + counts[1::2]
        target = counts[1::2]
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    partial_counts = labeled.mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw = totals["raw"].to_numpy()
    target = totals["target"].to_numpy()
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(num_buckets)
    log_ratios[totals["bucket"].to_numpy()] = np.log(
        (target + smoothing) / (expected + smoothing)
    )
    return log_ratios


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _compute_measures(
    texts: pa.Array, log_ratios: np.ndarray, window_size: int
) -> pa.StructArray:
    words = Words(texts)
    starts = words.window_starts(window_size)
    window_ids, _ = factorize(
        rolling_hashes(words.hashes(), window_size)[starts]
        + words.owner[starts].view(np.uint64)
    )
    repeated = starts[np.bincount(window_ids)[window_ids] > 1]
    buckets, text_indices = _hash_ngrams_to_buckets(texts, len(log_ratios))
    ngram_counts = np.bincount(text_indices, minlength=len(texts))
    is_space_or_continuation = ~words.inked | (words.data & 0xC0 == 0x80)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(words.offsets)
        - _count_per_segment(is_space_or_continuation, words.offsets),
        "n_symbols": _count_per_segment(_IS_SYMBOL[words.data], words.offsets),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": _count_per_segment(
            mask_ranges(repeated, repeated + window_size, len(words)), words.first
        ),
        "log_ratio": np.bincount(text_indices, log_ratios[buckets], len(texts))
        / np.maximum(ngram_counts, 1),
    }
    return pa.record_batch(metrics).to_struct_array()


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed from each row's full ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in windows that occur more than once in the text, including the first occurrence;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: ``base_failed`` is false and ``log_ratio`` (the mean over all n-grams) is at least the threshold.

    Existing columns with these names are replaced. Null or empty text scores 0 on every metric and is not kept. Rows
    are evaluated independently, so duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    window_size = rules.repeat_window

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_measures(chunk, broadcast_ratios.value, window_size)
                for chunk in slice_texts(texts)
            ]
        )

    schema = ", ".join(f"{name} long" for name in _MEASURES) + ", log_ratio double"
    scored = docs.select(
        pack_row(), arrow_udf(compute_metrics, schema)("text").alias("found")
    ).select("row", "found.*")
    n_words = col("n_words")
    log_ratio = col("log_ratio")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (log_ratio >= rules.min_log_ratio)
    metrics = {name: col(name) for name in _MEASURES}
    return unpack_rows(
        scored,
        **metrics,
        base_failed=base_failed,
        kept=passes_filter,
        log_ratio=log_ratio,
    )
