"""Language identification with one character n-gram model per language.

A text is assigned the language whose model gives it the lowest cross-entropy, in bits per character. It is rejected
if its cross-entropy exceeds the per-language thresholds, which are calibrated on a labelled holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    split,
    xxhash64,
)

from riskloom.llm.batches import (
    lengths_to_offsets,
    release_memory,
    slice_batches,
    sum_segments,
    slice_texts,
)
from riskloom.llm.corpus import unpack_rows, pack_row, working_tables
from riskloom.llm.kneser_ney import Model, NGrams, estimate_model, compute_surprisals
from riskloom.operators.joins import look_up
from riskloom.sources.storage import Workspace

UNDETERMINED = "und"

BANDS_PER_SAMPLE = 100
# One in this many sampled texts is held out for calibration. A language with too few holdout texts rejects nothing.
HOLDOUT_INTERVAL = 5
MIN_HOLDOUT_SIZE = 4
# Short texts have higher variance, so the threshold for n characters is raised by this many bits divided by sqrt(n).
SHORT_TEXT_ALLOWANCE = 8.0
# Texts may quote other languages, so each model is interpolated with the mean of all models at this weight, and
# rejection picks the best language separately for each segment of this many characters.
FOREIGN_SHARE = 0.2
SEGMENT_CHARS = 128
TEMPERATURES = np.geomspace(1, 256, 33)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and rejection thresholds in bits per character, plus the softmax temperature."""

    languages: list[str]
    order: int
    models: list[Model]
    limits: np.ndarray
    temperature: float = 1.0


def _sample_texts(
    labelled: DataFrame, max_chars: int, workspace: Workspace
) -> DataFrame:
    """Sample distinct texts in hash order, up to ``max_chars`` per language. Return ``lang, text, held_back``."""
    texts = labelled.select(xxhash64("lang", "text").alias("draw"), "lang", "text")
    valid_texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_lengths = workspace.keep(
        valid_texts.select("draw", "lang", length("text").alias("chars")).distinct()
    )

    # Split the hash range into bands that each hold a small fraction of a sample. Only the first ones can be selected.
    band_width = least(max_chars / F.sum("chars"), lit(1)) * 2.0**64 / BANDS_PER_SAMPLE
    scales = text_lengths.groupBy("lang").agg(
        F.min("draw").cast("double").alias("origin"), band_width.alias("width")
    )
    band = expr("floor((draw - origin) / width) AS band")
    banded = (
        look_up(text_lengths, lang=scales)
        .select("*", band)
        .filter(col("band") < 2 * BANDS_PER_SAMPLE)
    )
    cumulative_chars = (
        F.sum(F.sum("chars"))
        .over(Window.partitionBy("lang").orderBy("band"))
        .alias("filled")
    )
    sampled_bands = (
        banded.groupBy("lang", "band")
        .agg(cumulative_chars)
        .filter(f"band = 0 OR filled <= {max_chars}")
    )
    is_holdout = expr(f"band > 0 AND draw % {HOLDOUT_INTERVAL} = 0")
    sampled = banded.join(broadcast(sampled_bands), ["lang", "band"]).select(
        "draw", is_holdout.alias("held_back")
    )
    return workspace.keep(
        texts.join(broadcast(sampled), "draw").drop("draw").distinct()
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Count n-grams per language. Return ``lang, ngram, count``, with each n-gram's code points encoded as bytes.

    Lines are deduplicated first. Boilerplate would otherwise score best in whichever language repeats it most.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique():
                ngrams = NGrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                ngram_bytes = [ngram.tobytes() for ngram in ngrams.distinct]
                counts = np.bincount(ngrams.found)
                columns = {
                    "lang": pa.repeat(lang, len(counts)),
                    "ngram": pa.array(ngram_bytes, pa.binary()),
                }
                yield pa.record_batch(columns | {"count": counts})

    lines = sample.select("lang", explode(split("text", "\n")).alias("text")).distinct()
    subtotals = lines.sortWithinPartitions("lang").mapInArrow(
        count_partition, "lang string, ngram binary, count long"
    )
    return (
        subtotals.groupBy("lang", "ngram").agg(F.sum("count").alias("count")).toArrow()
    )


class _CrossEntropyScores:
    """Cross-entropy of a batch of texts under each model.

    ``entropies`` holds bits per character by text and language. ``chars`` counts the scored characters per text.
    """

    def __init__(self, models: list[Model], ngrams: NGrams):
        probs = np.exp2(-compute_surprisals(models, ngrams.distinct))
        surprisals = -np.log2(
            (1 - FOREIGN_SHARE) * probs + FOREIGN_SHARE * probs.mean(axis=0)
        )
        segment_starts = [
            np.arange(start, end, SEGMENT_CHARS)
            for start, end in pairwise(ngrams.offsets)
        ]
        self._stretches = np.concatenate([*segment_starts, ngrams.offsets[-1:]])
        self._first = lengths_to_offsets(list(map(len, segment_starts)))
        self._bits = np.array(
            [
                sum_segments(surprisal[ngrams.found], self._stretches)
                for surprisal in surprisals
            ]
        )
        self.chars = np.maximum(np.diff(ngrams.offsets), 1)
        self.entropies = np.transpose(
            [sum_segments(bits, self._first) / self.chars for bits in self._bits]
        )

    def exceed(self, thresholds: np.ndarray) -> np.ndarray:
        """Return whether each text exceeds the thresholds, scoring each segment in its best-fitting language.

        A language without a threshold accepts every text assigned to it, but does not help other texts pass.
        """
        has_threshold = np.isfinite(thresholds)
        excess = (
            self._bits
            - np.outer(np.where(has_threshold, thresholds, 0), np.diff(self._stretches))
        ).min(axis=0)
        exceeds_threshold = sum_segments(
            excess, self._first
        ) > SHORT_TEXT_ALLOWANCE * np.sqrt(self.chars)
        return exceeds_threshold & has_threshold[self.entropies.argmin(axis=1)]


def _compute_log_probabilities(
    entropies: np.ndarray, chars: np.ndarray, temperature: float
) -> np.ndarray:
    logits = -entropies * chars[:, None] / temperature
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.logaddexp2.reduce(logits, axis=1, keepdims=True)


def _calibrate(
    holdout: DataFrame, fitted: LanguageModels, false_rejection_rate: float
) -> LanguageModels:
    """Calibrate the rejection thresholds and softmax temperature on the holdout set.

    A threshold lies two thirds of the way from a model's median cross-entropy on its own language to that on the
    nearest other language, or higher if needed to meet ``false_rejection_rate``.
    """
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(fitted.models)
    order = fitted.order

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = _CrossEntropyScores(
                broadcast_models.value, NGrams(batch["text"], order)
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "chars": scores.chars,
                    "entropies": scores.entropies.tolist(),
                }
            )

    known_texts = holdout.filter(col("lang").isin(fitted.languages))
    scored = known_texts.mapInArrow(
        score_partition, "lang string, chars long, entropies array<double>"
    ).toArrow()
    if not len(scored):
        return fitted
    labels = pc.index_in(scored["lang"], pa.array(fitted.languages)).to_numpy()
    entropies = np.array(scored["entropies"].to_pylist())
    chars = scored["chars"].to_numpy()
    medians = {
        lang_idx: np.median(entropies[labels == lang_idx], axis=0)
        for lang_idx in np.unique(labels)
    }

    thresholds = fitted.limits.copy()
    for lang_idx in np.flatnonzero(np.bincount(labels) >= MIN_HOLDOUT_SIZE):
        lang_mask = labels == lang_idx
        baseline = medians[lang_idx][lang_idx]
        adjusted = entropies[lang_mask, lang_idx] - SHORT_TEXT_ALLOWANCE / np.sqrt(
            chars[lang_mask]
        )
        nearest = min(
            (bits[lang_idx] for other, bits in medians.items() if other != lang_idx),
            default=2 * baseline,
        )
        thresholds[lang_idx] = max(
            (baseline + 2 * nearest) / 3,
            np.quantile(adjusted, 1 - false_rejection_rate),
        )
    losses = [
        -_compute_log_probabilities(entropies, chars, value)[
            np.arange(len(labels)), labels
        ].mean()
        for value in TEMPERATURES
    ]
    return LanguageModels(
        fitted.languages,
        order,
        fitted.models,
        thresholds,
        float(TEMPERATURES[np.argmin(losses)]),
    )


def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    max_chars_per_language: int = 2_000_000,
    false_rejection_rate: float = 0.005,
) -> LanguageModels:
    """Fit one model per ``lang`` on the full ``text``, ignoring rows where either is null or the text has no letter.

    Training uses a hash-based sample of at most ``max_chars_per_language`` characters, unless its first texts alone
    are longer. This also bounds the size of the models, which are broadcast. Duplicate texts count once. At most the
    fraction ``false_rejection_rate`` of a language's holdout texts exceeds its threshold.
    """
    if order < 1:
        raise ValueError("A model needs an order of at least 1.")
    with working_tables(labelled.sparkSession) as workspace:
        sample = _sample_texts(labelled, max_chars_per_language, workspace)
        counts = _count_ngrams(sample.filter("NOT held_back"), order)
        languages = sorted(counts["lang"].unique().to_pylist())
        models = []
        for language in languages:
            lang_counts = counts.filter(pc.equal(counts["lang"], language))
            ngrams = np.frombuffer(
                b"".join(lang_counts["ngram"].to_pylist()), np.uint32
            ).reshape(-1, order)
            models.append(estimate_model(ngrams, lang_counts["count"].to_numpy()))
        fitted = LanguageModels(
            languages, order, models, np.full(len(languages), np.inf)
        )
        return _calibrate(sample.filter("held_back"), fitted, false_rejection_rate)


def _identify(texts: pa.Array, fitted: LanguageModels) -> pa.StructArray:
    ngrams = NGrams(texts, fitted.order)
    best, confidence, entropy, rejected = (
        np.zeros(len(texts), dtype) for dtype in (int, float, float, bool)
    )
    if fitted.languages:
        scores = _CrossEntropyScores(fitted.models, ngrams)
        best = scores.entropies.argmin(axis=1)
        entropy = scores.entropies.min(axis=1)
        rejected = scores.exceed(fitted.limits)
        confidence = np.exp2(
            _compute_log_probabilities(
                scores.entropies, scores.chars, fitted.temperature
            ).max(axis=1)
        )
    undetermined = ~ngrams.has_letter | (not fitted.languages)
    predictions = {
        "lang_pred": pa.array([UNDETERMINED, *fitted.languages]).take(
            np.where(undetermined, 0, best + 1)
        ),
        "score": np.where(undetermined, 0.0, confidence),
        "cross_entropy": pa.array(entropy, mask=undetermined),
        "rejected": rejected | ~ngrams.has_letter,
    }
    return pa.record_batch(predictions).to_struct_array()


def _add_language_predictions(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    broadcast_models = docs.sparkSession.sparkContext.broadcast(vars(fitted))

    def identify(texts: pa.Array) -> pa.Array:
        predictions = [
            _identify(chunk, LanguageModels(**broadcast_models.value))
            for chunk in slice_texts(texts)
        ]
        return release_memory(pa.concat_arrays(predictions))

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return docs.select(pack_row(), arrow_udf(identify, schema)("text").alias("found"))


def identify_languages(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Add language predictions to every row of ``docs``, based only on its full ``text`` and without a shuffle.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per character; ties are broken by name.
    ``score`` is its calibrated probability among the fitted languages, and ``rejected`` flags texts that are probably
    in none of them. Existing columns with these names are overwritten.

    A text that is null or has no letter is ``und``, scores 0 and is rejected. If no language was fitted, all texts
    are ``und``, but only those without a letter are rejected. Rows are scored independently, so duplicates get the
    same result. Empty input gives empty output.
    """
    identified = _add_language_predictions(docs, fitted)
    return unpack_rows(
        identified,
        **{
            name: col("found")[name]
            for name in identified.schema["found"].dataType.names
        },
    )


def drop_rejected(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving all columns unchanged."""
    return unpack_rows(
        _add_language_predictions(docs, fitted).filter("NOT found.rejected")
    )
