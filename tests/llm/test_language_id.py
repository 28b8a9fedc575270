"""Tests for the Kneser-Ney models and for language identification and rejection on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, min_by, when

from riskloom.llm import language_id
from riskloom.llm.corpus import read_table
from riskloom.llm.kneser_ney import (
    ALPHABET_SIZE,
    NGrams,
    estimate_model,
    compute_surprisals,
)
from riskloom.llm.language_id import drop_rejected, fit_languages, identify_languages
from riskloom.llm.queries import document_languages, is_held_out
from riskloom.sources.storage import Workspace
from tests.builders import read_rows
from tests.comparison import assert_same_rows, records, values
from tests.llm import samples


def decode_ngrams(ngrams: np.ndarray) -> list[str]:
    return ["".join(map(chr, ngram)) for ngram in ngrams]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_ngrams_normalize_case_and_separators_and_respect_text_boundaries():
    ngrams = NGrams(pa.array(["Ab, 1 É", None, "42!", "c"]), 3)
    actual = decode_ngrams(ngrams.distinct[ngrams.found])
    assert actual == ["  a", " ab", "ab ", "b é", " é ", "  c", " c "]
    assert list(ngrams.offsets) == [0, 5, 5, 5, 7] and list(ngrams.has_letter) == [
        True,
        False,
        False,
        True,
    ]


def test_model_probabilities_match_reference_and_sum_to_one():
    ngrams = NGrams(pa.array(["".join(random.Random(0).choices("aaabbc d", k=400))]), 4)
    model = estimate_model(ngrams.distinct, np.bincount(ngrams.found))
    counts = Counter(decode_ngrams(ngrams.distinct[ngrams.found]))
    queries = NGrams(pa.array(["abcd zebra dddd"]), 4).distinct
    expected = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in decode_ngrams(queries)
    ]
    assert list(compute_surprisals([model], queries)[0]) == pytest.approx(expected)

    continuations = np.column_stack(
        [np.tile([97, 97, 98], (ALPHABET_SIZE, 1)), np.arange(ALPHABET_SIZE)]
    ).astype(np.uint32)
    assert np.exp2(-compute_surprisals([model], continuations)).sum() == pytest.approx(
        1
    )


def test_identifies_held_out_texts_without_label_leakage(spark, sample, tmp_path):
    result = records(document_languages(spark, sample))
    labels = dict(values(read_rows(sample, "documents"), "doc_id", "lang"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in result
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        >= 0.99
    )
    assert np.mean(values(result, "rejected")) <= 0.005 and all(
        0 <= score <= 1 for score in values(result, "score")
    )

    overrides = {
        "lang": when(is_held_out(), "xx").otherwise(col("lang")),
        "source": lit("elsewhere"),
    }
    read_table(spark, sample, "documents").withColumns(overrides).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(document_languages(spark, tmp_path), result)


def test_rejects_language_missing_from_training_data(spark, sample):
    all_docs = read_table(spark, sample, "documents")
    # Exclude very short Spanish texts: a word or two is not enough evidence to reject a document.
    docs = all_docs.filter("lang != 'es' OR n_chars >= 100")
    kept_counts = Counter(
        values(
            drop_rejected(docs, fit_languages(all_docs.filter("lang != 'es'"))), "lang"
        )
    )
    totals = Counter(values(docs, "lang"))
    assert kept_counts["es"] <= 0.05 * totals["es"] and all(
        kept_counts[lang] >= 0.99 * totals[lang] for lang in ("en", "de", "fr")
    )


def test_spurious_label_does_not_disable_rejection(spark, sample):
    docs = read_table(spark, sample, "documents").withColumn(
        "lang", expr("if(doc_id = 0, 'stray', lang)")
    )
    gibberish_df = samples.make_documents_df(
        spark, [(1, "".join(random.Random(0).choices("qxzjkvw ", k=500)))]
    )
    assert drop_rejected(gibberish_df, fit_languages(docs)).isEmpty()


def test_mixed_language_text_gets_dominant_language_and_is_not_rejected(spark, sample):
    docs = read_table(spark, sample, "documents")
    prose_df = (
        docs.filter("n_chars > 3000 AND NOT text RLIKE '[|!#$]'")
        .groupBy("lang")
        .agg(min_by("text", "doc_id"))
    )
    text_by_lang = dict(prose_df.collect())
    mixed_df = samples.make_documents_df(
        spark, [(1, f"{text_by_lang['de'][:1_200]} {text_by_lang['fr'][:900]}")]
    )
    assert values(
        identify_languages(mixed_df, fit_languages(docs)), "lang_pred", "rejected"
    ) == [("de", False)]


def test_sampling_respects_size_limit_and_deduplicates_texts(spark):
    docs = samples.make_documents_df(
        spark, [(n, samples.random_text(20, seed=n * (n % 3))) for n in range(900)]
    )
    with Workspace(spark) as workspace:
        texts = values(
            language_id._sample_texts(
                docs.withColumn("lang", lit("xx")), 5_000, workspace
            ),
            "text",
        )
    assert len(texts) == len(set(texts)) and 4_500 <= sum(map(len, texts)) <= 5_000


@pytest.mark.parametrize("label", ["if(doc_id = 9, 'ww', NULL)", "string(NULL)"])
def test_edge_cases_with_one_or_no_trained_language(spark, label):
    docs = samples.with_clashing_columns(
        samples.make_documents_df(
            spark, [*samples.edge_case_documents(), (30, "12 + 3 ½ ²")]
        )
    )
    models = fit_languages(docs.withColumn("lang", expr(label)))
    result = records(identify_languages(docs.withColumn("score", lit("old")), models))
    assert samples.row_multiset(result, "doc_id", "text") == samples.row_multiset(
        docs, "doc_id", "text"
    )
    for row in result:
        if re.search("[A-Za-z]", row["text"] or ""):
            expected = ("ww", 1, False) if models.languages else ("und", 0, False)
        else:
            expected = ("und", 0, True)
        assert (row["lang_pred"], row["score"], row["rejected"]) == expected
    samples.assert_clashing_columns_survive(result)


def test_empty_input_returns_no_rows(spark):
    docs = samples.make_documents_df(spark, []).withColumn("lang", lit("en"))
    assert identify_languages(docs, fit_languages(docs)).isEmpty()
