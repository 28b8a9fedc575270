"""Tests that quality metrics match their definitions and the likelihood ratio separates held-out prose from junk."""

import math
from collections import Counter

import pytest

from riskloom.llm.corpus import read_table
from riskloom.llm.quality import QualityRules, fit_log_ratios, evaluate_quality
from riskloom.llm.queries import document_quality
from tests.builders import read_rows
from tests.comparison import records, values
from tests.llm import brute_force, samples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(docs: list[brute_force.Document]) -> Counter:
    return Counter(
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in docs
    )


def test_edge_cases_and_rule_boundaries(spark):
    repeated_text = (
        f"{samples.random_text(15, seed=1)} between {samples.random_text(15, seed=1)}"
    )
    boundary_cases = {
        21: samples.random_text(19, seed=2),
        22: samples.random_text(20, seed=2),
        23: f"{repeated_text} {samples.random_text(69, seed=3)}",
        24: f"{repeated_text} {samples.random_text(68, seed=3)}",
        25: "again " * 9,
        26: "a|b\n\n \n \na|b\na|b\r\na|b\n#*$%&<>",
    }
    docs = [*samples.edge_case_documents(), *boundary_cases.items()]
    df = samples.with_clashing_columns(samples.make_documents_df(spark, docs))
    result = records(evaluate_quality(df, fit_log_ratios(df, df)))
    assert samples.row_multiset(result, *BASE_COLUMNS) == expected_metrics(docs)
    assert [
        dict(values(result, "doc_id", "kept"))[doc_id] for doc_id in range(21, 25)
    ] == [False, True, True, False]
    assert set(values(result, "log_ratio")) != {None}
    samples.assert_clashing_columns_survive(result)


def test_log_ratio_matches_smoothed_multinomials(spark):
    docs = samples.make_documents_df(
        spark, [(1, "good good"), (2, "bad bad"), (3, "bad bad"), (4, None)]
    )
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id = 1"), smoothing=1)
    good_score = (2 * math.log(3 / (1 + 2 / 3)) + math.log(2 / (1 + 1 / 3))) / 3
    bad_score = (2 * math.log(1 / (1 + 4 / 3)) + math.log(1 / (1 + 2 / 3))) / 3
    result = records(
        evaluate_quality(
            docs, log_ratios, QualityRules(min_words=1, min_log_ratio=0)
        ).orderBy("doc_id")
    )
    assert values(result, "log_ratio") == pytest.approx(
        [good_score, bad_score, bad_score, 0]
    )
    assert values(result, "kept") == [True, False, False, False]


def test_predicts_held_out_quality_labels(spark, data_dir):
    source = data_dir / "sf0.1"
    docs = read_table(spark, source, "documents")
    labels = dict(values(read_rows(source, "labels"), "doc_id", "quality"))
    log_ratios = fit_log_ratios(
        docs,
        read_table(spark, source, "labels").filter("quality = 1 AND doc_id % 2 = 0"),
    )
    held_out_df = (
        evaluate_quality(docs, log_ratios)
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .select("doc_id", "kept")
    )
    confusion = Counter(
        (labels.get(doc_id), kept)
        for doc_id, kept in values(held_out_df, "doc_id", "kept")
    )
    assert (
        confusion[1, False] <= 0.005 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_job_computes_metrics_for_every_document(spark, sample):
    result = records(document_quality(spark, sample))
    assert samples.row_multiset(result, *BASE_COLUMNS) == expected_metrics(
        samples.read_sample_documents(sample)
    )
    assert set(values(result, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_empty_target_gives_zero_log_ratios_and_empty_input_returns_no_rows(spark):
    empty_df = samples.make_documents_df(spark, [])
    docs = samples.make_documents_df(spark, [(1, "some text")])
    assert not fit_log_ratios(docs, empty_df).any()
    assert evaluate_quality(empty_df, fit_log_ratios(empty_df, docs)).isEmpty()
