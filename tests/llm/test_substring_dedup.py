"""Tests that anchor-and-extend deduplication removes the same words as a brute-force comparison of all windows."""

import random
from collections import Counter

import pytest

from riskloom.llm.queries import repeated_passages
from riskloom.llm.substring_dedup import remove_repeats, find_repeated_spans
from riskloom.plans.statements import load_statement
from riskloom.session import session_settings
from tests.comparison import assert_same_rows, records, values
from tests.llm import brute_force, samples

ONE_ROW_PER_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def assert_matches_brute_force(
    spark, docs: list[brute_force.Document], window: int
) -> list[dict]:
    result = records(
        remove_repeats(
            samples.with_clashing_columns(samples.make_documents_df(spark, docs)),
            window,
        )
    )
    actual = Counter(
        (row["doc_id"], row["n_removed"], tuple(brute_force.split_words(row["text"])))
        for row in result
    )
    expected = zip(docs, brute_force.deduplicate_substrings(docs, window))
    assert actual == Counter(
        (doc_id, len(brute_force.split_words(text)) - len(words), tuple(words))
        for (doc_id, text), words in expected
    )
    return result


def test_removes_50_word_repeats_and_keeps_49_word_repeats_at_every_offset(spark):
    docs = []
    for offset in range(26):
        for n_words in (49, 50):
            passage = samples.random_text(n_words, seed=len(docs))
            docs.append((len(docs), f"{'lead ' * offset}{passage} tail{offset}"))
            docs.append((len(docs), f"other{offset} {passage} end{offset}"))
    with session_settings(spark, ONE_ROW_PER_BATCH):
        result = assert_matches_brute_force(spark, docs, window=50)
    assert Counter(values(result, "n_removed")) == {0: 78, 50: 26}


@pytest.mark.parametrize(
    ("window", "vocabulary", "rows_per_batch"),
    [(1, 900, 1), (7, 3, 1), (10, 2, 1), (10, 2, 9)],
)
def test_random_texts_with_frequent_repeats_match_brute_force(
    spark, window, vocabulary, rows_per_batch
):
    rng = random.Random(window)
    docs = [
        (rng.randrange(50), samples.random_text(rng.randrange(50), seed, vocabulary))
        for seed in range(60)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        assert_matches_brute_force(spark, docs, window)


def test_edge_cases_and_high_frequency_passage_match_brute_force(
    spark, without_broadcast
):
    passage = samples.random_text(60, seed=7)
    docs = [
        (
            100 + n,
            f"{samples.random_text(n % 31, n + 50)} {passage * (n % 3 == 0)} own{n}",
        )
        for n in range(150)
    ]
    result = assert_matches_brute_force(
        spark, docs + docs[3:4] * 60 + samples.edge_case_documents(), window=50
    )
    assert {(1, None), (2, ""), (6, " two Words ")} <= set(
        values(result, "doc_id", "text")
    )
    samples.assert_clashing_columns_survive(result)


def test_spans_are_maximal_and_whitespace_outside_them_is_preserved(spark):
    docs = samples.make_documents_df(
        spark, [(1, "a b c d"), (2, "c d e"), (3, " x\ta b\nc d e\n\ny \n z  a b c \n")]
    )
    assert values(find_repeated_spans(docs, window=3), "spans") == [
        [{"start": 1, "end": 6}, {"start": 8, "end": 11}]
    ]
    assert (
        dict(values(remove_repeats(docs, window=3), "doc_id", "text"))[3]
        == " x\ty \n z"
    )


def test_job_matches_reference_sql(spark, sample):
    expected = samples.run_on_documents(
        load_statement("repeated_passages"), samples.read_sample_documents(sample)
    )
    assert any(
        0 < n_removed < n_words
        for n_words, n_removed in values(expected, "n_words", "n_removed")
    )
    assert_same_rows(repeated_passages(spark, sample), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(samples.make_documents_df(spark, [])).isEmpty()
