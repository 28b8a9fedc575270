"""Tests that exact deduplication matches the brute-force reference at any merge tree depth."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.llm import exact_dedup
from riskloom.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskloom.llm.queries import exact_duplicates
from riskloom.plans.statements import load_statement
from tests.comparison import assert_same_rows, records, values
from tests.llm import brute_force, samples


def test_edge_cases_match_brute_force_and_reference_sql(spark):
    docs = samples.edge_case_documents()
    result = find_exact_duplicates(
        samples.with_clashing_columns(samples.make_documents_df(spark, docs))
    )
    assert samples.row_multiset(result) == Counter(brute_force.exact_groups(docs))
    assert_same_rows(
        result, samples.run_on_documents(load_statement("exact_duplicates"), docs)
    )


@pytest.mark.parametrize(("fan_in", "levels"), [(2, 4), (3, 3), (16, 1)])
def test_merges_skewed_duplicates_across_partitions(
    spark, monkeypatch, without_broadcast, fan_in, levels
):
    docs = [
        (n, "flood" if n % 3 == 0 else f"text {n % 170}") for n in range(600, 0, -1)
    ]
    merge_sizes = []
    merge_level = exact_dedup._merge_level
    monkeypatch.setattr(
        exact_dedup,
        "_merge_level",
        lambda *args: merge_sizes.append(args[2]) or merge_level(*args),
    )
    result = find_exact_duplicates(
        samples.make_documents_df(spark, docs).repartition(11), fan_in
    )
    assert samples.row_multiset(result) == Counter(brute_force.exact_groups(docs))
    assert merge_sizes == [fan_in**level for level in range(1, levels + 1)]


def test_keeps_one_row_per_text_and_preserves_columns(spark, without_broadcast):
    docs = samples.edge_case_documents() + [(50, "same id, same text")] * 40
    result = records(
        drop_exact_duplicates(
            samples.with_clashing_columns(samples.make_documents_df(spark, docs))
        )
    )
    assert Counter(values(result, "doc_id")) == Counter(
        row[0] for row in brute_force.exact_groups(docs) if row[3]
    )
    assert set(values(result, "doc_id", "text")) <= set(docs)
    samples.assert_clashing_columns_survive(result)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    docs_df = samples.make_documents_df(spark, [(1, "one"), (2, "two"), (3, "two")])
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00" * 32))
    assert sorted(values(find_exact_duplicates(docs_df), "doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    with pytest.raises(DigestCollision):
        find_exact_duplicates(docs_df)


def test_job_matches_reference_sql(spark, sample):
    expected = samples.run_on_documents(
        load_statement("exact_duplicates"), samples.read_sample_documents(sample)
    )
    assert_same_rows(exact_duplicates(spark, sample), expected)


def test_empty_input_returns_empty_result(spark):
    assert drop_exact_duplicates(samples.make_documents_df(spark, [])).isEmpty()
