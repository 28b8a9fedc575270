"""Tests that sharding balances slots, reassigns few of them when the shard set changes, and assigns every row."""

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.queries import document_shards
from riskloom.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparison import records, values
from tests.llm import samples


def test_lookup_table_is_filled_round_robin_by_slot_preference():
    size, table = 13, {}
    preferences = {}
    for name in "abc":
        offset, stride = (xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
        preferences[name] = [
            (offset + step * (stride % (size - 1) + 1)) % size for step in range(size)
        ]
        assert sorted(preferences[name]) == list(range(size))
    for name in ("abc" * 5)[:size]:
        table[next(slot for slot in preferences[name] if slot not in table)] = name
    assert build_lookup_table(["c", "a", "b"], size) == [
        table[slot] for slot in range(size)
    ]


def test_slot_counts_are_balanced_within_one_and_respect_weights():
    assert set(Counter(build_lookup_table(64)).values()) == {1_024, 1_025}
    assert Counter(build_lookup_table({"small": 1, "large": 3}, 101)) == {
        "large": 76,
        "small": 25,
    }


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    reassignments = [
        (old, new)
        for old, new in zip(build_lookup_table(50), build_lookup_table(49))
        if old != new
    ]
    assert sum(old != "shard-00049" for old, _ in reassignments) < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (["a", "a"], 7), ({"a": 0}, 7), (3, 9), (8, 7), (1, 1)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_all_assigned_by_key_only(spark):
    docs = samples.edge_case_documents()
    table = build_lookup_table(5, 251)
    result = records(
        assign_shards(
            samples.with_clashing_columns(samples.make_documents_df(spark, docs)),
            5,
            table_size=251,
        )
    )
    assert samples.row_multiset(result, "doc_id", "text") == Counter(docs)
    assert all(table[row["slot"]] == row["shard"] for row in result)
    assert len(set(values(result, "doc_id", "slot"))) == len(
        set(values(result, "doc_id"))
    )
    samples.assert_clashing_columns_survive(result)


def test_assignment_overwrites_existing_columns_and_ignores_integer_key_width(spark):
    int_key_df = spark.range(50).selectExpr(
        "int(id) AS doc_id", "'old' AS shard", "'old' AS SLOT"
    )
    long_key_df = spark.range(50).toDF("doc_id")
    results = [
        values(assign_shards(df, 4, table_size=101), "doc_id", "slot", "shard")
        for df in (int_key_df, long_key_df)
    ]
    assert results[0] == results[1]


def test_written_shards_contain_every_document_exactly_once(spark, sample, tmp_path):
    assignments = records(
        document_shards(spark, sample, str(tmp_path / "shards"), shards=8)
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert samples.row_multiset(written_df, "doc_id", "text") == Counter(
        samples.read_sample_documents(sample)
    )
    shard_sizes = Counter(values(assignments, "shard")).values()
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.3 * len(assignments) / 8


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(
        samples.make_documents_df(spark, []), str(tmp_path / "shards"), 2, table_size=7
    ).isEmpty()
