"""Tests that each pipeline stage is applied and that a full run packs exactly the remaining text."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskloom.llm import batches
from riskloom.llm.corpus import read_table
from riskloom.llm.queries import SEQUENCE_COLUMNS
from riskloom.sources.storage import materialize
from tests.comparison import records, values
from tests.llm import brute_force, samples
from tests.llm.test_packing import expected_chunks


def test_stages_preserve_columns_and_match_brute_force_on_edge_cases(spark):
    docs = samples.with_clashing_columns(
        samples.make_documents_df(spark, samples.edge_case_documents())
    ).withColumns(
        {
            "lang": lit("ww"),
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
        }
        | dict.fromkeys(("kept", "rejected", "n_removed"), lit("mine"))
    )
    snapshots = [records(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        snapshots.append(records(docs))
        assert docs.columns == list(snapshots[0][0])
        assert set(values(snapshots[-1], "kept", "rejected", "n_removed")) == {
            ("mine",) * 3
        }
        samples.assert_clashing_columns_survive(snapshots[-1])
    _, lang_filtered, exact_deduped, near_deduped, substring_deduped = (
        values(rows, "doc_id", "text") for rows in snapshots
    )

    assert (
        all(re.search("[A-Za-z]", text) for _, text in lang_filtered)
        and {9, 10} <= dict(lang_filtered).keys()
    )
    for groups, deduped in (
        (brute_force.exact_groups(lang_filtered), exact_deduped),
        (brute_force.near_groups(exact_deduped), near_deduped),
    ):
        assert Counter(doc_id for doc_id, _ in deduped) == Counter(
            row[0] for row in groups if row[3]
        )
    assert sorted(
        brute_force.split_words(text) for _, text in substring_deduped
    ) == sorted(brute_force.deduplicate_substrings(near_deduped, 50))
    assert all(row["n_chars"] == len(row["text"]) for row in snapshots[-1])
    assert samples.row_multiset(
        corpus_pipeline.pack_sequences(spark, docs, ""), *SEQUENCE_COLUMNS[:5]
    ) == expected_chunks(substring_deduped)


def test_run_output_matches_brute_force_deduplication(spark, data_dir, tmp_path):
    source_df = read_table(spark, data_dir / "sf0.001", "documents").select(
        "doc_id", "text", "lang"
    )
    # Add synthetic near-duplicates and synthetic texts that contain no letters.
    near_duplicates_df = source_df.filter("n_chars > 5000").selectExpr(
        "doc_id + 1000", "text || ' again'", "lang"
    )
    numeric_df = source_df.filter("doc_id < 3").selectExpr(
        "-1 - doc_id", "repeat(doc_id || ' ', 9)", "lang"
    )
    source_df.union(near_duplicates_df).union(numeric_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = [doc for doc in samples.read_sample_documents(tmp_path) if doc[0] >= 0]
    for group_duplicates in (brute_force.exact_groups, brute_force.near_groups):
        kept_ids = {row[0] for row in group_duplicates(docs) if row[3]}
        assert len(kept_ids) < len(docs)
        docs = [doc for doc in docs if doc[0] in kept_ids]
    docs = [
        (doc_id, " ".join(words))
        for (doc_id, _), words in zip(
            docs, brute_force.deduplicate_substrings(docs, 50)
        )
    ]
    assert samples.row_multiset(
        corpus_pipeline.run(spark, str(tmp_path)), *SEQUENCE_COLUMNS[:5]
    ) == expected_chunks(docs)


@pytest.mark.parametrize(
    "stage", ["language_id", "simhash_near_dedup", "substring_dedup", "packing"]
)
def test_large_partition_is_split_into_small_arrow_batches(spark, monkeypatch, stage):
    original_slice_bounds = batches._slice_bounds

    def checked_slice_bounds(texts, max_bytes):
        if texts.nbytes > 3 << 20:
            raise ValueError(f"A batch holds {texts.nbytes} bytes of text.")
        return original_slice_bounds(texts, max_bytes)

    monkeypatch.setattr(batches, "_slice_bounds", checked_slice_bounds)
    # Generate 6 MB of synthetic text in total.
    columns = (
        "id AS doc_id",
        "repeat(sha2(string(id), 256) || ' ', 1000) AS text",
        "if(id = 0, 'xx', NULL) AS lang",
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, spark.range(96, numPartitions=1).selectExpr(*columns), ""
    )
    assert set(values(result.select("doc_id"), "doc_id")) == set(range(96))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    samples.make_documents_df(spark, []).withColumn("lang", lit("en")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
