"""Tests that chunks have power-of-two lengths, preserve their documents' token ids and are numbered by bucket."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import packing, token_ids
from riskloom.llm.corpus import get_tokenizer_path
from riskloom.llm.packing import (
    binary_lengths,
    bucket_by_length,
    decompose,
    write_buckets,
)
from riskloom.llm.queries import (
    PACKING_TOKENIZER,
    SEQUENCE_COLUMNS,
    split_documents_for_packing,
    packed_sequences,
)
from tests.comparison import assert_same_rows, records, values
from tests.llm import brute_force, samples

TRICKY_TEXTS = [
    "It's <|endoftext|>, isn't.'s it...<|ENDOFTEXT|>a<|startoftext|>.b",
    "ΟΔΟΣ. Σ, é. a.́ ≮ x,,,y 1,000.5 ́z U.S.A.",
]


def expected_chunks(docs: list[brute_force.Document]) -> Counter:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    chunks_per_doc = (
        brute_force.power_of_two_chunks(doc_id, [*encoding.ids, 2])
        for (doc_id, _), encoding in zip(docs, encodings)
    )
    return Counter(chunk for chunks in chunks_per_doc for chunk in chunks)


@pytest.mark.parametrize(
    ("tokens", "lengths"),
    [(1, [1]), (7, [4, 2, 1]), (8, [8]), (9, [8, 1]), (22, [8, 8, 4, 2])],
)
def test_chunk_lengths_are_powers_of_two_up_to_max_length(tokens, lengths):
    assert binary_lengths(tokens, 8) == lengths


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(
            samples.make_documents_df(spark, []),
            get_tokenizer_path(PACKING_TOKENIZER),
            2,
            max_length=3_000,
        )


def test_edge_case_chunks_match_full_text_tokenization(spark):
    docs = [*samples.edge_case_documents(), *enumerate(TRICKY_TEXTS, start=40)]
    chunks_df = bucket_by_length(
        split_documents_for_packing(
            samples.with_clashing_columns(samples.make_documents_df(spark, docs))
        )
    )
    result = records(chunks_df.drop("ids"))
    assert samples.row_multiset(result, *SEQUENCE_COLUMNS[:5]) == expected_chunks(docs)
    assert sorted(values(result, "sequence_id")) == list(range(len(result)))


def test_bucket_files_round_trip_with_whitespace_preserving_tokenizer(spark, tmp_path):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [samples.random_text(50, seed=0) + "\n\n  indented", *TRICKY_TEXTS]
    chunks_df = decompose(
        samples.make_documents_df(spark, list(enumerate(texts))),
        path,
        50_256,
        max_length=16,
    )
    write_buckets(bucket_by_length(chunks_df), str(tmp_path / "buckets"))
    written_rows = sorted(
        values(pq.read_table(tmp_path / "buckets"), "doc_id", "start", "length", "ids")
    )
    assert all(len(ids) == 4 * length for _, _, length, ids in written_rows)
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(
            b"".join(row[3] for row in written_rows if row[0] == doc_id), "<u4"
        )
        assert list(ids) == [
            *Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids,
            50_256,
        ]


def test_token_ids_stay_aligned_with_documents_across_batches_and_lexicons(monkeypatch):
    monkeypatch.setattr(token_ids, "SLICES_PER_LEXICON", 2)
    tokenizer_json = get_tokenizer_path(PACKING_TOKENIZER).read_text(encoding="utf-8")
    texts = [
        None,
        " ",
        *TRICKY_TEXTS,
        samples.random_text(50, seed=0),
        "",
        samples.random_text(60, seed=0),
    ]
    batches = (
        pa.record_batch({"doc_id": [n], "text": pa.array([text], pa.string())})
        for n, text in enumerate(texts)
    )
    actual = [
        (n, list(ids))
        for batch in token_ids.TokenEncoder(tokenizer_json).of(batches)
        for n, ids in zip(*batch)
    ]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert actual == [(n, encoding.ids) for n, encoding in enumerate(encodings)]


def test_sequence_ids_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOTS_PER_SHELF", 100)
    docs = samples.make_documents_df(
        spark, [(n, samples.random_text(n, seed=n)) for n in range(100)]
    )
    single_partition, multi_partition = (
        records(bucket_by_length(split_documents_for_packing(df)))
        for df in (docs.coalesce(1), docs)
    )
    assert_same_rows(multi_partition, single_partition)
    assert sorted(values(multi_partition, "sequence_id")) == list(
        range(len(multi_partition))
    )


def test_job_packs_every_token_without_padding_in_order_of_length(spark, sample):
    result = records(packed_sequences(spark, sample).orderBy("sequence_id"))
    assert samples.row_multiset(result, *SEQUENCE_COLUMNS[:5]) == expected_chunks(
        samples.read_sample_documents(sample)
    )
    assert values(result, "sequence_id", "offset") == [
        (sequence_id, 0) for sequence_id in range(len(result))
    ]
    assert values(result, "length") == sorted(values(result, "length"))


def test_empty_input_returns_no_sequences(spark):
    assert bucket_by_length(
        split_documents_for_packing(samples.make_documents_df(spark, []))
    ).isEmpty()
