"""Tests that lattice encoding exactly matches SentencePiece's token ids and that decoding restores the text."""

import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.corpus import get_tokenizer_path
from riskloom.llm.piece_lattice import decode, encode
from riskloom.llm.queries import PIECE_MODEL, piece_ids
from riskloom.operators.rows import literal_rows
from tests.comparison import records, values
from tests.llm import samples

UNIGRAM, BPE = 1, 2


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_model_bytes(model_type: int, scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model with the given pieces, no byte fallback and whitespace-only normalization."""
    unk_piece = field(1, field(1, b"<unk>") + b"\x18\x02")
    pieces = [
        field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score))
        for text, score in scores.items()
    ]
    return (
        unk_piece
        + b"".join(pieces)
        + field(2, bytes([0x18, model_type]))
        + field(3, field(1, b"identity"))
    )


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_models_with_arbitrary_scores_match_sentencepiece(spark, tmp_path, kind):
    rng = random.Random(kind)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab▁", repeat=size)
    ]
    # Use few distinct scores to force ties. Scores are independent of length, so a piece may outrank its substrings.
    scores = {
        text: -rng.randrange(1, 12)
        for text in [*"ab▁", *rng.sample(multi_char_pieces, 70)]
    }
    path = tmp_path / "pieces.model"
    path.write_bytes(make_model_bytes(kind, scores))
    texts = [
        "".join(rng.choices("aaaabbb ?", k=rng.randrange(40))) for _ in range(1_500)
    ]

    processor = SentencePieceProcessor(model_file=str(path))
    result = records(
        decode(
            encode(samples.make_documents_df(spark, list(enumerate(texts))), path),
            path,
            into="decoded",
        )
    )
    assert sorted(values(result, "doc_id", "ids")) == list(
        enumerate(processor.encode(texts))
    )
    assert all(row["decoded"] == processor.decode(row["ids"]) for row in result)


def test_edge_cases_match_sentencepiece_and_round_trip(spark, model, without_broadcast):
    docs = samples.edge_case_documents() + [
        (20, "a" + " " * 40 + "b\r\r\r\n<s> ﬁ ①② ሰላም"),
        (21, " "),
    ]
    df = samples.with_clashing_columns(samples.make_documents_df(spark, docs))
    result = records(decode(encode(df, model), model, into="decoded"))
    processor = SentencePieceProcessor(model_file=str(model))
    assert samples.row_multiset(result, "doc_id", "decoded") == samples.row_multiset(
        df, "doc_id", "text"
    )
    for row in result:
        if row["doc_id"] != 11:
            assert row["ids"] == (
                None if row["text"] is None else processor.encode(row["text"])
            )
    samples.assert_clashing_columns_survive(result)


def test_decode_handles_control_unknown_and_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_file=str(model))
    word_ids = processor.encode("word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    rows = [
        ([1, *word_ids, 2],),
        ([*word_ids, invalid_byte_id],),
        ([*word_ids, -1, None, 10**6],),
        ([],),
        (None,),
    ]
    decoded_df = decode(literal_rows(spark, rows, "ids array<int>"), model)
    assert values(decoded_df, "text") == ["word", "word�", "word" + 3 * " ⁇ ", "", None]


def test_job_token_ids_match_sentencepiece(spark, sample, model):
    processor = SentencePieceProcessor(model_file=str(model))
    texts = dict(samples.read_sample_documents(sample))
    result = records(piece_ids(spark, sample))
    assert dict(values(result, "doc_id", "ids")) == dict(
        zip(texts, processor.encode(list(texts.values())))
    )
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["ids"]) for row in result
    )


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(samples.make_documents_df(spark, []), model), model).isEmpty()
