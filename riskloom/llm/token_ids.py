"""Encode texts as token ids from a ``tokenizers`` definition, tokenizing words shared across texts only once."""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.batches import (
    Words,
    decoded,
    lengths_to_offsets,
    release_memory,
    slice_batches,
)

WORDS_PER_CALL = 1_000
# Number of slices that share one word-to-token-ids lookup. They are buffered dictionary-encoded, without their texts.
SLICES_PER_LEXICON = 32

# If a tokenizer encodes this text identically whole and word by word, it drops whitespace and splits at punctuation.
_PROBE_TEXT = (
    " Two  words,\tit's 12.5%...\r\n\n(Déjà vu.) etc., e.g. a,b \x0b\x0c end. "
)


def _is_letter_before_punctuation(data: np.ndarray) -> np.ndarray:
    lowercase = data[:-1] | 0x20
    return (
        (lowercase >= ord("a"))
        & (lowercase <= ord("z"))
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = Words(texts, _is_letter_before_punctuation)
    return words.strings().dictionary_encode(), words.first


class TokenEncoder:
    """Task-local tokenizer. Falls back to encoding whole texts if token ids depend on whitespace between words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_texts = pa.array([_PROBE_TEXT])
        self._works_by_word = np.array_equal(
            self._whole(probe_texts)[0], next(self._by_word([probe_texts]))[0]
        )

    def of(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
        """For each slice, yield every row's ``doc_id`` and the token ids of its ``text``, without special tokens."""
        pending_doc_ids = deque()

        def iter_texts() -> Iterator[pa.Array]:
            for batch in slice_batches(batches):
                pending_doc_ids.append(batch["doc_id"].to_pylist())
                yield batch["text"]

        for token_ids in (
            self._by_word(iter_texts())
            if self._works_by_word
            else map(self._whole, iter_texts())
        ):
            yield pending_doc_ids.popleft(), token_ids

    def _whole(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decoded(texts)
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _lexicon(self, words: pa.Array) -> pa.ListArray:
        token_ids = [np.empty(0, np.uint32)]
        token_counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = decoded(words[start : start + WORDS_PER_CALL])
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            token_counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(token_counts)), np.concatenate(token_ids)
        )

    def _by_word(self, text_slices: Iterable[pa.Array]) -> Iterator[list[np.ndarray]]:
        encoded_slices = map(_dictionary_encode_words, text_slices)
        while buffer := deque(islice(encoded_slices, SLICES_PER_LEXICON)):
            vocabulary = release_memory(
                pa.concat_arrays(
                    [encoded.dictionary for encoded, _ in buffer]
                ).dictionary_encode()
            )
            lexicon = self._lexicon(vocabulary.dictionary)
            offset = 0
            while buffer:
                encoded, word_offsets = buffer.popleft()
                word_tokens = lexicon.take(
                    vocabulary.indices[offset:].take(encoded.indices)
                )
                offset += len(encoded.dictionary)
                yield np.split(
                    word_tokens.values.to_numpy(),
                    word_tokens.offsets.to_numpy()[word_offsets[1:-1]],
                )
