"""Brute-force Python reference implementations of the operators. A document is a ``(doc_id, text)`` tuple."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

from xxhash import xxh64_intdigest

Document = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sliding_windows(words: list[str], width: int) -> list[str]:
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def deduplicate_substrings(docs: list[Document], window_size: int) -> list[list[str]]:
    """Return each document's words after removing n-grams that also occur in a document with a smaller ID."""
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        ((doc_id, text or "") for doc_id, text in docs if doc_id is not None),
        reverse=True,
    ):
        min_id_by_ngram.update(
            dict.fromkeys(sliding_windows(split_words(text), window_size), doc_id)
        )
    deduplicated = []
    for doc_id, text in docs:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + window_size))
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


def exact_groups(docs: list[Document]) -> list[tuple]:
    """Group exact duplicates and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per document."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            index == ids.index(min_doc_id(ids)),
            digest(text),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def hamming_components(fingerprints, distance: int) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, linking pairs within Hamming ``distance``."""
    components, unvisited = {}, sorted(set(fingerprints))
    while unvisited:
        queue, unvisited = unvisited[:1], unvisited[1:]
        for member in queue:
            components[member] = queue[0]
            queue += [
                other for other in unvisited if (member ^ other).bit_count() <= distance
            ]
            unvisited = [
                other for other in unvisited if (member ^ other).bit_count() > distance
            ]
    return components


def near_groups(
    docs: list[Document], shingle_words: int = 3, distance: int = 3
) -> list[tuple]:
    """Group near-duplicates and return ``(doc_id, fingerprint, component_id, kept)`` per document."""
    hashed = [(doc_id, simhash(text, shingle_words)) for doc_id, text in docs]
    components = hamming_components(
        [fingerprint for _, fingerprint in hashed], distance
    )
    groups = defaultdict(list)
    for doc_id, fingerprint in hashed:
        groups[components[fingerprint]].append((doc_id, fingerprint))
    rows = []
    for members in groups.values():
        ids = [doc_id for doc_id, _ in members]
        for index, (doc_id, fingerprint) in enumerate(members):
            rows.append(
                (
                    doc_id,
                    f"{fingerprint:016x}",
                    min_doc_id(ids),
                    index == ids.index(min_doc_id(ids)),
                )
            )
    return rows


def quality_metrics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 8)
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def power_of_two_chunks(
    doc_id: int | None, token_ids: list[int], max_length: int = 4096
) -> list[tuple]:
    """Greedily split tokens into power-of-two chunks of the form ``(doc_id, start, length, ids_crc32, doc_tokens)``."""
    chunks, start = [], 0
    while start < len(token_ids):
        length = min(1 << (len(token_ids) - start).bit_length() - 1, max_length)
        checksum = zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[start : start + length])
        )
        chunks.append((doc_id, start, length, checksum, len(token_ids)))
        start += length
    return chunks
