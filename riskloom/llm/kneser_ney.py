"""Interpolated Kneser-Ney character models, stored as sorted hash arrays for vectorized n-gram scoring.

The smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

import unicodedata

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import GOLDEN, SPACE, decoded, factorize, lengths_to_offsets

# Sorted hashes and their corresponding values.
HashArray = tuple[np.ndarray, np.ndarray]
# One entry per order, starting at unigrams: discounted n-gram probabilities and context backoff weights.
Model = list[tuple[HashArray, HashArray]]

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


def _hash_ngrams(columns) -> np.ndarray:
    """Hash each n-gram, given one array of code points per position. All empty n-grams share the same hash."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        hashes += column
        hashes *= np.uint64(GOLDEN)
    return hashes


def _normalize_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


class NGrams:
    """Character n-grams of a batch of texts, lowercased and with word separators collapsed to one space.

    ``distinct`` has one row of code points per unique n-gram, and ``found`` holds the row index for every
    character. The entries for text ``i`` run from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, order: int):
        strings = decoded(texts)
        self.has_letter = np.array(
            [any(map(str.isalpha, text)) for text in strings], bool
        )
        padding = " " * order
        codes = np.frombuffer(
            "".join(f"{padding}{text} " for text in strings).encode("utf-32-le"),
            np.uint32,
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        normalization_table = np.zeros(unique_codes[-1] + 1, np.uint32)
        normalization_table[unique_codes] = [
            _normalize_code_point(code) for code in unique_codes
        ]
        codes = normalization_table[codes]

        # The left padding provides context for a text's first characters and is not itself predicted.
        text_starts = lengths_to_offsets([order + len(text) + 1 for text in strings])[
            :-1
        ]
        target_mask = codes != SPACE
        target_mask[1:] |= codes[:-1] != SPACE
        keep_mask = target_mask.copy()
        keep_mask[text_starts[:, None] + np.arange(order)] = True
        self.offsets = lengths_to_offsets(
            np.add.reduceat(target_mask, text_starts, dtype=np.int64)
        )
        windows = np.lib.stride_tricks.sliding_window_view(codes[keep_mask], order)
        window_idx = np.flatnonzero(target_mask[keep_mask][order - 1 :])

        self.found, num_unique = factorize(_hash_ngrams(windows.T)[window_idx])
        unique_idx = np.empty(num_unique, np.int64)
        unique_idx[self.found] = window_idx
        self.distinct = windows[unique_idx]


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a Kneser-Ney model from the distinct highest-order n-grams and their counts."""
    levels = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        contexts, context_idx, num_successors = np.unique(
            _hash_ngrams(ngrams.T[:-1]), return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_idx, counts)
        hashes, sort_idx = np.unique(_hash_ngrams(ngrams.T), return_index=True)
        discounted_probs = (counts - discount) / context_totals[context_idx]
        levels.append(
            (
                (hashes, discounted_probs[sort_idx]),
                (contexts, discount * num_successors / context_totals),
            )
        )

        # Lower orders use continuation counts: the number of distinct characters seen before the n-gram.
        _, unique_idx, counts = np.unique(
            _hash_ngrams(ngrams.T[1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[unique_idx, 1:]
    return levels[::-1]


def _look_up_values(table: HashArray, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    idx = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[idx] == keys, values[idx], default)


def compute_surprisals(models: list[Model], ngrams: np.ndarray) -> np.ndarray:
    """Return, per model and n-gram, the surprisal in bits of the last character given its context."""
    probabilities = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for level in range(ngrams.shape[1]):
        suffixes, suffix_idx = np.unique(
            _hash_ngrams(ngrams.T[-level - 1 :]), return_inverse=True
        )
        contexts, context_idx = np.unique(
            _hash_ngrams(ngrams.T[-level - 1 : -1]), return_inverse=True
        )
        for model_probs, model in zip(probabilities, models):
            discounted_probs, backoff_weights = model[level]
            model_probs *= _look_up_values(backoff_weights, contexts, 1.0)[context_idx]
            model_probs += _look_up_values(discounted_probs, suffixes, 0.0)[suffix_idx]
    return -np.log2(probabilities)
