"""Array helpers that run inside Spark tasks: slicing Arrow batches, splitting words and hashing n-grams."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A slice's intermediate arrays take about 40 times as much memory as its text.
SLICE_BYTES = 1 << 20

SPACE = 0x20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. ``offsets`` must span the whole array; empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def mask_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode fixed-width values, returning zero-based codes and the number of distinct values."""
    raw = pa.Array.from_buffers(
        pa.binary(values.itemsize), len(values), [None, pa.py_buffer(values.tobytes())]
    )
    encoded = (
        raw.view(pa.uint64()) if values.itemsize == 8 else raw
    ).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    lengths = length_fn(texts).fill_null(0).to_numpy()
    return pairwise(run_bounds(lengths_to_offsets(lengths)[:-1] // max_bytes))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` in their ``text`` column. A longer text is never split."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], max_bytes):
            yield batch[start:end]


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Like :func:`slice_batches`, but for a single array of texts or token id lists."""
    return [texts[start:end] for start, end in _slice_bounds(texts, max_bytes)]


def release_memory(
    result: pa.Array | pa.Table | None = None,
) -> pa.Array | pa.Table | None:
    """Release unused allocator memory to the OS and return ``result`` unchanged.

    Spark reuses Python workers, whose allocators would otherwise each retain their peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(0)
    return result


def with_memory_release(
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable:
    """Wrap ``batch_fn`` to call :func:`release_memory` after the last batch of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batch_fn(batches)
        release_memory()

    return run


def decoded(values: pa.Array) -> list[str]:
    """Decode to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def flatten_to_bytes(
    values: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each string and return the concatenated bytes and offsets. Null is treated as empty."""
    joined = pc.binary_join_element_wise(
        values.cast(pa.binary()).fill_null(b""), suffix, b""
    )
    if not len(joined):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a ``data`` buffer and byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's values as raw bytes into one row per bucket, so a shuffle moves fewer, denser rows."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(bucket[order])
    packed = {
        name: array_from_bytes(column[order], bounds * column.itemsize, pa.binary())
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def opened(table: pa.Table, **dtypes: str) -> list[np.ndarray]:
    """Unpack the named columns of :func:`pack_by_bucket` output into one array each."""
    return [
        np.frombuffer(b"".join(table[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    ]


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ values >> 31


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window of ``width`` hashes, indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(GOLDEN, -1, 1 << 64), np.uint64)
    )
    return mixed((prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data >= 0x09) & (data <= 0x0D)


class Words:
    """An array of texts split into words on ASCII whitespace. A null text has no words.

    ``starts`` and ``ends`` are byte offsets into ``data``, where each text is followed by a space. Text ``i`` has
    the word indices ``first[i]:first[i + 1]``, and ``owner`` maps each word to its text index. The optional
    ``joints`` callback adds word boundaries: it takes the bytes and returns a mask over all but the last one that
    is true where a word must end after that byte.
    """

    def __init__(self, texts: pa.Array, joints=None):
        self.data, self.offsets = flatten_to_bytes(texts, b" ")
        self.inked = ~is_whitespace(self.data)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.inked[1:] != self.inked[:-1]
        if joints:
            is_boundary[1:-1] |= joints(self.data)
        self.starts, self.ends = (
            np.flatnonzero(is_boundary[:-1] & self.inked),
            np.flatnonzero(is_boundary[1:] & self.inked) + 1,
        )
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within a single text."""
        return np.flatnonzero(
            self.owner[: max(len(self) - width + 1, 0)] == self.owner[width - 1 :]
        )

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        return array_from_bytes(
            self.data[self.inked],
            lengths_to_offsets(self.ends - self.starts),
            pa.binary(),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word. Words of up to 16 bytes are read as at most two 64-bit lanes."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        lanes = np.ndarray(len(self.data) + 8, "<u8", padded, strides=(1,))
        hashes = mixed(
            lanes[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mixed(
            mixed(hashes[over_8_bytes]) ^ lanes[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = np.flatnonzero(lengths > 16)
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxh3_64_intdigest(padded[start:end]) for start, end in spans), np.uint64
        )
        return hashes

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each half-open index range, joined by single spaces."""
        keep_mask = self.inked.copy()
        keep_mask[self.ends] = True
        normalized = np.where(self.inked, self.data, SPACE)[keep_mask].tobytes()
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return (
            normalized[start:end]
            for start, end in zip(
                memoryview(offsets[starts]), memoryview(offsets[ends] - 1)
            )
        )
