"""SentencePiece model wrapper for Spark, providing a piece table, pre-tokenization and decoding.

A unigram model selects the path through a word with the highest total score. A BPE model selects the path produced
by its merges, which is the only path where no two adjacent pieces would have been merged across their boundary
first. To let the lattice check this, each BPE piece records the symbols that appear at its ``head`` and ``tail``
during merging, along with the lifetime of each symbol.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import (
    array_from_bytes,
    decoded,
    flatten_to_bytes,
    lengths_to_offsets,
)
from riskloom.sources.storage import Location

# Each boundary symbol of a piece is packed into a 64-bit integer. Maps each field to (bit offset, bit width).
SYMBOL_FIELDS = {"length": (0, 5), "peak": (5, 19), "born": (24, 20), "dies": (44, 20)}

# Limits lattice size. Only affects longer spans with no split point, such as a single repeated letter.
MAX_WORD_CHARS = 1_024

_SPINE = pa.list_(pa.int64())
_EDGE = pa.struct(
    {
        "length": pa.int32(),
        "id": pa.int32(),
        "score": pa.float64(),
        "head": _SPINE,
        "tail": _SPINE,
    }
)
_NO_MERGE_RANK = (1 << 19) - 2
_PAIR_SLOTS = 1 << 20


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    return code_points[:-1] * np.uint32(1_021) + code_points[1:] & np.uint32(
        _PAIR_SLOTS - 1
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _merge_steps(text: str, ranks: dict[str, int]) -> Iterator[tuple[int, list[str]]]:
    """Apply BPE to a piece's text, yielding the rank and resulting symbols of each merge."""
    symbols = list(text)
    while len(symbols) > 1:
        rank, index = min(
            (ranks.get(symbols[i] + symbols[i + 1], _NO_MERGE_RANK), i)
            for i in range(len(symbols) - 1)
        )
        if rank == _NO_MERGE_RANK:
            return
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]
        yield rank, symbols


def _pack_symbol(**fields: int) -> int:
    if any(value >> SYMBOL_FIELDS[name][1] for name, value in fields.items()):
        raise ValueError(
            "A BPE model may have half a million pieces of up to 31 characters."
        )
    packed = sum(value << SYMBOL_FIELDS[name][0] for name, value in fields.items())
    return packed - (packed >> 63 << 64)


def _build_spine(steps: list[tuple[int, list[str]]], at_head: bool) -> list[int]:
    """Return the packed symbols that appear at one end of a piece, in merge order.

    Merges in adjacent pieces are ordered by the highest rank each piece has reached, with ties going to the left
    piece. ``born`` and ``dies`` mark the start and end of a symbol's lifetime on that scale, doubled to leave room
    for the tie-breaker. A cross-boundary merge takes priority if its rank is below ``peak``, the highest rank of
    the piece's own merges during the symbol's lifetime.
    """
    spine = []
    length = 1
    start_time = 0
    max_rank = 0
    peak_rank = 0
    for rank, symbols in [*steps, (_NO_MERGE_RANK, [""])]:
        max_rank = max(max_rank, rank)
        peak_rank = max(peak_rank, rank)
        boundary_symbol = symbols[0 if at_head else -1]
        if len(boundary_symbol) != length:
            end_time = 2 * max_rank + at_head
            spine.append(
                _pack_symbol(
                    length=length,
                    born=start_time,
                    dies=end_time,
                    peak=peak_rank + at_head,
                )
            )
            length = len(boundary_symbol)
            start_time = end_time
            peak_rank = 0
    return spine


class PieceModel:
    """A BPE or unigram model loaded from serialized bytes. User-defined symbols are treated as regular pieces."""

    def __init__(self, model_proto: bytes):
        self.definition = model_proto
        self._processor = model = SentencePieceProcessor(
            model_proto=model_proto, num_threads=1
        )
        ids = list(range(len(model)))
        is_special = np.any(
            [
                model.is_control(ids),
                model.is_unknown(ids),
                model.is_byte(ids),
                model.is_unused(ids),
            ],
            0,
        )
        self._ids = {
            text: piece_id
            for piece_id, text in enumerate(model.id_to_piece(ids))
            if not is_special[piece_id]
        }
        self.unknown_id = model.unk_id()
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self.byte_ids = None if self.unknown_id in byte_ids else byte_ids

        self._is_known = np.zeros(0x110000, bool)
        self._is_known[[ord(text) for text in self._ids if len(text) == 1]] = True
        slots = _pair_slots(_code_points("".join(self._ids)))
        self._is_inside_a_piece = np.zeros(_PAIR_SLOTS, bool)
        self._is_inside_a_piece[
            np.delete(slots, lengths_to_offsets(list(map(len, self._ids)))[1:-1] - 1)
        ] = True

        surfaces = {
            piece_id: text.replace("▁", " ").encode()
            for text, piece_id in self._ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids or ())
        }
        surfaces[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in ids], pa.binary()
        )

    @classmethod
    def from_file(cls, path: Location) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def _is_unigram(self) -> bool:
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 1))
        except RuntimeError:
            return False

    def piece_table(self) -> pa.Table:
        """Return ``text, edges, ranks`` for each piece and its suffix pieces, which match wherever it does.

        ``edges`` is sorted longest first, and the merge ``ranks`` are indexed by suffix length, starting at 0.
        """
        scores = dict(
            zip(self._ids, self._processor.get_score(list(self._ids.values())))
        )
        if self._is_unigram():
            ranks, edges = {}, {
                text: self._edge(text, score, [], []) for text, score in scores.items()
            }
        else:
            score_ranks = {
                score: rank
                for rank, score in enumerate(
                    sorted(set(scores.values()), reverse=True), start=1
                )
            }
            ranks = {text: score_ranks[score] for text, score in scores.items()}
            edges = dict(self._merge_edges(ranks))
        suffix_lists = [
            [text[start:] for start in range(len(text) + 1)] for text in edges
        ]
        columns = {
            "edges": pa.array(
                [
                    [edges[s] for s in suffixes if s in edges]
                    for suffixes in suffix_lists
                ],
                pa.list_(_EDGE),
            ),
            "ranks": pa.array(
                [list(map(ranks.get, reversed(suffixes))) for suffixes in suffix_lists],
                pa.list_(pa.int32()),
            ),
        }
        return pa.table({"text": list(edges), **columns})

    def _edge(self, text: str, score: float, head: list[int], tail: list[int]) -> tuple:
        return len(text), self._ids[text], score, head, tail

    def _merge_edges(self, ranks: dict[str, int]) -> Iterator[tuple[str, tuple]]:
        """Yield ``(text, edge)`` per BPE piece, skipping unreachable pieces whose text does not fully merge."""
        for text in self._ids:
            steps = list(_merge_steps(text, ranks))
            if len(steps) == len(text) - 1:
                # A single character is the fallback when no longer piece fits, so it needs no boundary check.
                head = _build_spine(steps, at_head=True) if steps else []
                yield text, self._edge(
                    text, 0.0, head, _build_spine(steps, at_head=False)
                )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and split it at boundaries no piece can span. Unknown characters form separate words."""
        normalized = [self._processor.normalize(text) for text in decoded(texts)]
        joined = "".join(normalized)
        text_starts = lengths_to_offsets(list(map(len, normalized)))
        codes = _code_points(joined)
        data = np.frombuffer(joined.encode(), np.uint8)
        known = self._is_known.take(codes)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = (known[1:] != known[:-1]) | known[
            1:
        ] & ~self._is_inside_a_piece.take(_pair_slots(codes))
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary)
        for word_index in np.flatnonzero(np.diff(starts) > MAX_WORD_CHARS):
            is_boundary[
                starts[word_index] : starts[word_index + 1] : MAX_WORD_CHARS
            ] = True
        starts = np.flatnonzero(is_boundary)
        byte_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[starts]
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts),
            array_from_bytes(data, byte_starts, pa.string()),
        )

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text. Null or out-of-range ids are treated as the unknown piece."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        data, offsets = flatten_to_bytes(self._surfaces.take(valid_ids))
        counts = pc.list_value_length(ids)
        texts = decoded(
            array_from_bytes(
                data,
                offsets[lengths_to_offsets(counts.fill_null(0).to_numpy())],
                pa.binary(),
            )
        )
        prefix = " " if self._processor.normalize("a").startswith("▁") else ""
        return pa.array(
            [text.removeprefix(prefix) for text in texts],
            pa.string(),
            mask=counts.is_null(),
        )
