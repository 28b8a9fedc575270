"""Hamming-distance self-join on 64-bit fingerprints, using a hierarchical index in Gray code order.

Adjacent codes in Gray order differ in few bits, so a contiguous range shares a masked bit pattern. The index stores
each shared pattern in the highest node that has it. A search accumulates its distance from the patterns as it
descends, and prunes a subtree once the total exceeds the threshold (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).

Fingerprints that differ in ``d`` bits match in at least one of ``d + 1`` bands. The index is therefore built once per
band, with that band rotated to the front, and a search stays within its ``cell``: the codes with the same band value.
Spark sorts the fingerprints and holds the top level, whose nodes are blocks of bounded size, however skewed the
cells are. The levels below a block are built in the task that searches it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.llm.batches import run_bounds
from riskloom.sources.storage import Workspace

BITS = 64
FAN_OUT = 4
# Maximum number of (query, node) pairs that a search processes at once per level.
FRONTIER = 1 << 16


class GrayTree:
    """Hierarchical index over one block of fingerprints sorted in Gray order."""

    def __init__(self, members: np.ndarray):
        and_levels, or_levels = [members], [members]
        while len(and_levels[-1]) > 1:
            group_starts = np.arange(0, len(and_levels[-1]), FAN_OUT)
            and_levels.append(np.bitwise_and.reduceat(and_levels[-1], group_starts))
            or_levels.append(np.bitwise_or.reduceat(or_levels[-1], group_starts))

        # (masks, patterns) per level, root first. A mask has the bits shared within a node but not within its parent.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        parent_masks = np.zeros(1, np.uint64)
        for and_bits, or_bits in zip(reversed(and_levels), reversed(or_levels)):
            shared_masks = ~(and_bits ^ or_bits)
            self.levels.append(
                (
                    shared_masks
                    & ~np.repeat(parent_masks, FAN_OUT)[: len(shared_masks)],
                    and_bits,
                )
            )
            parent_masks = shared_masks

    def search(
        self, queries: np.ndarray, distance: int, exact_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query and member indices for pairs within ``distance`` that match on ``exact_bits``."""
        num_queries = len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, np.int64),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((depth, *[column[FRONTIER:] for column in frontier]))
            query_idx, nodes, dist = (column[:FRONTIER] for column in frontier)
            masks, patterns = self.levels[depth]
            diff_bits = (queries[query_idx] ^ patterns[nodes]) & masks[nodes]
            dist = dist + np.bitwise_count(diff_bits)
            is_candidate = (dist <= distance) & (diff_bits & np.uint64(exact_bits) == 0)
            query_idx = query_idx[is_candidate]
            nodes = nodes[is_candidate]
            dist = dist[is_candidate]
            if depth + 1 == len(self.levels):
                yield query_idx, nodes
                continue
            children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            exists = children < len(self.levels[depth + 1][0])
            stack.append(
                (
                    depth + 1,
                    query_idx.repeat(FAN_OUT)[exists],
                    children[exists],
                    dist.repeat(FAN_OUT)[exists],
                )
            )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge components along the given edges in place. ``roots`` maps each node to the smallest in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


@dataclass(frozen=True)
class _IndexTasks:
    """Executor-side ``mapInArrow`` functions that build and search the index."""

    distance: int
    piece_size: int

    @property
    def band_bits(self) -> int:
        return BITS // (self.distance + 1)

    def _stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = pa.table(
            {"band": pa.array([], pa.int32()), "code": pa.array([], pa.int64())}
        )
        for batch in batches:
            buffer = pa.concat_tables([buffer, pa.table(batch).cast(buffer.schema)])
            while len(buffer) >= self.piece_size:
                yield buffer[: self.piece_size]
                buffer = buffer[self.piece_size :]
        yield buffer

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split sorted codes into blocks. A cell that may span chunks gets its own block, with ``cell`` set."""
        for chunk in self._stretches(batches):
            bands = chunk["band"].to_numpy()
            for band_start, band_end in pairwise(run_bounds(bands)):
                codes = chunk["code"][band_start:band_end].to_numpy()
                cells = codes >> BITS - self.band_bits
                for start, end in pairwise(
                    np.unique(run_bounds(cells)[[0, 1, -2, -1]])
                ):
                    members = codes[start:end]
                    pattern = np.bitwise_and.reduce(members)
                    block = {
                        "band": bands[[band_start]],
                        "first_code": members[:1],
                        "cell": pa.array(
                            [cells[start] if start == 0 or end == len(codes) else None],
                            pa.int64(),
                        ),
                        "mask": [~(pattern ^ np.bitwise_or.reduce(members))],
                        "pattern": [pattern],
                        "members": [members.tobytes()],
                    }
                    yield pa.record_batch(block)

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Probe each block with ``visitors``, or with its own members if null. Emit only spanning forest edges."""
        band_mask = (1 << self.band_bits) - 1 << BITS - self.band_bits
        for batch in batches:
            for band, members, probes in zip(
                batch["band"].to_pylist(), batch["members"], batch["visitors"]
            ):
                members = np.frombuffer(members.as_py(), np.uint64)
                codes = np.concatenate(
                    [members, np.frombuffer(probes.as_py() or b"", np.uint64)]
                )
                query_offset = len(members) if probes.is_valid else 0
                roots = np.arange(len(codes))
                for query_idx, member_idx in GrayTree(members).search(
                    codes[query_offset:], self.distance, band_mask
                ):
                    _union_components(roots, query_idx + query_offset, member_idx)
                shift = band * self.band_bits
                fingerprints = (codes >> shift | codes << (BITS - shift) % BITS).view(
                    np.int64
                )
                has_parent = roots != np.arange(len(codes))
                yield pa.record_batch(
                    {
                        "a": fingerprints[roots[has_parent]],
                        "b": fingerprints[has_parent],
                    }
                )


def _sort_by_gray_rank(fingerprints: DataFrame, index: _IndexTasks) -> DataFrame:
    """Return ``band, code`` for each band rotation of the fingerprints, sorted by band and reflected Gray code rank."""
    shift = f"band * {index.band_bits}"
    rotate_expr = f"shiftleft(fingerprint, {shift}) | shiftrightunsigned(fingerprint, {BITS} - {shift})"
    banded = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {index.distance})) AS band"
    )
    codes = banded.selectExpr("band", f"{rotate_expr} AS code").withColumn(
        "rank", col("code")
    )
    for step in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {step})")
        )
    return codes.orderBy("band", "rank").drop("rank")


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    workspace: Workspace,
    block_size: int = 1 << 18,
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within Hamming ``distance``.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits.")
    index = _IndexTasks(distance, block_size)
    schema = (
        "band int, first_code long, cell long, mask long, pattern long, members binary"
    )
    blocks = workspace.keep(
        _sort_by_gray_rank(fingerprints, index).mapInArrow(index.pieces, schema)
    )

    nodes = blocks.drop("members")
    block_members = blocks.select("band", "first_code", "members")
    within_distance = (
        f"bit_count((pattern ^ other_pattern) & mask & other_mask) <= {distance}"
    )
    block_pairs = (
        nodes.join(
            nodes.toDF("band", "other_code", "cell", "other_mask", "other_pattern"),
            ["band", "cell"],
        )
        .filter(f"first_code < other_code AND {within_distance}")
        .join(block_members, ["band", "first_code"])
        .join(
            block_members.toDF("band", "other_code", "visitors"), ["band", "other_code"]
        )
    )
    searches = block_pairs.unionByName(block_members, allowMissingColumns=True).select(
        "band", "members", "visitors"
    )
    return searches.mapInArrow(index.links, "a long, b long")
