"""Shard assignment using a Maglev consistent hashing lookup table.

Shards fill the table round-robin, each taking the first free slot in its own permutation of the slots. Slot counts
for equally weighted shards therefore differ by at most one, and adding or removing a shard moves few rows between
the others (Eisenbud et al., "Maglev: a fast and reliable software network load balancer", NSDI 2016).
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from riskloom.llm.corpus import unpack_rows, pack_row
from riskloom.operators.rows import literal_rows

# A shard count, a sequence of shard names, or a mapping of names to weights (slots taken per round).
Shards = int | Sequence[str] | Mapping[str, int]

TABLE_SIZE = 65_537
# Limits the broadcast size while still allowing 100 slots per shard for 40,000 shards.
MAX_TABLE_SIZE = 1 << 22


def _expand_shards_by_weight(shards: Shards) -> list[str]:
    names = (
        [f"shard-{index:05d}" for index in range(shards)]
        if isinstance(shards, int)
        else shards
    )
    weights = names if isinstance(names, Mapping) else dict.fromkeys(names, 1)
    if (
        not weights
        or len(weights) < len(names)
        or not all(weights)
        or min(weights.values()) < 1
    ):
        raise ValueError(
            "There must be a shard, and each needs a name of its own and a weight of at least 1."
        )
    return [name for name in sorted(weights) for _ in range(weights[name])]


def _iter_slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Iterate over a shard's slots in preference order. Any stride visits every slot because ``size`` is prime."""
    offset, stride = (xxh64_intdigest(shard.encode(), seed) for seed in (0, 1))
    return (slot % size for slot in count(offset % size, stride % (size - 1) + 1))


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result depends on shard names and weights, not on input order."""
    weighted_shards = _expand_shards_by_weight(shards)
    if not max(len(weighted_shards), 2) <= size <= MAX_TABLE_SIZE or any(
        size % d == 0 for d in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime from {len(weighted_shards)} to {MAX_TABLE_SIZE}."
        )
    preferences = {
        shard: _iter_slot_permutation(shard, size) for shard in weighted_shards
    }
    table = [""] * size
    for shard in islice(cycle(weighted_shards), size):
        table[next(slot for slot in preferences[shard] if not table[slot])] = shard
    return table


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    Only ``key`` is hashed, as a string, so widening its integer type does not change assignments. Rows with the same
    key (including duplicates) share a shard, as do all rows with a null key. Empty input returns an empty DataFrame.
    """
    table = literal_rows(
        df.sparkSession,
        list(enumerate(build_lookup_table(shards, table_size))),
        "slot int, shard string",
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size)).cast("int")
    sharded = df.select(pack_row(), slot.alias("slot")).join(broadcast(table), "slot")
    return unpack_rows(sharded, slot=col("slot"), shard=col("shard"))


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to the new directory ``path``, partitioned by shard, and read it back.

    Large shards, such as those caused by a hot key, are split across multiple tasks and files. Rows are sorted by
    slot within each file, which gives a pseudorandom order for training.
    """
    sharded = assign_shards(df, shards, key, table_size)
    sorted_rows = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", key
    )
    sorted_rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
