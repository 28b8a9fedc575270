"""Detection and salting of hot keys, which have too many rows for one task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from riskloom.session import shuffle_partitions

Step = Callable[[DataFrame], DataFrame]

SALT = "salt"

# A key is split once it exceeds 1 / SPLITS_PER_PARTITION of an average shuffle partition.
SPLITS_PER_PARTITION = 8
# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the results.
PROBE_FRACTION = 0.01
# Groups with fewer sampled rows are too small to matter, even if they dominate a small table.
MIN_SIGHTINGS = 20


def is_hot_key_candidate(rows: Column) -> Column:
    """Return whether a key's row count meets the minimum for a hot key."""
    return rows * PROBE_FRACTION >= MIN_SIGHTINGS


def _split_budget(rows: DataFrame) -> int:
    """Return the total splits to allocate to keys by row share. This bounds the number of hot keys at any scale."""
    return SPLITS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def _as_nullable(rows: DataFrame, name: str) -> Column:
    """Make struct fields nullable. Total rows have a null key, which Arrow accepts only if all fields are nullable."""
    return col(name).cast(rows.schema[name].dataType.simpleString())


def _crowded_groups(
    rows: DataFrame, groupings: Sequence[Sequence[str]]
) -> list[pa.Table]:
    """Return each grouping set's skewed groups, with the first column as ``hot_key`` and split count as ``pieces``."""
    columns = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    aliases = {name: f"key_{index}" for index, name in enumerate(columns)}
    groups = (
        rows.select(
            [_as_nullable(rows, name).alias(alias) for name, alias in aliases.items()]
        )
        .sample(PROBE_FRACTION, seed=0)
        .groupingSets(
            [[aliases[name] for name in grouping] for grouping in [*groupings, []]],
            *aliases.values(),
        )
        .agg(expr("count(*) AS sightings"), F.grouping_id().alias("left_out"))
        .filter(col("sightings") >= MIN_SIGHTINGS)
    )
    share = col("sightings") / groups.agg(F.max("sightings")).scalar()
    skewed = (
        groups.withColumn("pieces", ceil(share * _split_budget(rows)))
        .filter("pieces > 1")
        .toArrow()
    )

    def select_grouping_set(grouping: Sequence[str]) -> pa.Table:
        grouping_id = sum(
            1 << index
            for index, name in enumerate(reversed(columns))
            if name not in grouping
        )
        matching = skewed.filter(skewed["left_out"].to_numpy() == grouping_id)
        return pa.table(
            {"hot_key": matching[aliases[grouping[0]]], "pieces": matching["pieces"]}
        )

    return list(map(select_grouping_set, groupings))


class HotKeys:
    """The values of ``key`` with too many ``rows`` for one task, and the number of splits for each.

    Falsy when there are no hot keys. If ``along`` names a secondary column to split on, ``clumped`` indicates
    whether a key's rows for a single value of that column would still exceed an average partition.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        along: str | None = None,
        *,
        found: pa.Table | None = None,
    ):
        self.key = key
        self.clumped = False
        self._pieces = found
        if found is None:
            self._pieces, *subgroups = _crowded_groups(
                rows, [[key], [key, along]] if along else [[key]]
            )
            self.clumped = any(
                any(groups["pieces"].to_numpy() > SPLITS_PER_PARTITION)
                for groups in subgroups
            )

    @classmethod
    def of_each(cls, rows: DataFrame, keys: Sequence[str]) -> dict[str, "HotKeys"]:
        """Detect the hot keys of several columns in a single pass."""
        groups = _crowded_groups(rows, [[key] for key in keys]) if keys else []
        return {
            key: cls(rows, key, found=split_counts)
            for key, split_counts in zip(keys, groups, strict=True)
        }

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: str, count: str, total_rows: int
    ) -> "HotKeys":
        """Detect hot keys from precomputed per-key row counts, without sampling."""
        num_splits = ceil(
            col(count) / max(total_rows, 1) * _split_budget(counts)
        ).alias("pieces")
        candidates = counts.filter(is_hot_key_candidate(col(count))).select(
            _as_nullable(counts, key).alias("hot_key"), num_splits
        )
        return cls(counts, key, found=candidates.filter("pieces > 1").toArrow())

    def __bool__(self) -> bool:
        return self._pieces.num_rows > 0

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add each key's split count as ``pieces``, which is null for regular keys."""
        if not self:
            return rows.withColumn("pieces", lit(None).cast("long"))
        split_counts = rows.sparkSession.createDataFrame(self._pieces)
        return rows.join(
            broadcast(split_counts), col(self.key).eqNullSafe(col("hot_key")), "left"
        ).drop("hot_key")

    def route(self, rows: DataFrame, ordinary: Step, hot: Step) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results."""
        if not self:
            return ordinary(rows)
        marked = self.with_pieces(rows)
        regular_rows, hot_rows = (
            marked.filter(f"pieces {check}").drop("pieces")
            for check in ("IS NULL", "IS NOT NULL")
        )
        return ordinary(regular_rows).unionByName(hot(hot_rows))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a ``salt`` column that assigns each row to one of its key's splits.

        The salt is a hash of the row's values and input partition ID. This spreads exact duplicates too, and a
        retried task assigns the same salts regardless of row order.
        """
        hashable = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        row_hash = xxhash64(spark_partition_id(), *hashable)
        return (
            self.with_pieces(rows)
            .withColumn(SALT, coalesce(pmod(row_hash, "pieces"), lit(0)))
            .drop("pieces")
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Add ``pieces`` and replicate each row once per ``salt`` value of its key."""
        return self.with_pieces(table).withColumn(
            SALT, explode(expr("sequence(0L, coalesce(pieces, 1) - 1)"))
        )
