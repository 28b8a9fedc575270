"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is pre-aggregated into a run with one entry per digest. Partitions then form merge groups (the
``team`` column) of size ``fan_in``, ``fan_in ** 2`` and so on, as in a binomial reduction. At each level, a group's
runs are repartitioned by digest range and merged. Ranges shrink as fast as groups grow, so no node, including the
root, holds more than one partition's worth of data, and a hot key reaches a node as at most ``fan_in`` entries.

At every level, entries with the same SHA-256 are merged only if their length and an independent checksum also
match, and the smallest id is kept. The texts in the final duplicate groups are then compared byte for byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    expr,
    floor,
    lit,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riskloom.llm.corpus import (
    row_key,
    dedup_order_key,
    split_by_bloom_filter,
    collapse_whitespace,
    filter_kept_documents,
    working_tables,
)
from riskloom.operators.joins import look_up
from riskloom.sources.storage import materialize_temp

# Use several ranges per merge group member so that hash partitioning spreads them evenly across tasks.
RANGES_PER_MEMBER = 64


class DigestCollision(RuntimeError):
    """Two different texts have the same SHA-256, length and checksum."""


def _digest(text: str) -> Column:
    fields = {
        "sha256": unhex(sha2(text, 256)),
        "length": octet_length(text),
        "checksum": xxhash64(text),
    }
    return struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "digest"
    )


def _merge_level(runs: DataFrame, fan_in: int, team_size: int) -> DataFrame:
    """Merge ``fan_in`` groups at a time by sorting the runs in each digest range and aggregating equal digests."""
    fraction = conv(F.hex(substring("digest.sha256", 1, 6)), 16, 10).cast("long") / (
        1 << 48
    )
    partition_keys = {
        "team": expr(f"team div {fan_in}"),
        "range": floor(fraction * team_size * RANGES_PER_MEMBER),
    }
    return (
        runs.withColumns(partition_keys)
        .repartition("team", "range")
        .sortWithinPartitions("team", "range", "digest")
        .groupBy("team", "range", "digest")
        .agg(F.min("keeper").alias("keeper"), F.sum("copies").alias("copies"))
    )


def _tree_aggregate_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate digests across all partitions into ``digest, keeper, copies``."""
    num_partitions = (digests.agg(F.max("team")).first()[0] or 0) + 1
    runs = digests.groupBy("team", "digest").agg(
        F.min("seniority").alias("keeper"), count("*").alias("copies")
    )
    merge_group_size = 1
    while merge_group_size < num_partitions:
        merge_group_size *= fan_in
        runs = _merge_level(runs, fan_in, merge_group_size)
    return runs.select("digest", "keeper", "copies")


def _check_digest_collisions(docs: DataFrame, decisions: DataFrame) -> None:
    """Raise if different texts share a digest. Comparing each group's min and max allows partial aggregation."""
    duplicate_keys = materialize_temp(
        decisions.filter("group_size > 1").select("row_key").distinct()
    )
    candidates, _ = split_by_bloom_filter(
        docs.select(row_key(), "text"), duplicate_keys, "row_key"
    )
    texts = look_up(candidates, "left_semi", like=decisions, row_key=duplicate_keys)
    groups = texts.select(collapse_whitespace("text").alias("text")).groupBy(
        _digest("text")
    )
    if (
        collisions := groups.agg((F.min("text") != F.max("text")).alias("mixed"))
        .filter("mixed")
        .count()
    ):
        raise DigestCollision(
            f"{collisions} digests stand for more than one text each."
        )


def _compute_dedup_decisions(
    docs: DataFrame, fan_in: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2.")
    with working_tables(docs.sparkSession) as workspace:
        normalized_text = collapse_whitespace("text").alias("text")
        texts = docs.select(
            row_key(),
            dedup_order_key(),
            spark_partition_id().alias("team"),
            normalized_text,
        )
        digests = workspace.keep(
            texts.select("row_key", "seniority", "team", _digest("text"))
        )
        duplicate_groups = workspace.keep(
            _tree_aggregate_digests(digests, fan_in).filter("copies > 1")
        )
        canonical_key = coalesce("keeper", "seniority")
        decisions = workspace.hand_over(
            look_up(digests, digest=duplicate_groups).select(
                "row_key.doc_id",
                canonical_key["doc_id"].alias("keep_id"),
                coalesce("copies", lit(1)).alias("group_size"),
                (canonical_key == col("seniority")).alias("kept"),
                lower(F.hex("digest.sha256")).alias("text_sha256"),
                "row_key",
            )
        )
        if compare_texts:
            _check_digest_collisions(docs, decisions)
        return decisions


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows are duplicates if their full texts match after collapsing each run of ASCII whitespace to one space; null
    is treated as empty. Exactly one row per group is ``kept``: the one with the smallest id (nulls last), or a single
    copy if that row is repeated. Other columns are not read, and empty input produces empty output.

    ``compare_texts`` shuffles the duplicate texts to verify them, raising :class:`DigestCollision` instead of
    dropping a distinct text.
    """
    return _compute_dedup_decisions(docs, fan_in, compare_texts).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_documents(
        docs, _compute_dedup_decisions(docs, fan_in, compare_texts)
    )
