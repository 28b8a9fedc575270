"""Skew-aware joins between tables of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnull, lit, xxhash64

from riskloom.operators.skew import SALT, HotKeys
from riskloom.session import broadcast_limit
from riskloom.sources.storage import materialize_temp

MAX_LISTED_KEYS = 1_000
# Inside a loop, this many broadcasts share the size limit of a single broadcast.
BROADCASTS_PER_LOOP = 100
# Broadcast size of one 64-bit Bloom filter word and its index.
BYTES_PER_WORD = 32


def fits_broadcast(table: DataFrame, times: int = 1) -> bool:
    """Whether the table's estimated size, so many ``times``, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size * times <= broadcast_limit(table.sparkSession)


def is_plain_scan(table: DataFrame) -> bool:
    """Return whether the table's plan is a plain scan, with no filter, join or aggregate."""
    plan = table._jdf.queryExecution().optimizedPlan()
    return (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()


def check_broadcastable(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table, materialized if necessary, and whether it can be broadcast.

    Spark's size estimate ignores the rows removed by filters and aggregates. A derived table that looks too large
    is materialized to get its actual size, so that an overestimate does not force a shuffle of the other side.
    """
    broadcastable = fits_broadcast(table)
    if broadcastable or is_plain_scan(table):
        return table, broadcastable
    materialized = materialize_temp(table)
    return materialized, fits_broadcast(materialized)


def look_up(
    rows: DataFrame,
    how: str = "left",
    like: DataFrame | HotKeys | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Join ``rows`` to each table, using its keyword as the join key: ``look_up(rows, merchant_key=merchants)``.

    Equivalent to a plain ``left``, ``inner``, ``left_semi`` or ``left_anti`` join. Small tables are broadcast.
    Larger ones use a shuffle join, with the hot keys of ``rows`` salted. Pass only the required columns, since
    salting reads them all.

    One sampling pass detects the hot keys for all joins. Use ``like`` to sample a cheaper DataFrame with a similar
    key distribution instead, or to supply precomputed hot keys.
    """
    checked_tables = {key: check_broadcastable(table) for key, table in tables.items()}
    hot_keys = {like.key: like} if isinstance(like, HotKeys) else {}
    keys_to_sample = [
        key
        for key, (_, broadcastable) in checked_tables.items()
        if not broadcastable and key not in hot_keys
    ]
    hot_keys |= HotKeys.of_each(
        like if isinstance(like, DataFrame) else rows, keys_to_sample
    )
    joined = rows
    for key, (table, broadcastable) in checked_tables.items():
        if broadcastable:
            joined = joined.join(broadcast(table), key, how)
        elif hot_keys[key]:
            joined = (
                hot_keys[key]
                .scatter(joined)
                .join(hot_keys[key].replicate(table), [key, SALT], how)
                .drop(SALT, "pieces")
            )
        else:
            joined = joined.join(table, key, how)
    return joined


def look_up_in_loop(
    rows: DataFrame, how: str = "left", **tables: DataFrame
) -> DataFrame:
    """Join like :func:`look_up`, inside a loop that produces new tables for an unknown number of iterations.

    Every broadcast is collected on the driver, so only tiny tables are broadcast here. The rest are materialized
    and sort-merge joined, which lets adaptive query execution split skewed partitions without sampling each iteration.
    """
    for key, table in tables.items():
        skip_materialize = is_plain_scan(table) or fits_broadcast(
            table, BROADCASTS_PER_LOOP
        )
        lookup = table if skip_materialize else materialize_temp(table)
        rows = rows.join(
            lookup.hint(
                "broadcast" if fits_broadcast(lookup, BROADCASTS_PER_LOOP) else "merge"
            ),
            key,
            how,
        )
    return rows


def split_by_bloom_filter(
    rows: DataFrame, value: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches of the integer ``value`` in single-column ``keys``.

    Neither result is shuffled. The keys are broadcast as a Bloom filter capped at the broadcast limit, so more keys
    only raise the false positive rate. The caller must verify the possible matches with an exact check.
    """
    max_words = broadcast_limit(rows.sparkSession) // BYTES_PER_WORD
    if max_words < 1:
        return rows.limit(0), rows
    stored_keys = keys if is_plain_scan(keys) else materialize_temp(keys)
    num_words = min(stored_keys.count() + 1, max_words)

    def with_bloom_hash(table: DataFrame, column: Column) -> DataFrame:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(sieve_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        bloom_columns = {
            "sieve_word": expr(f"pmod(shiftright(sieve_hash, 18), {num_words})"),
            "sieve_mask": expr(mask),
        }
        return table.withColumn(
            "sieve_hash", xxhash64(column.cast("long"))
        ).withColumns(bloom_columns)

    bloom_filter = (
        with_bloom_hash(stored_keys, stored_keys[0])
        .groupBy("sieve_word")
        .agg(bit_or("sieve_mask").alias("sieve_bits"))
    )
    joined = with_bloom_hash(rows, value).join(
        broadcast(bloom_filter), "sieve_word", "left"
    )
    might_match = expr("(sieve_bits & sieve_mask) <=> sieve_mask")
    return joined.filter(~might_match).select(rows.columns), joined.filter(
        might_match
    ).select(rows.columns)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, or_null: bool = False
) -> DataFrame:
    """Keep rows whose integer key is in single-column ``keys``, plus rows with a null key if ``or_null`` is set.

    ``keys`` should be materialized. A short IN list, or otherwise the key range, is pushed down to the scan so that
    most files of a sorted table are skipped.
    """
    (key,) = keys.columns
    distinct_keys = keys.dropna().distinct()
    is_allowed_null = isnull(key) & or_null
    literals = [f"{value}L" for (value,) in distinct_keys.head(MAX_LISTED_KEYS + 1)]
    if len(literals) <= MAX_LISTED_KEYS:
        return rows.filter(
            is_allowed_null
            | expr(f"{key} IN ({', '.join(literals)})" if literals else "false")
        )
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    candidates = rows.filter(is_allowed_null | col(key).between(min_key, max_key))
    if or_null:
        flagged = look_up(
            candidates, **{key: distinct_keys.withColumn("wanted", lit(True))}
        )
        return flagged.filter(is_allowed_null | col("wanted")).select(rows.columns)
    return look_up(candidates, "left_semi", **{key: distinct_keys}).select(rows.columns)


def skew_safe_left_join(totals: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join pre-aggregated rows to a ``table`` that may be skewed on the join key.

    Spark's skew handling cannot split the right side of a left join, so the hot keys in ``table`` are salted. A hot
    key is known to have a match, so its unmatched salt buckets are dropped from the result.
    """
    if fits_broadcast(table):
        return totals.join(broadcast(table), key, "left")
    right = table.filter(col(key).isNotNull())
    if fits_broadcast(totals):
        # Prefilter with a broadcast semi join to avoid shuffling the whole table.
        totals = materialize_temp(totals)
        right = right.join(broadcast(totals), key, "left_semi")
    hot_keys = HotKeys(right, key)
    if not hot_keys:
        return totals.join(right, key, "left")
    joined = hot_keys.replicate(totals).join(
        hot_keys.scatter(right).withColumn("matched", lit(True)), [key, SALT], "left"
    )
    return joined.filter("matched OR pieces IS NULL").drop(SALT, "pieces", "matched")
