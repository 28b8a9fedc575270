"""Iterative sigma clipping of high outliers, giving an amount baseline that is not inflated by fraud.

Clipping only removes the upper tail, so the retained amounts are exactly those below a ceiling. Each pass aggregates
all amounts below the ceiling, then scans the distinct amounts in a band just under it in descending order, subtracting
outliers and lowering the ceiling. The number of Spark jobs therefore scales with bands scanned, not clipping rounds.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions.exact import (
    AMOUNT_TYPE,
    average,
    cents,
    stddev_from_sums,
    cents_to_dollars,
    lowest_outlier,
    squared,
)
from riskloom.functions.measures import all_not_null
from riskloom.operators.joins import look_up
from riskloom.operators.rows import deduplicate_with_counts, union_by_name
from riskloom.sources.storage import Workspace
from riskloom.sources.warehouse import Source, Warehouse

# Range below the ceiling, in cents, scanned per pass. This also caps the distinct amounts collected per channel.
BAND_WIDTH = 1_000_000

CENTS_UPPER_BOUND = 10**13


def _apply_clipping_step(state: Column, step: Column, z_limit: int | Decimal) -> Column:
    """Clip the next lower amount in the current round or a new one, or record it as ``top``, the retained maximum."""

    def remove_amount(ceiling: Column, rounds: Column) -> Column:
        return struct(
            ceiling.alias("ceiling"),
            rounds.alias("rounds"),
            (state.kept - step.copies).alias("kept"),
            (state.total - step.cents * step.copies).alias("total"),
            (state.squares - squared(step.cents) * step.copies).alias("squares"),
            state.top.alias("top"),
        )

    stddev = stddev_from_sums(state.kept, state.total, state.squares)
    threshold_cents = (
        lowest_outlier(average(state.total, state.kept), stddev, z_limit) * 100
    ).cast("long")
    return (
        when(state.top.isNotNull(), state)
        .when(step.cents >= state.ceiling, remove_amount(state.ceiling, state.rounds))
        .when(
            step.cents >= threshold_cents,
            remove_amount(threshold_cents, state.rounds + 1),
        )
        .otherwise(state.withField("top", step.cents))
    )


def _clip_band(amounts: DataFrame, z_limit: int | Decimal) -> DataFrame:
    """Return the clipping state of each series after one band. ``top`` is null until clipping converges."""
    in_band = col("cents") >= col("ceiling") - BAND_WIDTH
    # The largest amount below the band determines whether clipping continues, but is only removed in the next pass.
    lookahead_step = struct(
        F.max(when(~in_band, col("cents"))).alias("cents"), expr("0L AS copies")
    )
    steps = sort_array(
        collect_list(when(in_band, struct("cents", "copies"))), asc=False
    )
    bands = (
        amounts.filter("cents < ceiling")
        .groupBy("series", "ceiling", "rounds")
        .agg(
            coalesce(F.max("size"), F.sum("copies")).alias("size"),
            F.sum("copies").alias("kept"),
            expr("sum(cents * copies) AS total"),
            F.sum(squared("cents") * col("copies")).alias("squares"),
            array_append(steps, lookahead_step).alias("steps"),
        )
    )
    initial_state = struct(
        "ceiling", "rounds", "kept", "total", "squares", expr("bigint(NULL) AS top")
    )
    final_state = aggregate(
        "steps",
        initial_state,
        lambda state, step: _apply_clipping_step(state, step, z_limit),
    )
    return bands.select("series", "size", inline(array(final_state)))


def clipped_amount_baseline(
    spark: SparkSession, source: Source, *, z_limit: int | Decimal = policy.OUTLIER_Z
) -> DataFrame:
    """Compute each channel's amount baseline, clipping high outliers until convergence.

    ``rounds`` counts the iterations that removed at least one amount. The mean, standard deviation and maximum
    cover only the retained amounts. Low amounts are never clipped.
    """
    transactions = Warehouse(spark, source).transactions.filter(
        all_not_null("amount_usd")
    )
    # Wrap the channel in a struct to make the join key null-safe.
    transactions = transactions.select(
        struct("channel").alias("series"), cents().alias("cents")
    )
    with Workspace(spark) as workspace:
        amounts = workspace.keep(deduplicate_with_counts(transactions))
        remaining = amounts.selectExpr(
            "*",
            "bigint(NULL) AS size",
            f"{CENTS_UPPER_BOUND} AS ceiling",
            "0 AS rounds",
        )
        pass_results = []
        while True:
            pass_results.append(workspace.keep(_clip_band(remaining, z_limit)))
            unconverged = (
                pass_results[-1]
                .filter("top IS NULL")
                .select("series", "size", "ceiling", "rounds")
            )
            if unconverged.isEmpty():
                break
            remaining = look_up(amounts, how="inner", series=unconverged)

        return workspace.hand_over(
            union_by_name(pass_results)
            .filter(all_not_null("top"))
            .select(
                "series.channel",
                "rounds",
                col("kept").alias("kept_transactions"),
                expr("size - kept AS removed_transactions"),
                average("total", "kept").alias("avg_amount"),
                stddev_from_sums("kept", "total", "squares").alias("std_dev_amount"),
                cents_to_dollars("top").cast(AMOUNT_TYPE).alias("max_kept_amount"),
            )
        )
