"""Tests for exact arithmetic (checked against Python decimals) and wall-clock timestamp conversion."""

import math
import random
import statistics
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, lit

from riskloom.functions.clock import HOUR, from_micros, to_micros
from riskloom.functions.exact import (
    CENT,
    average,
    lowest_outlier,
    percent,
    product_exceeds,
    ratio,
)
from riskloom.functions.measures import amount_stddev, mean_amount, volume
from tests.comparison import values

LARGEST_AMOUNT = Decimal("9999999999.99")


def make_decimal_df(spark, precision: int, **columns: list):
    arrays = {
        name: pa.array(map(Decimal, items), pa.decimal128(precision, 2))
        for name, items in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    df = make_decimal_df(
        spark,
        38,
        a=["0.01", "-0.01", "1", "49999999.99"],
        b=["2", "2", "0", "10000000000"],
    )
    assert values(df.select(ratio("a", "b").alias("q")), "q") == [CENT, -CENT, None, 0]


def test_ratio_is_exact_for_thirty_digit_operands(spark):
    df = make_decimal_df(spark, 38, a=[5 * 10**27 - 1, 5 * 10**27], b=[10**30] * 2)
    assert values(df.select(ratio("a", "b").alias("q")), "q") == [0, CENT]


@pytest.mark.parametrize(
    ("divide", "scale"), [(average, CENT), (ratio, 1), (percent, 100)]
)
def test_division_of_signed_integers_matches_python_decimal(spark, divide, scale):
    df = spark.range(41 * 81).selectExpr(
        "id % 41 - 20 AS a", "(id div 41 - 40) * 4 AS b"
    )
    for a, b, actual in values(df.withColumn("q", divide("a", "b")), "a", "b", "q"):
        assert actual == (
            (Decimal(a) * scale / b).quantize(CENT, ROUND_HALF_UP) if b else None
        )


def test_sums_of_max_amounts_are_exact_or_raise_on_overflow(spark):
    def aggregate_amounts(num_rows: int):
        amounts_df = spark.range(num_rows).select(
            lit(LARGEST_AMOUNT).alias("amount_usd")
        )
        return tuple(amounts_df.agg(volume(), mean_amount(), amount_stddev()).first())

    assert aggregate_amounts(1_000_000) == (
        LARGEST_AMOUNT * 1_000_000,
        LARGEST_AMOUNT,
        0,
    )
    with pytest.raises(ArithmeticException):
        aggregate_amounts(10_000_000)


def test_stddev_is_exact_for_low_variance_amounts_near_maximum(spark):
    rng = random.Random(0)
    groups = [
        [(base + rng.randrange(4)) * CENT for _ in range(4)]
        for base in (-2, 0, 10**12 - 4)
        for _ in range(100)
    ]
    group_ids = [group_id for group_id, group in enumerate(groups) for _ in group]
    df = make_decimal_df(
        spark,
        12,
        group=group_ids,
        amount_usd=[amount for group in groups for amount in group],
    )
    actual_df = (
        df.groupBy("group").agg(amount_stddev().alias("spread")).orderBy("group")
    )
    with localcontext(rounding=ROUND_HALF_UP):
        assert values(actual_df, "spread") == [
            statistics.stdev(group).quantize(CENT) for group in groups
        ]


def test_lowest_outlier_is_smallest_amount_with_rounded_z_score_above_threshold(spark):
    df = make_decimal_df(
        spark, 22, average=["0", "-7.77", "123.45"], spread=["2", "0.01", "333.33"]
    )
    deviation = lowest_outlier("average", "spread", 3) - col("average")
    z_scores_df = df.select(
        ratio(deviation, "spread").alias("at"),
        ratio(deviation - CENT, "spread").alias("below"),
    )
    assert all(
        z_below <= 3 < z_at_cutoff
        for z_at_cutoff, z_below in values(z_scores_df, "at", "below")
    )


def test_wall_clock_ignores_daylight_saving_time(spark):
    timestamps = [datetime(2024, 3, 10, hour, 30, 0, 1) for hour in (1, 2, 3)] + [
        datetime.min,
        datetime.max,
    ]
    df = spark.createDataFrame(
        pa.table({"at": timestamps}), "at timestamp_ntz"
    ).withColumn("micros", to_micros("at"))
    first, second, third, *_ = values(df, "micros")
    assert second - first == third - second == HOUR
    assert values(df.select(from_micros("micros").alias("at")), "at") == timestamps


def test_product_comparison_is_exact_at_max_precision(spark):
    rng, max_val = random.Random(0), 10**38 - 1
    cases = [
        (max_val,) * 6,
        (max_val, max_val - 2, max_val, max_val - 1, max_val - 1, max_val),
        (0, max_val, max_val, 1, 1, 1),
        (6, 10, 15, 4, 9, 25),
    ]
    cases += [
        tuple(rng.randrange(10 ** rng.randint(1, 38)) for _ in range(6))
        for _ in range(100)
    ]
    cases += [case[3:] + case[:3] for case in cases]
    columns = [
        pa.array(map(Decimal, factors), pa.decimal128(38, 0)) for factors in zip(*cases)
    ]
    exceeds = product_exceeds(list(map(col, "abc")), list(map(col, "xyz"))).alias(
        "exceeds"
    )
    actual = values(
        spark.createDataFrame(pa.table(columns, list("abcxyz"))).select(exceeds),
        "exceeds",
    )
    assert actual == [math.prod(case[:3]) > math.prod(case[3:]) for case in cases]
