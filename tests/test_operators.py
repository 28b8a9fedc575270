"""Test that skew-safe operators split hot keys and match their standard Spark equivalents."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from riskloom.operators import graph, joins, skew
from riskloom.operators.joins import skew_safe_left_join, look_up, filter_by_keys
from riskloom.operators.rows import literal_rows
from riskloom.operators.skew import SALT, HotKeys
from riskloom.session import session_settings
from riskloom.sources.storage import Workspace
from tests.comparison import assert_same_rows, values


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame where a third of the rows are exact duplicates with key 0 and a sixth have a null key."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, skewed, without_broadcast, how):
    lookup_df = literal_rows(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        look_up(skewed, how, key=lookup_df), skewed.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_keys_null_keys_and_duplicates(skewed):
    counts_df = HotKeys(skewed, "key").scatter(skewed).groupBy("key", SALT).count()
    assert counts_df.agg(F.max("count")).first()[0] < skewed.count() / 10


def test_lookup_detects_hot_keys_once_for_all_joins_with_mixed_key_types(
    spark, skewed, without_broadcast, monkeypatch
):
    probe_results, probe = [], skew._crowded_groups
    monkeypatch.setattr(
        skew,
        "_crowded_groups",
        lambda *args: probe_results.append(probe(*args)) or probe_results[-1],
    )
    df = skewed.withColumn("pair", expr("named_struct('value', value, 'sign', 1)"))
    subset_df = df.filter("value < 9")
    lookups = {
        name: subset_df.select(name, lit(1).alias(f"{name}_known")).distinct()
        for name in df.columns
    }
    match_counts = (
        look_up(df, **lookups)
        .agg(*[count(f"{name}_known") for name in lookups])
        .first()
    )
    assert tuple(match_counts) == (10_004, 10_006, 10_006)
    assert [[len(hot_keys) for hot_keys in result] for result in probe_results] == [
        [2, 1, 1]
    ]


@pytest.mark.parametrize(
    ("listed", "or_null", "expected"),
    [(9, False, 10_001), (1, False, 10_001), (1, True, 15_001)],
)
def test_filter_by_keys_with_in_list_or_join(
    spark, skewed, monkeypatch, listed, or_null, expected
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    keys_df = literal_rows(
        spark, [(0,), (0,), (8,), (None,), (-(2**63),)], "key bigint"
    )
    assert filter_by_keys(skewed, keys_df, or_null).count() == expected


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not HotKeys(spark.range(100_000), "id")
    assert not HotKeys(spark.range(0), "id")


@pytest.mark.parametrize("broadcast_limit", ["-1", "8k"])
@pytest.mark.parametrize("partitions", [1, 16])
def test_skew_safe_left_join_matches_standard_left_join(
    spark, skewed, full_probe, partitions, broadcast_limit
):
    left_df = literal_rows(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key bigint, label string",
    )
    right_df = skewed.coalesce(partitions)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_same_rows(
            skew_safe_left_join(left_df, right_df, "key"),
            left_df.join(right_df, "key", "left"),
        )


def test_connected_components_converges_in_logarithmic_rounds_on_long_chain(
    spark, monkeypatch
):
    chain = list(range(-1_000, 1_000))
    pairs = [*zip(chain, chain[1:]), (5_000, 5_000), (7_001, 7_000)]
    random.Random(0).shuffle(pairs)
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*pairs, strict=True), strict=True)))
    )

    rounds, choose_leaders = [], graph._leaders
    monkeypatch.setattr(
        graph,
        "_leaders",
        lambda df, seed: rounds.append(seed) or choose_leaders(df, seed),
    )
    with Workspace(spark) as workspace:
        components = dict(
            values(graph.connected_components(edges_df, workspace), "node", "component")
        )

    assert components == dict.fromkeys(chain, -1_000) | {
        5_000: 5_000,
        7_000: 7_000,
        7_001: 7_000,
    }
    assert len(rounds) <= 1.5 * math.log2(len(chain))
