"""Tests for DataFrame operators with hot keys and nulls, on default and large-data code paths."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from frota import settings
from frota.operators.components import connected_components
from frota.operators.fixed_effects import level_effects
from frota.operators.joins import find_hot_keys, lookup, lookup_as_of
from frota.operators.near_duplicates import find_similar_pairs
from frota.operators.ordered import (
    OrderedGroups,
    exact_quantile,
    with_global_row_number,
    with_value_ranks,
)
from frota.operators.similar_names import find_most_similar
from frota.sources.scratch import create_small_dataframe
from tests.brute_force import names as slow
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    executed_plan,
    session_with_conf,
)


@pytest.fixture
def dice():
    return random.Random(7)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    fact_df = create_small_dataframe(spark, [("a",), ("b",), (None,)], "key string")
    dim_df = create_small_dataframe(
        spark, [("a", 1), (None, 2)], "key string, value int"
    )
    assert_same_rows(
        lookup(fact_df, dim_df, ["key"]), [("a", 1), ("b", None), (None, None)]
    )
    matched_df = lookup(fact_df, dim_df, ["key"], "inner", nulls_match=True)
    assert_same_rows(matched_df, [("a", 1), (None, 2)])


def test_lookup_uses_skew_join_with_aggregated_dimension(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    ids_df = session_with_conf(spark, skew_conf).range(0, 60_000, 1, 4)
    fact_df = ids_df.withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 300).otherwise(0)
    )
    joined_df = lookup(fact_df, fact_df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined_df)


def test_hot_keys_are_detected_after_normalization(strained):
    spellings = ["Gol", "GOL", "gol", " gol", "Uno", "UNO", "UNO"]
    fact_df = create_small_dataframe(
        strained, [(name,) for name in spellings], "modelo string"
    )
    assert find_hot_keys(fact_df, ["modelo"], F.lower(F.trim("modelo"))) == ["gol"]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_duplicate_rows_are_salted_across_partitions(spark, hot_key):
    conf = LARGE_DATA_CONF | {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with_conf(spark, conf)
    key = F.when(F.col("id") < 2, "rare").otherwise(hot_key).alias("key")
    fact_df = session.range(0, 800, 1, 8).select(key)
    dim_df = create_small_dataframe(
        session, [("hot", 1), ("rare", 2), (None, 3)], "key string, value int"
    )
    hot_keys = find_hot_keys(fact_df, ["key"], F.col("key"))
    joined_df = lookup(fact_df, dim_df, ["key"], hot=hot_keys)
    assert hot_keys == [hot_key]
    assert_same_rows(joined_df, lookup(fact_df, dim_df, ["key"]))
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


def test_as_of_lookup_never_matches_future_rows(spark):
    fact_df = create_small_dataframe(
        spark, [("a", n) for n in (0, 1, 4, 5, None)], "key string, time int"
    )
    history_df = create_small_dataframe(
        spark, [("a", 1), ("a", 5), ("b", 2)], "key string, since int"
    )
    result_df = lookup_as_of(fact_df, history_df, ["key"], "time", "since").drop("key")
    assert_same_rows(result_df, [(0, None), (1, 1), (4, 1), (5, 5), (None, None)])


def test_running_aggregates_carry_across_slices(either, dice):
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [None, None, 1, 2, 3]
    rows = [(dice.choice(keys), time, dice.choice(values)) for time in range(40)]
    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time]
        non_null = list(filter(None, preceding))
        group_count = sum(k == key and bool(v) for k, _, v in rows)
        expected.append(
            (
                key,
                time,
                value,
                len(preceding),
                sum(non_null),
                [None, *non_null][-1],
                group_count,
            )
        )

    df = create_small_dataframe(either, rows, "key string, time int, value int")
    value = F.col("value")
    ordered = OrderedGroups.of(df, ["key"], ["time"]).position("position")
    ordered = (
        ordered.sum_before("sum", value)
        .last_before("last", value)
        .count("count", value)
    )
    assert ordered.sliced == (settings.ROWS_PER_TASK.get(either) < len(rows))
    assert_same_rows(ordered.rows(), expected)


def test_exact_quantile_matches_numpy(either, dice):
    values = [float(dice.randrange(9)) for _ in range(30)]
    rows = [
        *(("hot", value) for value in values),
        ("hot", None),
        ("one", 4.0),
        ("none", None),
    ]
    ranked_df = with_value_ranks(
        create_small_dataframe(either, rows, "key string, x double"), ["key"], "x"
    )
    expected = [("hot", float(np.quantile(values, 0.35))), ("one", 4.0), ("none", None)]
    assert_same_rows(ranked_df.groupBy("key").agg(exact_quantile("x", 0.35)), expected)


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = with_global_row_number(spark.range(100), [F.desc("id")], "number")
    assert_same_rows(numbered_df, [(100 - value, value) for value in range(100)])


def test_connected_components_on_long_chain_and_star_graphs(either, dice):
    chain = [f"c{i}" for i in dice.sample(range(150), 150)]
    star = ["hub", *(f"s{i}" for i in range(60))]
    edges = [*zip(chain, chain[1:], strict=False), *((leaf, "hub") for leaf in star)]
    nodes_df = create_small_dataframe(
        either, [(node,) for node in [*chain, *star, "alone"]], "node string"
    )
    labelled_df = connected_components(
        nodes_df, create_small_dataframe(either, edges, "a string, b string")
    )
    components = labelled_df.groupBy("component").agg(F.collect_set("node")).collect()
    assert sorted((set(nodes) for _, nodes in components), key=len) == [
        {"alone"},
        {*star},
        {*chain},
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_find_similar_pairs_matches_brute_force_jaccard(either, dice, threshold):
    texts = sorted(
        {"".join(dice.choices("aab_", k=dice.randrange(16))) for _ in range(150)}
    )
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    pairs = combinations(filter(trigrams.get, texts), 2)
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    ]
    result_df = find_similar_pairs(
        create_small_dataframe(either, zip(texts), "text string"), threshold
    )
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] >= threshold])


@pytest.mark.parametrize("count", [1, 3])
def test_find_most_similar_matches_brute_force(either, dice, count):
    def generate_names(size):
        words = ["A", "AB", "BA", "ABC", "CAB", "1", "ABCABCAB", "ABCABCABB"]
        names = (
            " ".join(dice.choices(words, k=dice.randrange(5))) for _ in range(size)
        )
        return sorted({(dice.choice(["hot"] * 8 + ["small"]), name) for name in names})

    queries = [
        (*name, dice.choice([0.0, 0.0, 70.0, 95.0])) for name in generate_names(50)
    ]
    queries, candidates = [*queries, ("empty", "A", 0.0)], generate_names(70)
    expected = [
        (group, name, *hit, rank)
        for group, name, threshold in queries
        for group_candidates in [
            [candidate for g, candidate in candidates if g == group]
        ]
        for rank, hit in enumerate(slow.most_similar(name, group_candidates, count), 1)
        if hit[1] >= threshold - 1e-9
    ]
    result_df = find_most_similar(
        create_small_dataframe(
            either, queries, "group string, name string, floor double"
        ),
        create_small_dataframe(either, candidates, "group string, name string"),
        count,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("dense_levels", [100, 1])
def test_level_effects_are_centred_within_each_connected_component(spark, dense_levels):
    effects = {"a": 0.2, "b": -0.1, "c": 0.0, "x": 0.5, "y": -0.5, "alone": 0.0}
    groups = {"one": "ab", "two": "bc", "three": "xy", "four": ["alone"]}
    rows = [
        (g, level, len(g) + effects[level])
        for g, levels in groups.items()
        for level in levels
    ]
    session = session_with_conf(spark, {settings.DENSE_LEVELS.key: dense_levels})
    df = create_small_dataframe(
        session, rows, "model string, insurer string, value double"
    )
    result_df = level_effects(df, "model", "insurer", F.col("value"))
    assert_same_rows(result_df.drop("rows"), list(effects.items()))
