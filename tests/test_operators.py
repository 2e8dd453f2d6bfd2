"""Tests that compare the generic operators with brute-force results on adversarial inputs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallylake.operators import joins, overlap, page_rank
from tallylake.operators.bloom import (
    split_by_bloom_filter,
    with_bloom_membership,
    write_bloom_filter,
)
from tallylake.operators.cleaning import distinct_ids, match_ids
from tallylake.operators.components import connected_components
from tallylake.operators.ordered import with_previous, with_running_sums
from tallylake.operators.skew import find_hot_keys, lookup_join, with_group_aggregates
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_df, settings

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def skewed(spark):
    """Create a skewed DataFrame: a third of the rows share one key, a sixth have a null key, other keys have 1-2 rows."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 6 != 1, F.floor(F.col("id") / 3).cast("string")
    )
    return spark.range(600, numPartitions=4).select(key.alias("key"), "id")


def get_max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_finds_hot_keys_including_null(skewed, hot_keys):
    _, hot_df = find_hot_keys(skewed, ["key"]).split(skewed)
    assert {row.key for row in hot_df.collect()} == {"hot", None}


def test_sampling_finds_hot_key_at_default_threshold(spark):
    df = spark.range(1_500_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert find_hot_keys(df, ["key"]).split(df)[1].count() == 500_000


def test_hot_key_detection_scales_with_partition_count_without_truncation(
    spark, hot_keys
):
    df = spark.range(60_000).select((F.col("id") % 12_000).alias("key"))
    assert not find_hot_keys(df, ["key"])
    with settings(
        spark, {"spark.sql.shuffle.partitions": "6000", COALESCE_PARTITIONS_KEY: "true"}
    ):
        assert len(find_hot_keys(df, ["key"]).hashes) == 12_000


def test_group_aggregates_match_window_without_skew(skewed, hot_keys):
    result_df = with_group_aggregates(
        skewed, find_hot_keys(skewed, ["key"]), total=F.sum("id")
    )
    assert_rows_equal(
        result_df,
        collect_rows(
            skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
        ),
    )
    assert get_max_partition_rows(result_df.checkpoint().filter("key = 'hot'")) <= 50


def test_with_previous_matches_window_lag_without_skew(skewed, hot_keys):
    result_df = with_previous(
        skewed, ["key"], ["id"], ["id"], find_hot_keys(skewed, ["key"])
    )
    expected_df = skewed.withColumn(
        "previous", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        result_df.select("key", "id", F.col("previous.id").alias("previous")),
        collect_rows(expected_df),
    )
    assert get_max_partition_rows(result_df.checkpoint().filter("key = 'hot'")) < 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_lookup_join_matches_null_safe_join(
    spark, skewed, hot_keys, how, broadcast_bytes
):
    lookup_df = create_df(
        spark,
        [(None, "none"), ("7", "seven"), ("absent", "unused")],
        "key string, name string",
    )
    expected_df = joins.join_null_safe(skewed, lookup_df, ["key"], how)
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert_rows_equal(
            lookup_join(skewed, lookup_df, find_hot_keys(skewed, ["key"]), how),
            collect_rows(expected_df),
        )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_match_ids_finds_existing_rows_with_and_without_broadcast(
    spark, skewed, hot_keys, broadcast_bytes
):
    existing_df = skewed.withColumnRenamed("key", "transaction_id")
    incoming_df = create_df(
        spark, [["hot"], ["hot"], [None], ["7"], ["new"]], "transaction_id string"
    )
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: broadcast_bytes}):
        matched_df = match_ids(existing_df, distinct_ids(incoming_df))
    assert_rows_equal(
        matched_df,
        [row for row in collect_rows(existing_df) if row[0] in ("hot", None, "7")],
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_carry_across_partitions(skewed, hot_keys, keys):
    expected_df = skewed.withColumn(
        "so_far", F.sum("id").over(Window.partitionBy(*keys).orderBy(F.desc("id")))
    )
    result_df = with_running_sums(
        skewed, keys, [F.desc("id")], so_far="id"
    ).checkpoint()
    assert_rows_equal(result_df, collect_rows(expected_df))
    assert get_max_partition_rows(result_df.filter("key = 'hot'")) < 200


def test_only_small_dataframes_get_broadcast_hint(spark):
    small_df = spark.range(100_000)
    large_df = spark.range(10_000_000)
    wide_df = small_df.withColumn("text", F.repeat(F.col("id").cast("string"), 1000))
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(large_df) is large_df
    assert joins.broadcast_if_small(wide_df) is wide_df


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [(n, n + 1) for n in range(3000)]
    star = [(9999, n) for n in range(5000, 5500)]
    edges_df = create_df(
        spark,
        [*chain, *star, (7000, 7001), (7001, 7000), (8000, 8000)],
        "node bigint, neighbour bigint",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_rows_equal(
        components_df.drop("component"),
        [(0, 3000, 3001), (5000, 9999, 501), (7000, 7001, 2)],
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_page_rank_matches_power_iteration(spark, hot_keys, broadcast_bytes):
    num_nodes = 12
    weights = np.random.default_rng(1).integers(-4, 4, (num_nodes, num_nodes)).clip(0)
    weights[:3] = weights[:, 2:5] = 0
    transition_probs = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(5):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_probs

    rows = [(*edge, int(weight)) for edge, weight in np.ndenumerate(weights) if weight]
    edges_df = create_df(spark, rows, "source bigint, target bigint, weight bigint")
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: broadcast_bytes}):
        scores_df = page_rank.page_rank(
            spark.range(num_nodes).toDF("node"), edges_df, 5, 0.85
        )
    assert_rows_equal(scores_df, enumerate(expected.tolist()))


@pytest.mark.parametrize(("min_shared", "small_group"), [(2, 32), (5, 32), (3, 2)])
def test_overlaps_match_brute_force_across_tiles(
    spark, monkeypatch, min_shared, small_group
):
    monkeypatch.setattr(overlap, "SMALL_GROUP", small_group)
    monkeypatch.setattr(overlap, "TILE_SIDE", 7)
    rng = random.Random(5)
    sets = {
        set_id: {member for member in range(40) if rng.random() < 3 / (member + 2)}
        for set_id in range(60)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    members_df = create_df(
        spark,
        [(set_id, member) for set_id in sets for member in sets[set_id]] * 2,
        "set int, member int",
    )
    assert_rows_equal(overlap.find_overlapping_sets(members_df, min_shared), expected)


def test_members_common_to_all_sets_do_not_generate_pairs(spark):
    """A self-join on the four common members would produce twenty billion pairs."""
    sets_df = spark.range(100_000).toDF("set")
    common_members_df = sets_df.withColumn(
        "member", F.explode(F.sequence(F.lit(-4), F.lit(-1)))
    )
    rare_members_df = sets_df.withColumn("member", F.floor(F.col("set") / 2))
    pairs_df = overlap.find_overlapping_sets(
        common_members_df.union(rare_members_df), 5
    )
    assert_rows_equal(
        pairs_df.groupBy(F.col("set_b") - F.col("set_a"), "shared").count(),
        [(1, 5, 50_000)],
    )


def test_sets_with_only_frequent_members_yield_few_candidates(spark, monkeypatch):
    """A self-join on just the first member of each set would produce over half a million candidate pairs."""
    rng = random.Random(6)
    generate_pairs = overlap._pairs_within_groups
    candidates = []
    sets = [frozenset(rng.sample(range(40), 5)) for _ in range(4000)]
    monkeypatch.setattr(
        overlap,
        "_pairs_within_groups",
        lambda df: candidates.append(generate_pairs(df)) or candidates[0],
    )
    members_df = create_df(
        spark,
        [(n, member) for n, members in enumerate(sets) for member in members],
        "set int, member int",
    )
    duplicate_set_ids = [
        n for n, count in enumerate(map(Counter(sets).get, sets)) if count > 1
    ]
    expected = [
        (a, b, 5, 5)
        for a, b in combinations(duplicate_set_ids, 2)
        if sets[a] == sets[b]
    ]
    assert_rows_equal(overlap.find_overlapping_sets(members_df, 5), expected)
    assert candidates[0].count() < overlap.SMALL_GROUP / 2 * len(sets)


def test_bloom_filter_candidates_do_not_grow_with_input_size(spark):
    for num_rows in (1000, 1_000_000):
        candidates_df, unmatched_df = split_by_bloom_filter(
            spark.range(num_rows), spark.range(500, 600), "id"
        )
        assert (candidates_df.count(), unmatched_df.count()) == (100, num_rows - 100)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    keys_df = spark.range(200_000).select("id", F.col("id").cast("string").alias("key"))
    write_bloom_filter(keys_df.filter("id < 100000"), "key", str(tmp_path / "filter"))
    result_df = with_bloom_membership(keys_df, "key", str(tmp_path / "filter"), "seen")
    positive_counts = dict(
        result_df.groupBy(F.col("id") < 100_000).agg(F.count_if("seen")).collect()
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 300
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").glob("*.parquet"))
        < 3 * 100_000
    )
