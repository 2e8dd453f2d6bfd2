"""Exact set similarity join: find pairs of sets that share at least a given number of members.

Sets containing a regular member are paired directly, which is linear in the input. For a hot member that
would be quadratic, so pairs that share only hot members are found by prefix filtering (Chaudhuri, Ganti and
Kaushik, ICDE 2006), applied recursively. Given a fixed member order, if two sets share ``k`` members, the first
shared member is followed by ``k - 1`` more in both sets, the second by ``k - 2``, and so on. Sets are grouped
by the first, and groups that are still large are split by the next, as long as splitting is cheaper than
enumerating their pairs. After ``k - 1`` splits, every pair in a group belongs to the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.ordered import with_running_sums
from tallylake.operators.skew import (
    skew_aware_lookup_join,
    broadcast_or_lookup_join,
    find_hot_keys,
    with_group_aggregates,
)
from tallylake.workspace import materialize

# Members that occur in more sets than this are hot, and groups with more sets are considered for splitting.
SMALL_GROUP = 32

# Each group is self-joined in tiles of about this many sets per side, with a separate join key per tile.
TILE_SIDE = 512

PAIR_COLUMNS = ["set_a", "set_b"]


def find_overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs ``set_a < set_b`` with ``shared >= min_shared`` members, and their ``union_size``.

    ``memberships`` must have non-null ``set`` and ``member`` columns. Duplicate rows are ignored.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    memberships = materialize(memberships.select("set", "member").distinct())
    hot_keys = find_hot_keys(memberships, ["member"])
    is_hot_member = F.col("degree") > SMALL_GROUP
    degrees_df = materialize(
        with_group_aggregates(memberships, hot_keys, degree=F.count("*"))
    )
    set_sizes = materialize(
        degrees_df.groupBy("set").agg(F.count("*"), F.count_if(is_hot_member))
    )
    # Rank the hot members of each set by descending degree, with ``place`` starting at 1.
    hot_memberships = degrees_df.filter(is_hot_member).withColumn("one", F.lit(1))
    hot_memberships = with_running_sums(
        hot_memberships, ["set"], [F.desc("degree"), "member"], place="one"
    )
    hot_memberships = materialize(hot_memberships.select("set", "member", "place"))

    candidates = materialize(
        _pairs_from_regular_members(degrees_df.filter(~is_hot_member))
        .unionByName(
            _candidate_pairs_from_hot_members(hot_memberships, min_shared),
            allowMissingColumns=True,
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("member").alias("shared"))
    )
    pairs_with_sizes = candidates
    for side in "ab":
        side_sizes = set_sizes.toDF(f"set_{side}", f"size_{side}", f"busy_{side}")
        pairs_with_sizes = broadcast_or_lookup_join(
            pairs_with_sizes, side_sizes, [f"set_{side}"], sampled=candidates
        )
    feasible_pairs = materialize(
        pairs_with_sizes.filter(
            F.col("shared") + F.least("busy_a", "busy_b") >= min_shared
        )
    )
    return (
        feasible_pairs.join(
            _count_shared_hot_members(feasible_pairs, hot_memberships),
            PAIR_COLUMNS,
            "left",
        )
        .withColumn("shared", F.col("shared") + F.zeroifnull("count"))
        .filter(F.col("shared") >= min_shared)
        .select(
            *PAIR_COLUMNS,
            "shared",
            (F.col("size_a") + F.col("size_b") - F.col("shared")).alias("union_size"),
        )
    )


def _pairs_from_regular_members(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("member")
        .agg(F.collect_list("set").alias("sets"))
        .withColumn("set_a", F.explode("sets"))
        .select("member", "set_a", F.explode("sets").alias("set_b"))
        .filter("set_a < set_b")
    )


def _candidate_pairs_from_hot_members(
    hot_memberships: DataFrame, min_shared: int
) -> DataFrame:
    """Return a superset of the pairs that share ``min_shared`` hot members, possibly with duplicates.

    ``group`` is the hash of the member prefix its sets share, and ``place`` is the rank of that prefix's last member.
    """
    entries = hot_memberships.filter(F.col("place") >= min_shared).select(
        F.xxhash64("member").alias("group"), "set", "place"
    )
    leaf_entries = []
    for num_remaining in reversed(range(min_shared)):
        group_stats = entries.groupBy("group").agg(
            F.count("*").alias("sets"),
            F.sum(F.col("place") - num_remaining).alias("continuations"),
        )
        entries = materialize(
            skew_aware_lookup_join(entries, group_stats.filter("sets > 1"), ["group"])
        )
        large_groups = entries.filter(
            (F.col("sets") > SMALL_GROUP)
            & (F.col("continuations") < _pair_count("sets"))
        )
        if not num_remaining or large_groups.isEmpty():
            break
        subgroups = _split(large_groups, hot_memberships, num_remaining)
        sizes_by_parent = (
            subgroups.groupBy("parent", "sets", "group")
            .count()
            .groupBy("parent", "sets")
        )
        rejected_splits = sizes_by_parent.agg(
            F.sum(_pair_count("count")).alias("pairs")
        )
        rejected_splits = materialize(
            rejected_splits.filter(F.col("pairs") > _pair_count("sets")).select(
                "parent"
            )
        )
        accepted_splits = (
            large_groups.select("group").distinct().subtract(rejected_splits)
        )
        leaf_entries.append(
            skew_aware_lookup_join(entries, accepted_splits, ["group"], "left_anti")
        )
        entries = materialize(
            skew_aware_lookup_join(
                subgroups, rejected_splits, ["parent"], "left_anti"
            ).select("group", "set", "place")
        )
    return _pairs_within_groups(reduce(DataFrame.unionByName, leaf_entries, entries))


def _pair_count(size_col: str) -> Column:
    return F.col(size_col) / 2 * (F.col(size_col) - 1)


def _split(
    entries: DataFrame, hot_memberships: DataFrame, num_remaining: int
) -> DataFrame:
    """Split ``parent`` groups by extending each set's prefix with every later member that leaves enough to match."""
    next_ranks = F.explode(F.sequence(F.lit(num_remaining), F.col("place") - 1)).alias(
        "place"
    )
    extensions = entries.select(
        F.col("group").alias("parent"), "sets", "set", next_ranks
    )
    return materialize(
        skew_aware_lookup_join(
            extensions, hot_memberships, ["set", "place"]
        ).withColumn("group", F.xxhash64("parent", "member"))
    )


def _pairs_within_groups(entries: DataFrame) -> DataFrame:
    num_buckets = F.ceil(F.col("sets") / TILE_SIDE)
    bucket = F.pmod(F.xxhash64("set"), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    tiled_df = entries.select("group", "set", bucket, all_buckets)
    left = tiled_df.toDF("group", "set_a", "row", "column")
    right = tiled_df.toDF("group", "set_b", "column", "row")
    return (
        left.join(right.hint("shuffle_hash"), ["group", "row", "column"])
        .filter("set_a < set_b")
        .select(*PAIR_COLUMNS)
    )


def _count_shared_hot_members(
    pairs: DataFrame, hot_memberships: DataFrame
) -> DataFrame:
    """Return each pair's ``count`` of shared hot members, probing from the set that has fewer of them."""
    probe_set = F.expr("if(busy_a <= busy_b, set_a, set_b)")
    lookup_set = F.expr("if(busy_a <= busy_b, set_b, set_a)")
    ranks = F.explode(F.sequence(F.lit(1), F.least("busy_a", "busy_b"))).alias("place")
    probes = pairs.filter("busy_a > 0 AND busy_b > 0").select(
        *PAIR_COLUMNS, probe_set.alias("set"), lookup_set.alias("other"), ranks
    )
    members = materialize(
        skew_aware_lookup_join(probes, hot_memberships, ["set", "place"]).select(
            *PAIR_COLUMNS, "other", "member"
        )
    )
    lookup_df = hot_memberships.select(F.col("set").alias("other"), "member")
    return (
        skew_aware_lookup_join(members, lookup_df, ["other", "member"], "left_semi")
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
