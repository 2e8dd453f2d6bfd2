"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step merges every node into its leader, the member of its neighbourhood with the smallest hash. On average
this removes a constant fraction of the nodes regardless of graph topology, so even long chains need only a
logarithmic number of steps, and each step processes a smaller graph than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import find_hot_keys, lookup_join
from tallylake.workspace import new_folder_path, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by an arbitrary member.

    ``edges`` must have non-null ``node`` and ``neighbour`` columns. Edges are treated as undirected.
    """
    work_dir = new_folder_path(edges.sparkSession, "components")
    levels = []
    edges = store(_to_undirected(edges), f"{work_dir}/edges-0")
    while edge_count := edges.count():
        step = len(levels)
        leaders = store(_choose_leaders(edges, step), f"{work_dir}/leaders-{step}")
        hot_keys = find_hot_keys(edges, ["node"], row_count=edge_count)
        levels.append((leaders, hot_keys))
        # Each pass replaces one endpoint of every edge with its leader and swaps the endpoints.
        for _ in range(2):
            edges = (
                lookup_join(edges, leaders, hot_keys)
                .select("neighbour", "leader")
                .toDF("node", "neighbour")
            )
        edges = store(_to_undirected(edges), f"{work_dir}/edges-{step + 1}")

    labels = edges.select("node", F.col("node").alias("component"))
    # Propagate labels back from the smallest graph so each join is bounded by the size of its level.
    # A leader has no more followers than neighbours, so the level's hot keys still apply.
    for leaders, hot_keys in reversed(levels):
        followers = leaders.select(
            F.col("node").alias("follower"), F.col("leader").alias("node")
        )
        if hot_keys:
            labels = store(labels, new_folder_path(edges.sparkSession, "labels"))
        labels = lookup_join(followers, labels, hot_keys, "left").select(
            F.col("follower").alias("node"),
            F.coalesce("component", "node").alias("component"),
        )
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(both_directions)
        .distinct()
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(F.xxhash64(F.lit(step), name), F.col(name).alias("leader"))
        for name in ("node", "neighbour")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(node_key, neighbour_key))["leader"].alias("leader")
    )
