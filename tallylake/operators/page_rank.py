"""PageRank over a weighted graph, using one join and one aggregation per iteration.

Links are partitioned once and reused across iterations. After that, only scores are shuffled or broadcast.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import fits_broadcast, join_null_safe
from tallylake.operators.skew import (
    find_hot_keys,
    join_hot_keys,
    lookup_join,
    with_group_aggregates,
)
from tallylake.workspace import materialize

ITERATIONS_PER_CHECKPOINT = 4
MIN_LINKS_PER_TASK = 20_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` of each ``node`` after a fixed number of iterations, starting from uniform scores.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Dangling nodes (no outgoing
    edges) distribute their score evenly across all nodes. Both inputs are read several times.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    links = materialize(_build_links(nodes.select("node"), edges, node_count))
    iterate = (
        _iterate_by_broadcast
        if fits_broadcast(nodes.select("node"))
        else _iterate_by_shuffle
    )
    initial_scores = (
        links.filter(F.col("node").isNull())
        .select("target", "share")
        .toDF("node", "score")
    )
    return iterate(links, initial_scores, iterations, damping).filter(
        F.col("node").isNotNull()
    )


def _iterate_by_broadcast(
    links: DataFrame, scores: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run the iterations by broadcasting the scores, with links partitioned by target node."""
    num_partitions = min(
        links.sparkSession.sparkContext.defaultParallelism,
        links.count() // MIN_LINKS_PER_TASK + 1,
    )
    with _cache_links(links.repartition(num_partitions, "target")) as cached_links:
        for remaining in reversed(range(iterations)):
            scores = _next_scores(
                join_null_safe(cached_links, F.broadcast(scores), ["node"]), damping
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    return scores


def _iterate_by_shuffle(
    links: DataFrame, scores: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run the iterations with a shuffle join on the source node, broadcasting only the scores of hot nodes."""
    is_hot = find_hot_keys(links, ["node"]).matches() | F.col("node").isNull()
    hot_links = materialize(links.filter(is_hot))
    with _cache_links(links.filter(~is_hot).repartition("node")) as cached_links:
        for _ in range(iterations):
            scored_links = cached_links.join(
                scores.hint("shuffle_hash"), "node"
            ).unionByName(join_hot_keys(hot_links, scores.filter(is_hot), ["node"]))
            scores = materialize(_next_scores(scored_links, damping))
    return scores


def _next_scores(scored_links: DataFrame, damping: float) -> DataFrame:
    contribution = F.col("share") * (
        damping * F.col("score")
        + F.when(F.col("node").isNull(), 1 - damping).otherwise(0.0)
    )
    return (
        scored_links.groupBy("target")
        .agg(F.sum(contribution).alias("score"))
        .withColumnRenamed("target", "node")
    )


@contextmanager
def _cache_links(links: DataFrame) -> Iterator[DataFrame]:
    """Cache links, preserving their partitioning. Partitions lost with an executor are recomputed from the checkpoint."""
    try:
        links.persist().count()
        yield links
    finally:
        links.unpersist()


def _build_links(nodes: DataFrame, edges: DataFrame, node_count: int) -> DataFrame:
    """Compute the fraction (``share``) of its score that each ``node`` contributes to each ``target``.

    The null node is a virtual node that links to all nodes with equal weight. Every link to a dangling node
    is mirrored to it, so its score always equals the total score of the dangling nodes. This avoids a
    separate aggregation in each iteration.
    """
    totals = with_group_aggregates(
        edges, find_hot_keys(edges, ["source"]), total=F.sum("weight")
    )
    shares = totals.select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
    )
    targets = nodes.select(F.col("node").alias("target"))
    links = shares.unionByName(
        targets.withColumn("share", F.lit(1 / node_count)), allowMissingColumns=True
    )

    dangling_nodes = targets.join(
        edges.select(F.col("source").alias("target")).distinct(), "target", "left_anti"
    )
    links_to_dangling = lookup_join(
        links, dangling_nodes, find_hot_keys(edges, ["target"]), "left_semi"
    ).drop("target")
    virtual_self_loop = nodes.sparkSession.range(1).select(F.lit(0.0).alias("share"))
    links_to_virtual = links_to_dangling.unionByName(
        virtual_self_loop, allowMissingColumns=True
    ).groupBy("node")
    return links.unionByName(
        links_to_virtual.agg(F.sum("share").alias("share")), allowMissingColumns=True
    )
