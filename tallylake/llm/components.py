"""Connected components of duplicate graphs, each labeled by its smallest node.

Every edge points to its smaller endpoint. In each iteration a node keeps only its smallest parent, links its
other parents to that one, and shortcuts to its grandparent (after Liu and Tarjan, 2019). Duplicate graphs
start out nearly star-shaped and converge in one or two iterations; a chain takes O(log n).
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallylake.operators.skew import find_hot_keys, lookup_join
from tallylake.workspace import write_temp_table


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has non-null ``node`` and ``neighbour`` columns. Edges may be in either direction and may be duplicated.
    """
    endpoints = F.greatest("node", "neighbour").alias("node"), F.least(
        "node", "neighbour"
    ).alias("parent")
    edges = write_temp_table(
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct(),
        "edges",
    )
    while (stats := _compute_graph_stats(edges)).unsettled:
        hot_keys = find_hot_keys(
            edges.select(F.explode(F.array("node", "parent"))),
            ["col"],
            row_count=stats.degree,
        )
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        joined_df = lookup_join(
            lookup_join(edges, min_parents, hot_keys.on("node")),
            min_parents.toDF("least", "next"),
            hot_keys.on("least"),
            "left",
        )
        child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = write_temp_table(
            joined_df.select(child, F.coalesce("next", "least"))
            .toDF("node", "parent")
            .distinct(),
            "edges",
        )
    return edges.toDF("node", "root")


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return the maximum ``degree`` and the count of ``unsettled`` nodes: those with a parent and another edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    unconverged_count = F.count_if((F.col("is_child") == 1) & (F.col("degree") > 1))
    return nodes.agg(
        F.max("degree").alias("degree"), unconverged_count.alias("unsettled")
    ).first()
