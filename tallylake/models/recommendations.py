"""Recommendations of unvisited merchants that a customer is likely to try.

The model is a Markov chain over merchants, fitted on all consecutive purchases. The expected number of visits
from a source merchant to a candidate is the customer's visit count at the source times the transition probability.
A candidate's score is the maximum over all sources, floored at its share of all distinct customer-merchant pairs.

No transitions are pruned, so the top-k result is exact. Each merchant's transitions are ranked and scanned in
batches of increasing size, for as long as a remaining one could outrank the customer's k-th recommendation.
A scan stops soon after it has yielded enough unvisited merchants, regardless of the length of the list.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.cleaning import clean
from tallylake.operators.moves import count_transitions
from tallylake.operators.ordered import top_per_group, with_running_sums
from tallylake.operators.skew import (
    skew_aware_lookup_join,
    find_hot_keys,
    lookup_join,
    with_group_aggregates,
)
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize, write_temp_table

NUM_RECOMMENDATIONS = 5

# Number of transitions in the first batch, and the factor by which each later batch increases the scan depth.
WIDENING = 12


def recommend(
    transactions: DataFrame, cutoff: date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's ``top_k`` merchants not visited before ``cutoff``, flagging those visited later."""
    purchases = materialize(
        transactions.select(
            "customer_id", "merchant", "txn_ts", "transaction_id"
        ).dropna(subset=["customer_id", "merchant", "txn_ts"])
    )
    in_history = F.col("txn_ts").cast("date") < cutoff
    history = purchases.filter(in_history)
    # The rollup gives each customer one visit to a null merchant, whose transitions provide a popularity fallback.
    visits = materialize(
        history.groupingSets(
            [["customer_id", "merchant"], ["customer_id"]], "customer_id", "merchant"
        )
        .agg(
            F.when(F.grouping("merchant") == 1, 1)
            .otherwise(F.count("*"))
            .alias("visits")
        )
        .withColumnRenamed("merchant", "source")
    )
    transitions = _rank_transitions(
        count_transitions(history, find_hot_keys(history, ["customer_id"])), visits
    )
    holdout_visits = (
        purchases.filter(~in_history).select("customer_id", "merchant").distinct()
    )
    return (
        _top_unvisited_merchants(visits, write_temp_table(transitions, "links"), top_k)
        .join(
            holdout_visits.withColumn("visited", F.lit(True)),
            ["customer_id", "merchant"],
            "left",
        )
        .select(
            "customer_id",
            "pick_rank",
            "merchant",
            "score",
            F.col("visited").isNotNull().alias("was_visited"),
        )
    )


def _rank_transitions(transition_counts: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each transition's probability (``chance``) and its rank (``place``) within its ``source``.

    Transitions are counted in both directions. Those from the null source are weighted by the merchant's customer count.
    """
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "merchant"
    )
    symmetric_edges = transition_counts.dropna(subset=["source"]).select(
        both_directions, "weight"
    )
    popularity_edges = visits.dropna(subset=["source"]).select(
        F.col("source").alias("merchant"), F.lit(1).alias("weight")
    )
    edge_weights = materialize(
        symmetric_edges.unionByName(popularity_edges, allowMissingColumns=True)
        .groupBy("source", "merchant")
        .agg(F.sum("weight").alias("weight"))
    )
    transitions = with_group_aggregates(
        edge_weights, find_hot_keys(edge_weights, ["source"]), total=F.sum("weight")
    ).select(
        "source",
        "merchant",
        (F.col("weight") / F.col("total")).alias("chance"),
        F.lit(1).alias("one"),
    )
    return with_running_sums(
        transitions, ["source"], [F.desc("chance"), "merchant"], place="one"
    ).drop("one")


def _top_unvisited_merchants(
    visits: DataFrame, transitions: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's ``top_k`` unvisited merchants, ranked by ``pick_rank``.

    Each iteration narrows ``visits`` to the customer-source pairs whose transitions still need scanning.
    """
    visited = visits.select("customer_id", F.col("source").alias("merchant"))
    pair_keys = ["customer_id", "merchant"]
    sort_key = F.struct(-F.col("score"), "merchant")
    top_df = None
    max_rank = 0
    while True:
        min_rank = max_rank + 1
        max_rank = max(max_rank, 1) * WIDENING
        batch = transitions.filter(F.col("place").between(min_rank, max_rank))
        candidates = skew_aware_lookup_join(visits, batch, ["source"]).withColumn(
            "score", F.col("visits") * F.col("chance")
        )
        scores = (
            candidates
            if top_df is None
            else candidates.unionByName(top_df, allowMissingColumns=True)
        )
        unvisited = (
            scores.groupBy(*pair_keys)
            .agg(F.max("score").alias("score"))
            .join(visited, pair_keys, "left_anti")
        )
        top_df = materialize(
            top_per_group(
                unvisited,
                ["customer_id"],
                [F.desc("score"), "merchant"],
                top_k,
                "pick_rank",
            )
        )

        thresholds = top_df.filter(F.col("pick_rank") == top_k).select(
            "customer_id", sort_key.alias("to_beat")
        )
        last_scanned = candidates.filter(F.col("place") == max_rank)
        visits = materialize(
            lookup_join(
                last_scanned, thresholds, find_hot_keys(visits, ["customer_id"]), "left"
            )
            .filter(F.col("to_beat").isNull() | (sort_key < F.col("to_beat")))
            .select(*visits.columns)
        )
        if visits.isEmpty():
            return top_df


def merchant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Recommend five unvisited merchants that each customer is likely to try."""
    return recommend(clean(open_lake(spark, data_dir).rows()), cutoff)
