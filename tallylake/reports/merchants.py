"""Merchant reports: revenue, customer overlap, and customer transitions between merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import from_cents
from tallylake.operators.cleaning import clean
from tallylake.operators.moves import count_transitions
from tallylake.operators.overlap import find_overlapping_sets
from tallylake.operators.page_rank import page_rank
from tallylake.operators.skew import find_hot_keys, with_group_aggregates
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize


def compute_daily_revenue(transactions_df: DataFrame) -> DataFrame:
    """Compute each merchant's daily transaction count, customer count, revenue and revenue share."""
    revenue_df = materialize(
        transactions_df.groupBy("merchant", "transaction_date").agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("cents").alias("cents"),
        )
    )
    hot_dates = find_hot_keys(revenue_df, ["transaction_date"])
    return with_group_aggregates(
        revenue_df, hot_dates, day_cents=F.sum("cents")
    ).select(
        "merchant",
        "transaction_date",
        "txn_count",
        "customer_count",
        from_cents("cents").alias("daily_total"),
        (F.col("cents") / F.col("day_cents")).alias("day_share"),
    )


def shared_customers(transactions_df: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return merchant pairs with at least ``min_shared`` customers in common, and their Jaccard index."""
    memberships_df = transactions_df.select(
        F.col("merchant").alias("set"), F.col("customer_id").alias("member")
    ).dropna()
    return find_overlapping_sets(memberships_df, min_shared).select(
        F.col("set_a").alias("merchant_a"),
        F.col("set_b").alias("merchant_b"),
        F.col("shared").alias("shared_customers"),
        (F.col("shared") / F.col("union_size")).alias("jaccard"),
    )


def compute_merchant_pagerank(
    df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each merchant's PageRank in the graph of transitions between customers' consecutive purchases."""
    hot_keys = find_hot_keys(df, ["customer_id"])
    purchases_df = hot_keys.ready(
        clean(df).select("customer_id", "txn_ts", "transaction_id", "merchant").dropna()
    )
    edges_df = materialize(count_transitions(purchases_df, hot_keys))

    weight = F.when(F.col("source").isNotNull(), F.col("weight")).otherwise(0)
    zero = F.lit(0).cast("long")
    merchants_df = materialize(
        edges_df.select(
            F.stack(F.lit(2), "target", weight, zero, "source", zero, weight).alias(
                "node", "into", "out_of"
            )
        )
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("into").alias("moves_in"), F.sum("out_of").alias("moves_out"))
    )
    scores_df = page_rank(
        merchants_df, edges_df.filter(F.col("source").isNotNull()), iterations, damping
    )
    return merchants_df.join(scores_df, "node").withColumnRenamed("node", "merchant")


def merchant_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per merchant, with customer counts and each merchant's share of that day's revenue."""
    return compute_daily_revenue(clean(open_lake(spark, data_dir).rows()))


def merchant_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs that share customers, with the Jaccard index of the overlap."""
    return shared_customers(clean(open_lake(spark, data_dir).rows()))


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by PageRank over the transitions between customers' consecutive purchases."""
    return compute_merchant_pagerank(open_lake(spark, data_dir).rows())
