"""Merchant-to-merchant transitions between a customer's consecutive purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.ordered import with_previous
from tallylake.operators.skew import HotKeys


def count_transitions(purchases: DataFrame, hot_customers: HotKeys) -> DataFrame:
    """Count purchases (``weight``) by ``source`` and ``target`` merchant.

    The source is the merchant of the customer's previous purchase. It is null for a first purchase or
    a consecutive purchase at the same merchant, so every merchant appears as a target.
    """
    lagged_df = with_previous(
        purchases.select("customer_id", "txn_ts", "transaction_id", "merchant"),
        keys=["customer_id"],
        order=["txn_ts", "transaction_id"],
        carried=["merchant"],
        hot=hot_customers,
    )
    source = F.nullif(F.col("previous.merchant"), F.col("merchant"))
    return lagged_df.groupBy(
        source.alias("source"), F.col("merchant").alias("target")
    ).agg(F.count("*").alias("weight"))
