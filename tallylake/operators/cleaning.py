"""Cleaning rules: deduplicate by transaction id, drop invalid amounts, then derive the date.

The order matters. Deduplication runs first, so an id whose retained record has an invalid amount is dropped
entirely, even if one of its duplicates is valid. The retained record is the minimum by customer, amount,
timestamp and merchant (nulls first, NaN last), which makes results independent of input row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import amount_cents, is_valid_amount
from tallylake.functions.times import transaction_date
from tallylake.operators.bloom import split_by_bloom_filter
from tallylake.operators.joins import fits_broadcast, join_null_safe
from tallylake.operators.skew import skew_aware_lookup_join
from tallylake.workspace import materialize

PAYLOAD_COLUMNS = ("customer_id", "amount", "txn_ts", "merchant")

# Merchant is the final tie-breaker, so omitting it does not affect the other fields of the retained record.
TOTALS_PAYLOAD_COLUMNS = PAYLOAD_COLUMNS[:-1]


def drop_duplicate_ids(
    df: DataFrame, *agg_exprs: Column, merchant: bool = True
) -> DataFrame:
    """Deduplicate by transaction id, computing any ``agg_exprs`` over all records with that id.

    Null ids form one group. Partial aggregation before the shuffle limits a hot id to one row per task.
    With ``merchant=False`` that column is neither read nor shuffled.
    """
    payload_cols = PAYLOAD_COLUMNS if merchant else TOTALS_PAYLOAD_COLUMNS
    deduplicated_df = df.groupBy("transaction_id").agg(
        F.min(F.struct(*payload_cols)).alias("survivor"), *agg_exprs
    )
    return deduplicated_df.select(
        "transaction_id", "survivor.*", *deduplicated_df.columns[2:]
    )


def keep_valid_amounts(df: DataFrame) -> DataFrame:
    """Drop null, NaN, infinite, zero and negative amounts."""
    return df.filter(is_valid_amount())


def clean(df: DataFrame, *agg_exprs: Column, merchant: bool = True) -> DataFrame:
    """Return deduplicated, valid transactions with their ``transaction_date`` and amount in ``cents``."""
    deduplicated_df = drop_duplicate_ids(df, *agg_exprs, merchant=merchant)
    return keep_valid_amounts(deduplicated_df).select(
        "*", transaction_date(), amount_cents().alias("cents")
    )


def match_ids(df: DataFrame, ids_df: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return the rows whose id is in ``ids_df``, or the unmatched rows with ``left_anti``.

    ``ids_df`` must be materialized with one row per id, and is broadcast if small enough. Otherwise ``df`` is
    prefiltered with a Bloom filter, so shuffle size scales with the number of ids rather than the number of rows.
    """
    join_keys = ["transaction_id"]
    if fits_broadcast(ids_df := ids_df.select(*join_keys)):
        return join_null_safe(df, F.broadcast(ids_df), join_keys, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, ids_df, "transaction_id")
    joined_df = skew_aware_lookup_join(candidates_df, ids_df, join_keys, how)
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df


def distinct_ids(df: DataFrame) -> DataFrame:
    """Materialize the distinct transaction ids for use with ``match_ids``."""
    return materialize(df.select("transaction_id").distinct())
