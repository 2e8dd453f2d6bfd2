"""Anomaly scores for transactions, relative to their customer, merchant and time of day.

Each score component (surprisal) is a negative log-likelihood ratio under a leave-one-out profile of the
customer or merchant, so an outlier cannot bias its own baseline. Profiles are smoothed with a global
prior, which prevents inflated scores for customers and merchants with little history.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.operators.cleaning import clean
from tallylake.operators.skew import broadcast_or_lookup_join
from tallylake.schemas import FIELDS
from tallylake.sources.lake import open_lake
from tallylake.sources.tables import read_table
from tallylake.workspace import materialize, new_folder_path, store

# Weight of the global prior in each profile, as a pseudo-count of transactions.
PRIOR_WEIGHT = 10

# Log amounts are modelled as a Student's t-distribution with this many degrees of freedom.
DEGREES_OF_FREEDOM = 8
MIN_VARIANCE = 1e-4

HOURS_PER_BAND = 3
BANDS = range(24 // HOURS_PER_BAND)


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its three surprisals, their sum as ``anomaly_score``, and the ``main_reason``."""
    time_band = F.floor(F.hour("txn_ts") / HOURS_PER_BAND).cast("int")
    stored_df = store(
        transactions.select(*FIELDS),
        new_folder_path(transactions.sparkSession, "clean"),
    )
    features_df = stored_df.withColumns({"x": F.log("amount"), "band": time_band})
    log_amount = F.col("x")
    moments = [
        F.count("*").alias("n"),
        F.sum(log_amount).alias("sum_x"),
        F.sum(log_amount * log_amount).alias("sum_xx"),
    ]
    band_counts = [
        F.count_if(F.col("band") == index).alias(f"band_{index}") for index in BANDS
    ]
    customer_stats = materialize(features_df.groupBy("customer_id").agg(*moments))
    merchant_stats = materialize(
        features_df.groupBy("merchant").agg(*moments, *band_counts)
    )
    global_stats = merchant_stats.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in merchant_stats.columns[1:])
    ).first()

    joined_df = broadcast_or_lookup_join(features_df, customer_stats, ["customer_id"])
    customer_scored_df = joined_df.select(
        *features_df.columns, _amount_surprisal(global_stats).alias("customer_surprise")
    )
    scored_df = broadcast_or_lookup_join(
        customer_scored_df, merchant_stats, ["merchant"], sampled=features_df
    ).select(
        *FIELDS,
        "customer_surprise",
        _amount_surprisal(global_stats).alias("merchant_surprise"),
        _time_surprisal(global_stats).alias("time_surprise"),
    )
    scores = {
        reason: F.col(f"{reason}_surprise")
        for reason in ("customer", "merchant", "time")
    }
    largest = F.greatest(
        *(
            F.struct(score.alias("size"), F.lit(name).alias("reason"))
            for name, score in scores.items()
        )
    )
    return scored_df.withColumns(
        {"anomaly_score": sum(scores.values()), "main_reason": largest["reason"]}
    )


def _amount_surprisal(global_stats: Row) -> Column:
    """Return the negative log-likelihood ratio of the log amount against the group's leave-one-out mean."""
    prior_scale = PRIOR_WEIGHT / max(1, global_stats.n)
    log_amount = F.col("x")
    total_weight = F.col("n") - 1 + PRIOR_WEIGHT
    mean = (
        F.col("sum_x") - log_amount + prior_scale * global_stats.sum_x
    ) / total_weight
    mean_square = (
        F.col("sum_xx") - log_amount * log_amount + prior_scale * global_stats.sum_xx
    ) / total_weight
    variance = F.greatest(mean_square - mean * mean, F.lit(MIN_VARIANCE))
    return (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((log_amount - mean) ** 2 / (variance * DEGREES_OF_FREEDOM))
    )


def _time_surprisal(global_stats: Row) -> Column:
    """Return the log frequency ratio of the merchant's peak time band to the transaction's, or 0 for a null time."""
    global_counts = [global_stats[f"band_{index}"] + 1 for index in BANDS]
    smoothed_counts = F.array(
        *(
            F.col(f"band_{index}")
            - (F.col("band") == index).cast("int")
            + PRIOR_WEIGHT * global_counts[index] / sum(global_counts)
            for index in BANDS
        )
    )
    return F.coalesce(
        F.log(F.array_max(smoothed_counts) / F.get(smoothed_counts, F.col("band"))),
        F.lit(0.0),
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean transaction, to catch errors that rule-based checks miss."""
    return score_anomalies(clean(open_lake(spark, data_dir).rows()))


def evaluate_thresholds(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall at each integer ``min_score``, using each transaction's latest review, if any."""
    labels = (
        reviews.dropna()
        .groupBy("transaction_id")
        .agg(F.max_by("is_faulty", "review_id").alias("is_faulty"))
    )
    counts = {
        "flagged": F.count("*"),
        "reviewed": F.count("is_faulty"),
        "faulty": F.count_if("is_faulty"),
    }
    # Scores are on a log scale, so this unpartitioned window only sorts a few dozen buckets.
    cumulative_window = Window.orderBy(F.desc("min_score"))
    return (
        scores.join(labels, "transaction_id", "left")
        .groupBy(F.floor("anomaly_score").alias("min_score"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in counts})
        .withColumn("precision", F.try_divide("faulty", "reviewed"))
        .withColumn(
            "recall", F.try_divide("faulty", F.max("faulty").over(Window.partitionBy()))
        )
    )


def anomaly_review_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many transactions each anomaly threshold flags, with precision and recall against receipt reviews.

    Each id is labelled by its latest decided review. Faulty transactions are more likely to be reviewed, so
    ``precision`` is useful for comparing thresholds but overestimates the fault rate among all flagged transactions.
    """
    return evaluate_thresholds(
        transaction_anomaly_scores(spark, data_dir),
        read_table(spark, data_dir, "txn_reviews"),
    )
