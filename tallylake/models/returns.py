"""Repeat purchase probability per customer, estimated by logistic regression on recent activity."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.cleaning import clean
from tallylake.operators.totals import has_non_null_key
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize

HORIZON_DAYS = 14
LOOKBACK_DAYS = 21
REGULARISATION = 0.01


def predict_return_probabilities(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Return the purchase probability and actual outcome over the horizon for each customer seen before ``cutoff``.

    The model is trained on examples from one horizon earlier, whose labels are known by the cutoff.
    No data on or after the cutoff leaks into the features or the training set.
    """
    active_days = materialize(
        transactions.filter(has_non_null_key()).select(*TOTAL_KEY).distinct()
    )
    probability = _fit(
        materialize(
            _build_labeled_examples(active_days, cutoff - timedelta(days=HORIZON_DAYS))
        )
    )
    return _build_labeled_examples(active_days, cutoff).select(
        "customer_id",
        "days_since_last",
        "came_back",
        probability.alias("return_chance"),
    )


def _build_labeled_examples(active_days: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each customer's activity before ``cutoff``, labelled by whether they purchased within the horizon."""
    age_days = F.datediff(F.lit(cutoff), "transaction_date")
    return (
        active_days.groupBy("customer_id")
        .agg(
            F.min(F.when(age_days > 0, age_days)).alias("days_since_last"),
            F.count_if(age_days.between(1, LOOKBACK_DAYS)).alias("recent_days"),
            F.bool_or(age_days.between(1 - HORIZON_DAYS, 0)).alias("came_back"),
        )
        .filter(F.col("days_since_last").isNotNull())
    )


def _features() -> list[Column]:
    return [F.log("days_since_last"), F.log1p("recent_days")]


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if there is only one class."""
    total_count, positive_count = examples.agg(
        F.count("*"), F.count_if("came_back")
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    training_df = examples.select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.col("came_back").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(training_df)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _features())
    )
    log_odds = sum(terms, model.intercept)
    return 1 / (1 + F.exp(-log_odds))


def customer_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Predict each customer's probability of buying again within two weeks and return it with the actual outcome."""
    return predict_return_probabilities(
        clean(open_lake(spark, data_dir).rows(), merchant=False), cutoff
    )
