"""Daily revenue forecast per merchant, modelled as a merchant level plus a shared weekday effect.

Both are fitted on ln(1 + revenue), treating days without transactions as 0. A few weeks of data are too
noisy to estimate a weekday effect per merchant, so it is pooled across all merchants. Each level is
shrunk towards the global mean according to its sampling variance (empirical Bayes).
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import from_cents
from tallylake.operators.cleaning import clean
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize

WEEK_DAY_OFFSETS = range(7)


def forecast_week(
    transactions: DataFrame, start: date, weeks: int = 6, min_active_days: int = 14
) -> DataFrame:
    """Return forecast and actual daily totals for the week beginning ``start``, fitted on the preceding ``weeks``."""
    history_days = weeks * len(WEEK_DAY_OFFSETS)
    merchant_stats = materialize(
        _summarize_merchants(transactions, start, history_days).filter(
            F.col("active_days") >= min_active_days
        )
    )
    mean_level, level_variance, weekday_sums = merchant_stats.agg(
        F.avg("level"),
        F.var_pop("level"),
        F.array(*(F.avg(F.col("weekday_sums")[day]) for day in WEEK_DAY_OFFSETS)),
    ).first()

    sampling_variance = (
        F.greatest(F.col("mean_square") - F.col("level") ** 2, F.lit(0.0))
        / history_days
    )
    level_weight = (
        F.greatest(1 - sampling_variance / level_variance, F.lit(0.0))
        if level_variance
        else F.lit(0.0)
    )
    weekday_means = F.lit([(total or 0.0) / weeks for total in weekday_sums])
    log_forecast = weekday_means[F.col("day")] + level_weight * (
        F.col("level") - F.lit(mean_level)
    )
    return merchant_stats.select(
        "*", F.posexplode("actual_cents").alias("day", "cents")
    ).select(
        "merchant",
        F.date_add(F.lit(start), "day").alias("transaction_date"),
        from_cents("cents").alias("actual_total"),
        F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast_total"),
    )


def _summarize_merchants(
    transactions: DataFrame, start: date, history_days: int
) -> DataFrame:
    """Compute each merchant's log revenue moments before ``start`` and its actuals for the forecast week."""
    in_range = F.col("transaction_date").between(
        start - timedelta(days=history_days),
        start + timedelta(days=WEEK_DAY_OFFSETS[-1]),
    )
    day, log_revenue = F.col("day"), F.col("takings")
    return (
        transactions.filter(F.col("merchant").isNotNull() & in_range)
        .groupBy("merchant", F.datediff("transaction_date", F.lit(start)).alias("day"))
        .agg(F.sum("cents").alias("cents"))
        .withColumn(
            "takings", F.when(day < 0, F.log1p(from_cents("cents"))).otherwise(0.0)
        )
        .groupBy("merchant")
        .agg(
            F.count_if(day < 0).alias("active_days"),
            (F.sum(log_revenue) / history_days).alias("level"),
            (F.sum(log_revenue * log_revenue) / history_days).alias("mean_square"),
            F.array(
                *(
                    F.sum(F.when(F.pmod(day, 7) == n, log_revenue).otherwise(0.0))
                    for n in WEEK_DAY_OFFSETS
                )
            ).alias("weekday_sums"),
            F.array(
                *(
                    F.sum(F.when(day == n, F.col("cents")).otherwise(0))
                    for n in WEEK_DAY_OFFSETS
                )
            ).alias("actual_cents"),
        )
    )


def merchant_total_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 4, 14)
) -> DataFrame:
    """Forecast each merchant's daily revenue for one week and return it with the actual totals."""
    return forecast_week(clean(open_lake(spark, data_dir).rows()), start)
