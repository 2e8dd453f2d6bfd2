"""Customer reports.

All window functions run on data pre-aggregated by customer and day or week, so the rows a single customer
contributes to a task are bounded by the number of calendar days, even for skewed keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.money import from_cents
from tallylake.functions.times import week_start
from tallylake.operators.cleaning import clean
from tallylake.operators.ordered import top_per_group, with_running_sums
from tallylake.operators.skew import find_hot_keys, lookup_join
from tallylake.operators.totals import has_non_null_key, compute_keyed_daily_cents
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date"))


def compute_rolling_totals(daily_df: DataFrame) -> DataFrame:
    """Return each daily total with the customer's rolling seven-day and running totals."""
    sum_cents = F.sum("total_cents")
    return daily_df.select(
        *TOTAL_KEY,
        from_cents("total_cents").alias("daily_total"),
        from_cents(sum_cents.over(_customer_date_window().rangeBetween(-6, 0))).alias(
            "total_7d"
        ),
        from_cents(sum_cents.over(_customer_date_window())).alias("running_total"),
        F.datediff(
            "transaction_date", F.lag("transaction_date").over(_customer_date_window())
        ).alias("days_since_previous"),
    )


def get_top_customers(daily_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by total for each day, breaking ties by customer ID."""
    top_df = top_per_group(
        daily_df,
        ["transaction_date"],
        [F.desc("total_cents"), "customer_id"],
        n,
        "day_rank",
    )
    return top_df.select(
        "transaction_date",
        "day_rank",
        "customer_id",
        from_cents("total_cents").alias("daily_total"),
    )


def detect_spikes(
    daily_df: DataFrame, lookback_days: int = 28, min_days: int = 5, factor: int = 5
) -> DataFrame:
    """Return daily totals above ``factor`` times the customer's median over the preceding ``lookback_days``."""
    baseline = F.sort_array(
        F.collect_list("total_cents").over(
            _customer_date_window().rangeBetween(-lookback_days, -1)
        )
    )
    median = _median_of_sorted(F.col("recent"))
    return (
        daily_df.withColumn("recent", baseline)
        .filter(
            (F.size("recent") >= min_days) & (F.col("total_cents") > factor * median)
        )
        .select(
            *TOTAL_KEY,
            from_cents("total_cents").alias("daily_total"),
            F.size("recent").cast("long").alias("baseline_days"),
            from_cents(median).alias("baseline_median"),
        )
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def summarize_customers(transactions_df: DataFrame) -> DataFrame:
    """Return each customer's active date range, total spend, median daily total, top merchant and spend rank."""
    is_daily_row = F.col("transaction_date").isNotNull()
    top_merchant = F.min(
        F.when(F.col("merchant").isNotNull(), F.struct(-F.col("txn_count"), "merchant"))
    )
    # Grouping sets aggregate each customer's transactions by day and by merchant in a single pass.
    customers_df = materialize(
        transactions_df.filter(has_non_null_key())
        .groupingSets([TOTAL_KEY, ["customer_id", "merchant"]], *TOTAL_KEY, "merchant")
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("txn_count"))
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count_if(is_daily_row).alias("active_days"),
            F.sum(F.when(is_daily_row, F.col("txn_count"))).alias("txn_count"),
            F.sum(F.when(is_daily_row, F.col("cents"))).alias("total_cents"),
            F.median(F.when(is_daily_row, F.col("cents"))).alias("median_cents"),
            top_merchant["merchant"].alias("top_merchant"),
        )
    )
    return lookup_join(
        customers_df,
        _compute_spend_ranks(customers_df),
        find_hot_keys(customers_df, ["total_cents"]),
    ).select(
        "customer_id",
        "first_date",
        "last_date",
        "active_days",
        "txn_count",
        from_cents("total_cents").alias("total_amount"),
        from_cents("median_cents").alias("median_daily_total"),
        "top_merchant",
        "spend_rank",
    )


def _compute_spend_ranks(customers_df: DataFrame) -> DataFrame:
    """Rank each distinct ``total_cents`` as one plus the number of customers with a higher total."""
    counts_df = customers_df.groupBy("total_cents").agg(F.count("*").alias("customers"))
    cumulative_df = with_running_sums(
        counts_df, [], [F.desc("total_cents")], at_or_above="customers"
    )
    return cumulative_df.select(
        "total_cents",
        (F.col("at_or_above") - F.col("customers") + 1).alias("spend_rank"),
    )


def compute_cohort_retention(transactions_df: DataFrame) -> DataFrame:
    """Compute active customers, retention and spend by first-purchase week and weeks elapsed."""
    weekly_df = (
        transactions_df.filter(has_non_null_key())
        .groupBy("customer_id", week_start("transaction_date").alias("week"))
        .agg(F.sum("cents").alias("cents"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts_df = weekly_df.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_customers"),
        from_cents(F.sum("cents")).alias("total_amount"),
    )
    # Every member is active in the cohort's first week, so the maximum active count is the cohort size.
    sized_df = cohorts_df.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return sized_df.select(
        "cohort_week",
        "weeks_since",
        "active_customers",
        "cohort_size",
        retention,
        "total_amount",
    )


def customer_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's daily, rolling seven-day and running totals."""
    return compute_rolling_totals(
        compute_keyed_daily_cents(open_lake(spark, data_dir).rows())
    )


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers by total for each day."""
    return get_top_customers(
        compute_keyed_daily_cents(open_lake(spark, data_dir).rows())
    )


def daily_total_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily totals far above the customer's recent baseline, before they are served."""
    return detect_spikes(compute_keyed_daily_cents(open_lake(spark, data_dir).rows()))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer: active date range, total spend, median daily total, top merchant and spend rank."""
    return summarize_customers(clean(open_lake(spark, data_dir).rows()))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention and spend for customer cohorts defined by first-purchase week."""
    return compute_cohort_retention(
        clean(open_lake(spark, data_dir).rows(), merchant=False)
    )
