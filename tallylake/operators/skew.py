"""Skew-aware windows and joins for data where one key holds a large share of the rows.

Aggregations do not need skew handling, since Spark partially aggregates rows before the shuffle. A
window or a join, however, sends all rows of a key to one task. These operators detect hot keys by
sampling and process their rows separately. Which keys are classified as hot affects only the
distribution of work, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import fits_broadcast, join_null_safe
from tallylake.session import get_shuffle_partitions
from tallylake.workspace import materialize

HOT_ROWS_SETTING = "spark.tallylake.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 250_000
SAMPLED_ROWS_PER_HOT_KEY = 50
NUM_SALT_BUCKETS = 64

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Key columns and the hashes of the key values that are too frequent for a single task."""

    columns: Sequence[str]
    hashes: Sequence[int] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def on(self, *columns: str) -> "HotKeys":
        """Return the same hot keys bound to different column names."""
        return HotKeys(columns, self.hashes)

    def ready(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if there are hot keys, since splitting reads it twice."""
        return materialize(df) if self else df

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.hashes))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with normal keys and rows with hot keys."""
        is_hot = self.matches()
        return df.filter(~is_hot), df.filter(is_hot)

    def route(
        self, df: DataFrame, normal_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply a cheap transform to normal keys and its skew-safe equivalent to hot keys, then union the results."""
        if not self:
            return normal_transform(df)
        normal_df, hot_df = self.split(df)
        return normal_transform(normal_df).unionByName(hot_transform(hot_df))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key can be considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)))


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    derive: Transform | None = None,
    row_count: int | None = None,
) -> HotKeys:
    """Find keys whose estimated row count reaches both ``spark.tallylake.hotKeyRows`` and half an average partition.

    The average partition size is the total row count divided by the number of shuffle partitions, so there
    are at most two hot keys per partition regardless of input size, and no other key can skew a task.

    ``df`` may be any cheap superset of the rows to be processed, such as the lake before cleaning.
    If the key columns are expensive to compute, ``derive`` computes them on the sample only. Pass
    ``row_count`` (the total, or an upper bound per key) to skip sampling when no key can be hot.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if row_count is not None and row_count < threshold:
        return HotKeys(tuple(columns))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_df = (
        derive(df.sample(fraction, seed=0))
        if derive
        else df.select(*columns).sample(fraction, seed=0)
    )
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    observation = Observation()
    # At most max_hot_keys keys can each fill half a partition, so the limit never drops a hot key.
    candidates = (
        sample_df.groupBy(F.xxhash64(*columns))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    min_sample_count = observation.get["rows"] / max_hot_keys if candidates else 0
    return HotKeys(
        tuple(columns),
        tuple(key_hash for key_hash, count in candidates if count >= min_sample_count),
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with a small, bounded number of rows per key.

    Lookup rows for hot keys are replicated so that a hot key is never shuffled to a single partition.
    """
    if not hot_keys:
        return join_null_safe(df, lookup_df, hot_keys.columns, how)
    normal_df, hot_df = hot_keys.split(df)
    normal_lookup_df, hot_lookup_df = hot_keys.split(lookup_df)
    return join_null_safe(
        normal_df, normal_lookup_df, hot_keys.columns, how
    ).unionByName(join_hot_keys(hot_df, hot_lookup_df, hot_keys.columns, how))


def join_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast the lookup rows for hot keys if their measured size allows; otherwise salt the join."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Detect hot keys in ``df``, which should be cheap to read, and run ``lookup_join``."""
    return lookup_join(df, lookup_df, find_hot_keys(df, keys, row_count=row_count), how)


def broadcast_or_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join the materialized ``lookup_df`` if its measured size allows, to avoid shuffling ``df``.

    Otherwise fall back to ``lookup_join``, detecting hot keys in ``sampled`` (``df`` by default).
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return lookup_join(
        df, lookup_df, find_hot_keys(df if sampled is None else sampled, keys), how
    )


def with_group_aggregates(
    df: DataFrame, hot_keys: HotKeys, store_hot: bool = False, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregate columns to each row.

    Normal keys use a window. Hot keys are aggregated to one row per key and joined back, which reads
    their rows twice; ``store_hot`` materializes them so that both reads see the same data.
    """
    keys = list(hot_keys.columns)

    def add_via_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )

    def add_via_join(subset_df: DataFrame) -> DataFrame:
        subset_df = materialize(subset_df) if store_hot else subset_df
        aggregated_df = subset_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return join_hot_keys(subset_df, aggregated_df, keys)

    return hot_keys.route(df, add_via_window, add_via_join)
