"""Skew-aware window operators that avoid sorting an entire large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe
from tallylake.operators.skew import HotKeys, get_hot_key_threshold
from tallylake.workspace import materialize


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add a ``previous`` struct with the ``carried`` columns of the group's preceding row, or null for the first row.

    ``order`` must have no ties, and ``hot`` must be computed on some or all of ``keys``. Hot groups are split
    into slices of consecutive rows, and each slice gets a temporary copy of the preceding slice's last row.
    """

    def lag_over(*partition_cols: str) -> Column:
        return F.lag(F.struct(*carried)).over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )

    if not hot:
        return rows.withColumn("previous", lag_over(*keys))

    regular_rows, hot_rows = hot.split(rows)
    sliced_rows = _with_range_slices(hot_rows, [*keys, *order])
    boundary_rows = (
        sliced_rows.groupBy(*keys, "_slice")
        .agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("last"))
        .withColumn(
            "_slice", F.lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter(F.col("_slice").isNotNull())
        .select("last.*", "_slice", F.lit(True).alias("_borrowed"))
    )
    return (
        regular_rows.unionByName(sliced_rows, allowMissingColumns=True)
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", lag_over(*keys, "_slice"))
        .filter(F.col("_borrowed").isNull())
        .drop("_slice", "_borrowed")
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **sums: str
) -> DataFrame:
    """Add running sums per group. ``sums`` maps each output column name to a non-null input column.

    ``order`` must have no ties. Groups can be of any size, up to the whole table: each slice is
    summed independently and then offset by the total of the preceding slices.
    """
    sliced_rows = _with_range_slices(rows, [*keys, *order])
    slice_keys = [*keys, "_slice"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced_rows.groupBy(*slice_keys).agg(
        *(
            F.sum(F.sum(input_col)).over(offset_window).alias(name)
            for name, input_col in sums.items()
        )
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_sums = {
        f"_inside_{name}": F.sum(input_col).over(slice_window)
        for name, input_col in sums.items()
    }
    return (
        join_null_safe(sliced_rows.withColumns(slice_sums), offsets, slice_keys)
        .withColumns(
            {name: F.zeroifnull(name) + F.col(f"_inside_{name}") for name in sums}
        )
        .drop("_slice", *slice_sums)
    )


def _with_range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Split rows into contiguous slices capped at the hot key threshold, with ``_slice`` ids increasing by ``order``."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    slice_id = F.floor(
        F.monotonically_increasing_id() / get_hot_key_threshold(rows.sparkSession)
    )
    # Range boundaries come from a sample, so materialize the slices to keep them stable across retries.
    return materialize(sorted_rows.withColumn("_slice", slice_id))
