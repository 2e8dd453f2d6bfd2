"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES_SETTING = "spark.tallylake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``spark.tallylake.broadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(_size(df[field.name], field.dataType) for field in df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _size(value: Column, data_type: DataType) -> Column:
    """Estimate the broadcast size of a value in bytes."""
    base_bytes = F.lit(BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.aggregate(
                value, base_bytes, lambda acc, x: acc + _size(x, data_type.elementType)
            ),
            base_bytes,
        )
    if isinstance(data_type, StructType):
        return sum(
            (_size(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    return base_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on key columns that have the same names on both sides."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
