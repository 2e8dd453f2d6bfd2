"""Monetary expressions. Amounts are summed as integer cents so that totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(column: str = "amount") -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(column) < INFINITY


def is_valid_amount() -> Column:
    """Check whether ``amount`` is finite and positive, and so counts towards a total. Nulls propagate."""
    return (F.col("amount") > 0) & (F.col("amount") < INFINITY)


def amount_cents() -> Column:
    """Convert a finite ``amount`` to integer cents."""
    return F.rint(F.col("amount") * 100).cast("long")


def sum_valid_cents() -> Column:
    """Sum the valid amounts in cents, returning 0 if none are valid."""
    return F.sum(F.when(is_valid_amount(), amount_cents()).otherwise(0))


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double-precision amount."""
    return (F.col(cents) if isinstance(cents, str) else cents) / 100.0


def cents_to_float32(cents: Column | str) -> Column:
    """Convert integer cents to the nearest 32-bit float amount, as stored in the served table."""
    return from_cents(cents).cast("float")
