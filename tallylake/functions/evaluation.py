"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Project named ``columns`` so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse a line for every reference to a parsed column. Predicate pushdown stops at a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
