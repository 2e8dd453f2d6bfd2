"""Spark jobs that aggregate daily CSV transaction deliveries into a serving table of daily totals."""

__version__ = "0.1.0"
