"""Helpers for logging previews of job results."""

import logging
from collections.abc import Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def log_preview(logger: logging.Logger, title: str, df: DataFrame) -> None:
    """Log the first ``PREVIEW_ROWS`` rows of a DataFrame as a table."""
    log_table(logger, title, df.columns, df.take(PREVIEW_ROWS))


def log_table(
    logger: logging.Logger, title: str, columns: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Log the first ``PREVIEW_ROWS`` rows of a local iterable as a table."""
    table = [
        columns,
        *([str(value) for value in row] for row in islice(rows, PREVIEW_ROWS)),
    ]
    widths = [max(map(len, column)) for column in zip(*table)]
    lines = (
        " | ".join(cell.rjust(width) for cell, width in zip(line, widths))
        for line in table
    )
    logger.info("%s\n%s", title, "\n".join(lines))
