"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and pads short lines. Deliveries must be
validated exactly as received, so their lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long cells.
CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
VALID_LINE_PATTERN = rf"\A(?:{CELL_PATTERN})(?:,(?:{CELL_PATTERN}))*+\z"
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]++)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes. Return null if the quoting is malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CELL_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), quoted_cells
    )


def cell_text(cell: Column) -> Column:
    """Unquote a cell from ``split_cells`` without trimming it. Return null if it is empty."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def parse_decimal(text: Column) -> Column:
    """Parse an optional minus sign, up to nine digits and an optional fraction as a double; null if invalid."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))
