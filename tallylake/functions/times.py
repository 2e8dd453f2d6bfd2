"""Parsing and arithmetic for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Epoch milliseconds at the start of year 1 and the end of year 9999.
MILLISECOND_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
LOCAL_DATETIME_PATTERN = rf"{DATE_PATTERN}T{HOUR_MINUTE_PATTERN}:[0-5][0-9]"
ZONE_PATTERN = rf"(?:Z|[+-]{HOUR_MINUTE_PATTERN})"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Build a literal from a UTC datetime. ``F.lit`` alone would interpret it in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def transaction_date() -> Column:
    """Return the UTC date of ``txn_ts``."""
    return F.col("txn_ts").cast("date").alias("transaction_date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null if outside years 1 to 9999."""
    elapsed = millis * F.expr("INTERVAL '0.001' SECOND")
    return F.when(millis.between(*MILLISECOND_RANGE), time_literal(EPOCH) + elapsed)


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to naive UTC. A cast would use the session time zone."""
    return time_literal(EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:MM`` or ``-HH:MM`` into UTC; null if invalid."""
    local_ts = text.substr(1, 19).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(rf"\A{LOCAL_DATETIME_PATTERN}{ZONE_PATTERN}\z"),
        local_ts - _utc_offset(text),
    )


def parse_iso_or_plain_time(text: Column) -> Column:
    """Like ``parse_iso_time``, but also accept ``yyyy-MM-dd HH:mm:ss``, interpreted as UTC."""
    is_plain = text.rlike(rf"\A{DATE_PATTERN} {HOUR_MINUTE_PATTERN}:[0-5][0-9]\z")
    return F.when(is_plain, text.try_cast("timestamp_ntz")).otherwise(
        parse_iso_time(text)
    )


def parse_fractional_iso_time(text: Column) -> Column:
    """Like ``parse_iso_time``, but also accept fractional seconds."""
    local_ts = F.regexp_extract(
        text, rf"\A({LOCAL_DATETIME_PATTERN}(?:\.[0-9]+)?){ZONE_PATTERN}\z", 1
    )
    return local_ts.try_cast("timestamp_ntz") - _utc_offset(text)


def _utc_offset(text: Column) -> Column:
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    return F.when(
        text.endswith("Z"), F.expr("INTERVAL '0:00' HOUR TO MINUTE")
    ).otherwise(offset)
