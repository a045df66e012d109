"""Time parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_time(text: Column, fmt: str) -> Column:
    """Text read with ``fmt`` in the session time zone (UTC); null if invalid."""
    return F.try_to_timestamp(text, F.lit(fmt))


def unix_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp as bigint."""
    return F.unix_seconds(ts)


def epoch_time(seconds: str | Column) -> Column:
    """Seconds since the epoch as a UTC timestamp; null past the year 9999, either way."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(F.abs(seconds) < 253_402_300_800, F.timestamp_seconds(seconds))
