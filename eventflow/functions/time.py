"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A timestamp counts microseconds in 64 bits.
_MOST_SECONDS = (2**63 - 1) // 1_000_000


def seconds_to_ts(c: str | Column) -> Column:
    """Epoch seconds to a timestamp; NULL for times that no timestamp can hold."""
    return F.when(col_of(c).between(-_MOST_SECONDS, _MOST_SECONDS), F.timestamp_seconds(col_of(c)))


def millis_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL for times that no timestamp can hold."""
    most = _MOST_SECONDS * 1000
    return F.when(col_of(c).between(-most, most), F.timestamp_millis(col_of(c)))


def utc_text(c: str | Column, fmt: str) -> Column:
    """Render a timestamp as text in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(col_of(c), F.current_timezone()), fmt)


def zoned_text(c: str | Column, zone: str, fmt: str) -> Column:
    """Render a timestamp as text in the named zone, whatever the session zone."""
    return utc_text(F.from_utc_timestamp(col_of(c), F.lit(zone)), fmt)


def parse_utc(c: str | Column, fmt: str) -> Column:
    """Parse text written in UTC with a fixed pattern; NULL when it is not a real time."""
    return F.try_to_timestamp(F.concat(col_of(c), F.lit(" +0000")), F.lit(fmt + " xx"))
