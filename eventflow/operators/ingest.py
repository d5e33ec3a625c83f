"""Turning raw text lines into typed rows, with a status column instead of failures.

Malformed input is never dropped silently and never fails the job: each line
gets a ``reject_reason`` (NULL for valid lines), so one pass feeds both the
typed table and its quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import parse_utc

# Access-log time: day/month/year:hour:minute:second, two digits each, four for the year.
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_SHAPE = r"^\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}\z"


def parse_access_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split space-separated log lines into ip, user_id, ts_ms, method and url.

    Trailing spaces are removed, then the line is split at every single
    space.  A line needs at least 7 fields, and field 3 must be a real UTC
    time ``dd/MM/yyyy:HH:mm:ss``; field 4 (the zone) and fields after 6 are
    ignored.  Adds the parsed columns and ``reject_reason``
    (``too_few_fields`` or ``bad_time``).
    """
    fields = F.split(F.regexp_replace(F.col(line), r" +\z", ""), " ", -1)
    time_text = F.get(fields, 3)
    ts = F.when(time_text.rlike(LOG_TIME_SHAPE), parse_utc(time_text, LOG_TIME_PATTERN))
    reason = F.when(F.size(fields) < 7, F.lit("too_few_fields")).when(ts.isNull(), F.lit("bad_time"))
    return lines.withColumns(
        {
            "ip": F.get(fields, 0),
            "user_id": F.get(fields, 1),
            "ts_ms": F.unix_millis(ts),
            "method": F.get(fields, 5),
            "url": F.get(fields, 6),
            "reject_reason": reason,
        }
    )


# A decimal integer with an optional sign, and a decimal number with an optional fraction.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +\z", "")


def parse_delimited(
    lines: DataFrame, line: str, names: list[str], kinds: list[str], sep: str = ","
) -> DataFrame:
    """Split delimited lines into typed fields; a wrong field count or a bad value rejects the line.

    ``kinds`` gives each field's rule: ``text`` (non-empty after trimming
    spaces), ``long`` (signed decimal integer that fits 64 bits) or
    ``double`` (signed decimal number).  Adds the typed fields and
    ``reject_reason``.
    """
    fields = F.split(F.col(line), "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep, -1)
    checks = [F.size(fields) == len(names)]
    values = {}
    for i, (name, kind) in enumerate(zip(names, kinds)):
        raw = trim_spaces(F.get(fields, i))
        if kind == "text":
            values[name] = raw
            checks.append(raw != F.lit(""))
        elif kind == "long":
            value = F.when(raw.rlike(INTEGER_SHAPE), raw.try_cast("long"))
            values[name] = value
            checks.append(value.isNotNull())
        elif kind == "double":
            value = F.when(raw.rlike(DECIMAL_SHAPE), raw.try_cast("double"))
            values[name] = value
            checks.append(value.isNotNull())
        else:
            raise ValueError(f"unknown field kind {kind!r}")
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & F.coalesce(c, F.lit(False))
    return lines.withColumns(values).withColumn(
        "reject_reason", F.when(~F.coalesce(ok, F.lit(False)), F.lit("malformed"))
    )


def split_accepted(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted rows and the rejected rows of a parsed input."""
    return parsed.where(F.col("reject_reason").isNull()), parsed.where(F.col("reject_reason").isNotNull())

