"""Time windows on integer epoch columns: tumbling, sliding and their members.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch, as in Spark's ``window``.  Working on integer epochs (seconds
or milliseconds) keeps the arithmetic exact and the output in the caller's unit.

A row lies in consecutive windows, so counts are kept as *ranges* of window
ends (``first_end`` to ``last_end``, both included) for as long as possible
and are written out window by window only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventflow.functions.time import col_of
from eventflow.operators.topn import top_n_per_group
from eventflow.session import shuffle_partitions

COMPARED_CHARS = 64  # of a text key, where only a bound is needed


def floor_to(t: str | Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``t`` (exact, also for negative ``t``)."""
    t = col_of(t)
    return t - F.pmod(t, F.lit(step))


def end_after(t: str | Column, size: int, slide: int) -> Column:
    """The first window end later than ``t``; for a row at ``t``, the end of the earliest window holding it."""
    return floor_to(col_of(t) - F.lit(size), slide) + F.lit(slide + size)


def last_end(t: str | Column, size: int, slide: int) -> Column:
    """The end of the latest window holding ``t``."""
    return floor_to(t, slide) + F.lit(size)


def window_ends(t: str | Column, size: int, slide: int) -> Column:
    """Array of the ends of every window holding ``t``, ascending."""
    return F.sequence(end_after(t, size, slide), last_end(t, size, slide), F.lit(slide))


def count_ranges(df: DataFrame, keys: list[str], first: Column, last: Column, count_name: str = "count") -> DataFrame:
    """Rows per key and range of window ends."""
    return df.groupBy(*keys, first.alias("first_end"), last.alias("last_end")).agg(F.count(F.lit(1)).alias(count_name))


def levels(ranges: DataFrame, keys: list[str], slide: int, count_name: str = "count") -> DataFrame:
    """Add up overlapping ranges: per key, ranges that do not overlap, each with the count that holds in all of its windows.

    The count changes only where a range begins or ends, so this needs a sort of twice as many rows as there are
    ranges, not a row for each window.  The number of tasks is fixed, as long keys that repeat look small once shuffled.
    """
    dealt = ranges.repartition(shuffle_partitions(ranges.sparkSession), *keys) if keys else ranges
    change = F.explode(F.array(
        F.struct(F.col("first_end").alias("at"), F.col(count_name).alias("by")),
        F.struct((F.col("last_end") + slide).alias("at"), (-F.col(count_name)).alias("by")),
    ))
    changes = dealt.select(*keys, change.alias("_change")).select(*keys, "_change.*")
    along = Window.partitionBy(*keys).orderBy("at")
    summed = changes.select(
        *keys, F.col("at").alias("first_end"), (F.lead("at").over(along) - slide).alias("last_end"),
        F.sum("by").over(along.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(count_name),
    )
    return summed.where((F.col("first_end") <= F.col("last_end")) & (F.col(count_name) > 0))


def clipped(ranges: DataFrame, size: int, slide: int, after: int | None = None, upto: int | None = None) -> DataFrame:
    """The part of every range whose windows end later than ``after`` and not later than ``upto``."""
    if after is not None:
        ranges = ranges.withColumn("first_end", F.greatest("first_end", end_after(F.lit(after), size, slide)))
    if upto is not None:
        ranges = ranges.withColumn("last_end", F.least("last_end", end_after(F.lit(upto), size, slide) - slide))
    return ranges.where("first_end <= last_end")


def counts_at(ranges: DataFrame, windows: DataFrame, key: str, count_name: str = "count", end_name: str = "window_end") -> DataFrame:
    """The count of the given (key, window) pairs alone, by a running sum of the changes along the window ends."""
    change = F.explode(F.array(
        F.struct(F.col("first_end").alias(end_name), F.col(count_name).alias("by"), F.lit(False).alias("asked")),
        F.struct((F.col("last_end") + 1).alias(end_name), (-F.col(count_name)).alias("by"), F.lit(False).alias("asked")),
    ))
    changes = ranges.select(key, change.alias("_change")).select(key, "_change.*")
    asked = windows.select(key, end_name, F.lit(0).cast("bigint").alias("by"), F.lit(True).alias("asked"))
    along = Window.partitionBy(key).orderBy(end_name).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.unionByName(asked).withColumn(count_name, F.sum("by").over(along)).where("asked").select(key, end_name, count_name)


def each_window(ranges: DataFrame, slide: int, end_name: str = "window_end") -> DataFrame:
    """One row per window of every range."""
    ends = F.explode(F.sequence("first_end", "last_end", F.lit(slide)))
    return ranges.withColumn(end_name, ends).drop("first_end", "last_end")


def sliding_count(
    df: DataFrame,
    keys: list[str],
    time: str | Column,
    size: int,
    slide: int,
    count_name: str = "count",
    end_name: str = "window_end",
) -> DataFrame:
    """Rows per key and sliding window, one row per non-empty (key, window).

    Rows in the same windows are counted first, and the windows are written out last, so they are neither shuffled nor
    held in memory.
    """
    ranges = count_ranges(df, keys, end_after(time, size, slide), last_end(time, size, slide), count_name)
    return each_window(levels(ranges, keys, slide, count_name), slide, end_name).select(*keys, end_name, count_name)


def contenders(ranges: DataFrame, key: str, n: int, size: int, slide: int, count_name: str = "count") -> DataFrame:
    """The ranges, added up, that may hold one of the ``n`` highest counts of a window.

    Time is cut into spans of half a window.  A key that is
    present in the whole of a span has a lowest count there; what ranks behind the ``n``-th best of these cannot
    be among the first ``n`` of any window of the span, and is left out before the windows are written out.
    """
    span = max(size // 2 // slide, 1) * slide
    counted = levels(ranges, [key], slide, count_name)
    # window ends are multiples of slide, shifted by size
    start = F.explode(F.sequence(floor_to(F.col("first_end") - size, span), floor_to(F.col("last_end") - size, span), F.lit(span)))
    parts = counted.withColumn("_span", start).select(
        key, count_name, "_span", F.greatest("first_end", F.col("_span") + size).alias("first_end"),
        F.least("last_end", F.col("_span") + (size + span - slide)).alias("last_end"),
    )
    present = parts.groupBy(key, "_span").agg(
        F.min(count_name).alias("_least"), F.sum(F.col("last_end") - F.col("first_end") + slide).alias("_length"))
    bound = top_n_per_group(present.where(F.col("_length") == span), ["_span"], [F.desc("_least"), F.asc(key)], n)
    # the beginning of a long text is enough to tell that it comes later
    begin = F.substring(key, 1, COMPARED_CHARS) if isinstance(ranges.schema[key].dataType, StringType) else F.col(key)
    bound = bound.where(F.col("rank") == n).select("_span", "_least", begin.alias("_begin"))
    # one row per span of time
    able = parts.join(F.broadcast(bound), "_span", "left").where(
        F.col("_least").isNull() | (F.col(count_name) > F.col("_least"))
        | ((F.col(count_name) == F.col("_least")) & (F.col(key).isNull() | (begin <= F.col("_begin")))))
    return able.select(key, "first_end", "last_end", count_name)


def top_n_of_windows(ranges: DataFrame, key: str, n: int, size: int, slide: int, count_name: str = "count") -> DataFrame:
    """The ``n`` keys with the highest count in every window, then the smallest key: (window_end, rank, key, count).

    ``ranges`` are counts per key and range of window ends.
    """
    windows = each_window(contenders(ranges, key, n, size, slide, count_name), slide)
    ranked = top_n_per_group(windows, ["window_end"], [F.desc(count_name), F.asc(key)], n)
    return ranked.select("window_end", "rank", key, count_name)


def explode_windows(df: DataFrame, time: str | Column, size: int, slide: int, end_name: str = "window_end") -> DataFrame:
    """One row per (row, window holding it)."""
    return df.withColumn(end_name, F.explode(window_ends(time, size, slide)))
