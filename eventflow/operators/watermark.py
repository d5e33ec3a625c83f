"""Event-time watermarks and late-row classification over a whole table.

A watermark is the largest event time seen so far in arrival order minus an
allowed disorder.  That is a running maximum across *all* keys, which a plain
unpartitioned window would compute in a single task.  ``running_max`` instead
cuts the arrival order into ranges (approximate quantiles of the first order
column), takes each range's maximum, accumulates those few values, and
combines them with a running maximum inside each range.  Every step is
distributed and the broadcast table has one row per range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from eventflow.session import shuffle_partitions

_BUCKET = "_range_bucket"
_KEY = "_range_key"


def _sortable_double(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(column)).cast("double")
    return F.col(column).cast("double")


def quantile_cuts(df: DataFrame, column: str, parts: int) -> list[float]:
    """Sorted distinct cut points cutting ``column`` into about ``parts`` equal ranges (none when empty)."""
    probs = [i / parts for i in range(1, parts)]
    if not probs:
        return []
    row = df.agg(F.percentile_approx(column, probs, max(10_000, 4 * parts)).alias("q")).first()
    cuts = row["q"] or []
    return sorted({float(c) for c in cuts if c is not None and math.isfinite(float(c))})


def range_buckets(df: DataFrame, column: str, buckets: int | None = None, equal_width: bool = False) -> DataFrame:
    """Add ``_range_bucket``: ranges of ``column`` of about equal row counts, numbered in order.

    The bucket number never decreases as ``column`` grows.  Cut points come from
    one approximate-quantile pass; their number is ``buckets - 1``.  With
    ``equal_width`` the ranges are equally wide between the minimum and the
    maximum instead (one cheap pass; fine for a bounded input such as one
    micro-batch, whose rows may still crowd into one range).
    """
    spark = df.sparkSession
    n = buckets or max(2, 2 * shuffle_partitions(spark))
    keyed = df.withColumn(_KEY, _sortable_double(df, column))
    if equal_width:
        lo, hi = keyed.agg(F.min(_KEY), F.max(_KEY)).first()
        cuts = [] if lo is None or hi <= lo else sorted({lo + (hi - lo) * i / n for i in range(1, n)})
    else:
        cuts = quantile_cuts(keyed, _KEY, n)
    if not cuts:
        # empty or single-valued input: one range holds everything
        return keyed.withColumn(_BUCKET, F.lit(0.0)).drop(_KEY)
    splits = [-math.inf] + cuts + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET, handleInvalid="keep")
    # rows without a value sort first
    return bucketizer.transform(keyed).withColumn(_BUCKET, F.when(F.col(_KEY).isNull(), -1.0).otherwise(F.col(_BUCKET))).drop(_KEY)


def running_max(
    df: DataFrame,
    value: str | Column,
    order: list[str],
    name: str,
    inclusive: bool = False,
    buckets: int | None = None,
    first_copy_only: bool = False,
    equal_width: bool = False,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the rows before each row along ``order``.

    ``order`` must be a total order (rows equal in every order column are
    exact copies).  With ``inclusive`` the row itself counts.  The result is
    NULL when no earlier row has a value.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    ranged = range_buckets(df.withColumn("_rm_value", value_col), order[0], buckets, equal_width)
    frame_end = Window.currentRow if inclusive else -1
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*order)
    local = ranged.withColumn(
        "_rm_local",
        F.max("_rm_value").over(in_bucket.rowsBetween(Window.unboundedPreceding, frame_end)),
    )
    if first_copy_only:
        here = F.struct(*[F.col(c) for c in order])
        local = (
            local.withColumn("_rm_prev", F.lag(here).over(in_bucket))
            .where(F.col("_rm_prev").isNull() | (F.col("_rm_prev") != here))
            .drop("_rm_prev")
        )
    # one row per range: the maximum of all earlier ranges
    before = (
        ranged.groupBy(_BUCKET)
        .agg(F.max("_rm_value").alias("_rm_bucket_max"))
        .select(
            _BUCKET,
            F.max("_rm_bucket_max")
            .over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
            .alias("_rm_before"),
        )
    )
    return (
        local.join(F.broadcast(before), _BUCKET)
        .withColumn(name, F.greatest("_rm_local", "_rm_before"))
        .drop(_BUCKET, "_rm_local", "_rm_before", "_rm_value")
    )


def lateness_status(max_before: Column, window_end: Column, delay, lateness) -> Column:
    """Status of a row for one window, given the largest event time before it.

    ``on_time`` while the watermark (``max_before - delay``) has not reached the
    window end, ``late`` until it reaches end plus ``lateness``, then
    ``dropped``.  A row with no earlier row is on time.
    """
    wm = max_before - F.lit(delay)
    return (
        F.when(max_before.isNull() | (wm < window_end), F.lit("on_time"))
        .when(wm < window_end + F.lit(lateness), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )


def classify_tumbling(
    df: DataFrame, time: str, order: list[str], size: int, delay: int, lateness: int, status: str = "status"
) -> DataFrame:
    """Each row with its tumbling window start (``window_start``) and lateness status.

    ``time`` is an integer epoch column; ``size``, ``delay`` and ``lateness``
    are in its unit.  The watermark before a row is the largest ``time`` of
    all earlier rows along ``order`` (across keys) minus ``delay``; see
    ``lateness_status``.
    """
    from eventflow.operators.windows import floor_to

    marked = running_max(df, time, order, "_max_before")
    start = floor_to(time, size)
    return (
        marked.withColumn("window_start", start)
        .withColumn(status, lateness_status(F.col("_max_before"), start + F.lit(size), delay, lateness))
        .drop("_max_before")
    )

