"""Keyed state machines re-expressed as set operations: alerts, first rows, copies and marker flushes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.scan import keyed_scan
from eventflow.operators.watermark import range_buckets


def rising_value_alert(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    order: list[str],
    duration_us: int,
    bucket: Column | None = None,
    initial: float = 0.0,
) -> DataFrame:
    """Alerts for values that keep rising for ``duration_us`` microseconds of ``time``.

    Per key, in ``order``: a rise with no pending timer arms one due at
    ``time + duration``; a fall cancels the pending timer; an equal value
    does nothing.  A timer due at ``d`` fires before any row at or after
    ``d``, and timers still pending at the end fire.  The previous value of
    a key's first row is ``initial``.

    A fall always leaves no timer pending, so the rows between falls (runs)
    are independent.  Within a run the armed timers form a chain: the first
    rise, then the first rise at or after the previous deadline.  Each chain
    timer fires, except that the last one is cancelled by the fall that ends
    the run if that fall comes before its deadline.  Returns
    ``(key, armed_at, fired_at)``.
    """
    if bucket is None:
        df, bucket = range_buckets(df, order[0]), F.col("_range_bucket")
    scanned = keyed_scan(
        df.withColumn("_t", F.unix_micros(F.col(time))),
        [key],
        order,
        bucket,
        previous={"_prev": F.col(value)},
    )
    prev = F.coalesce(F.col("_prev"), F.lit(initial))
    marked = scanned.withColumn("_fall", (F.col(value) < prev).cast("int")).withColumn(
        "_rise", F.col(value) > prev
    )
    runs = keyed_scan(marked, [key], order, bucket, sums={"_run": F.col("_fall")})
    # the fall that starts run r + 1 ends run r
    run_ends = runs.where(F.col("_fall") == 1).select(
        F.col(key).alias("_ek"), (F.col("_run") - 1).alias("_er"), F.col("_t").alias("_end")
    )
    rises = runs.where("_rise").groupBy(key, "_run").agg(F.sort_array(F.collect_list("_t")).alias("_rises"))
    chain = rises.withColumn(
        "_chain",
        F.aggregate(
            "_rises",
            F.struct(F.array().cast("array<bigint>").alias("c"), F.lit(None).cast("bigint").alias("d")),
            lambda acc, x: F.when(
                acc["d"].isNull() | (x >= acc["d"]),
                F.struct(F.concat(acc["c"], F.array(x)).alias("c"), (x + F.lit(duration_us)).alias("d")),
            ).otherwise(acc),
        )["c"],
    )
    ended = chain.join(run_ends, (chain[key] == run_ends["_ek"]) & (chain["_run"] == run_ends["_er"]), "left")
    armed = ended.select(key, "_end", F.posexplode("_chain").alias("_pos", "_armed"), F.size("_chain").alias("_n"))
    fired = armed.where(
        (F.col("_pos") < F.col("_n") - 1) | F.col("_end").isNull() | (F.col("_end") >= F.col("_armed") + duration_us)
    )
    return fired.select(
        key,
        F.timestamp_micros("_armed").alias("armed_at"),
        F.timestamp_micros(F.col("_armed") + duration_us).alias("fired_at"),
    )


def first_seen(df: DataFrame, key: str, order: list[str], flag: str = "is_first") -> DataFrame:
    """Flag each key's first row along ``order``.

    The first position per key is a small aggregate (combined map-side) joined
    back, so a hot key never sits in one task.
    """
    firsts = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    joined = df.join(firsts, df[key].eqNullSafe(firsts[key]), "left").drop(firsts[key])
    return joined.withColumn(flag, F.coalesce(F.struct(*[df[c] for c in order]) == F.col("_first"), F.lit(False))).drop(
        "_first"
    )


def duplicate_events(df: DataFrame, cols: list[str], order: list[str]) -> DataFrame:
    """Second and later copies of every record (equal in ``cols``), in ``order``."""
    w = Window.partitionBy(*cols).orderBy(*order)
    return df.withColumn("_copy_no", F.row_number().over(w)).where(F.col("_copy_no") > 1).drop("_copy_no")


def flush_on_marker(df: DataFrame, value: str, marker: str, order: list[str]) -> DataFrame:
    """Buffer values until ``marker``; each marker with a non-empty buffer emits it.

    One stream under a single key, in ``order`` (its first column is used to
    spread the work over order ranges).  The buffer of a marker is every
    non-marker value since the previous marker, so a running count of markers
    numbers the buffers.  Returns ``(marker_<order[1]>, marker_<order[2]>,
    token_count, text)`` with ``text`` each value preceded by one space.
    """
    is_marker = (F.col(value) == F.lit(marker)).cast("int")
    ranged = range_buckets(df.withColumn("_is_marker", is_marker), order[0])
    scanned = keyed_scan(ranged, [], order, F.col("_range_bucket"), sums={"_markers": F.col("_is_marker")}).drop(
        "_range_bucket"
    )
    buffered = (
        scanned.where(F.col("_is_marker") == 0)
        .groupBy(F.col("_markers").alias("_segment"))
        .agg(F.sort_array(F.collect_list(F.struct(*order, value))).alias("_vals"))
    )
    markers = scanned.where(F.col("_is_marker") == 1).select(
        *[F.col(c).alias("marker_" + c) for c in order[1:]], (F.col("_markers") - 1).alias("_segment")
    )
    joined = markers.join(buffered, "_segment")
    return joined.select(
        *["marker_" + c for c in order[1:]],
        F.size("_vals").alias("token_count"),
        F.array_join(F.transform("_vals", lambda x: F.concat(F.lit(" "), x[value])), "").alias("text"),
    )
