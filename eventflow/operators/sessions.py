"""Gap sessions per key, robust to one key holding a large share of rows.

A session is a run of a key's rows, in time order, in which consecutive rows
are at most ``gap`` apart.  Rows are first sessionised inside (key, time
range) partitions, so a hot key is spread over many tasks; the resulting
sub-sessions, far fewer than rows, are then chained across bucket edges per
key.  A sub-session joins the previous one when the gap between them is at
most ``gap``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import col_of
from eventflow.operators.watermark import range_buckets


def gap_sessions(
    df: DataFrame,
    key: str,
    time: str | Column,
    tiebreak: str,
    gap: int,
    value: str | Column,
    bucket: int | None = None,
    sep: str = "\t",
) -> DataFrame:
    """One row per (key, session): ``first_t``, ``last_t``, ``n_rows`` and ``values``.

    ``time`` is an integer column (any unit); ``gap`` and ``bucket`` are in the
    same unit; without ``bucket`` the ranges hold about equal numbers of rows.  ``values`` joins ``value`` (text, NULL as empty) of the
    session's rows in (time, tiebreak) order with ``sep``.
    """
    rows = df.select(
        F.col(key).alias("_k"),
        col_of(time).alias("_t"),
        F.col(tiebreak).alias("_o"),
        F.coalesce(col_of(value).cast("string"), F.lit("")).alias("_v"),
    )
    if bucket is None:
        rows = range_buckets(rows, "_t").withColumnRenamed("_range_bucket", "_b")
    else:
        rows = rows.withColumn("_b", F.col("_t") - F.pmod(F.col("_t"), F.lit(bucket)))
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_o")
    starts = F.when(F.lag("_t").over(w).isNull() | (F.col("_t") - F.lag("_t").over(w) > gap), 1).otherwise(0)
    sub = (
        rows.withColumn("_s", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("_k", "_b", "_s")
        .agg(
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("_t", "_o", "_v"))), lambda x: x["_v"]), sep
            ).alias("_vals"),
        )
    )
    w2 = Window.partitionBy("_k").orderBy("_first")
    prev_last = F.lag("_last").over(w2)
    chained = sub.withColumn(
        "_sid",
        F.sum(F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0)).over(
            w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return chained.groupBy("_k", "_sid").agg(
        F.min("_first").alias("first_t"),
        F.max("_last").alias("last_t"),
        F.sum("_n").alias("n_rows"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_first", "_vals"))), lambda x: x["_vals"]), sep
        ).alias("values"),
    ).withColumnRenamed("_k", key).drop("_sid")


def session_bounds(df: DataFrame, key: str, time: str, value: str, gap: int) -> DataFrame:
    """One row per (key, session): ``start``, ``end``, ``n_rows``, and the ``first`` and ``last`` value by (time, value).

    Built and chained like ``gap_sessions``, but nothing is collected: a session of any
    length is a few numbers and two values.
    """
    rows = range_buckets(df.select(F.col(key).alias("_k"), F.struct(F.col(time).alias("t"), F.col(value).alias("v")).alias("_r")).withColumn("_t", F.col("_r.t")), "_t")
    w = Window.partitionBy("_k", "_range_bucket").orderBy("_t")
    opens = F.coalesce((F.col("_t") - F.lag("_t").over(w) > gap).cast("int"), F.lit(1))
    upto = Window.unboundedPreceding, Window.currentRow
    parts = rows.withColumn("_s", F.sum(opens).over(w.rowsBetween(*upto))).groupBy("_k", "_range_bucket", "_s").agg(
        F.min("_r").alias("_first"), F.max("_r").alias("_last"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_k").orderBy("_range_bucket", "_s")
    opens = F.coalesce((F.col("_first.t") - F.lag("_last.t").over(w) > gap).cast("int"), F.lit(1))
    whole = parts.withColumn("_s", F.sum(opens).over(w.rowsBetween(*upto))).groupBy("_k", "_s").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("n_rows"))
    return whole.select(F.col("_k").alias(key), F.col("_first.t").alias("start"), F.col("_last.t").alias("end"), "n_rows",
                        F.col("_first.v").alias("first"), F.col("_last.v").alias("last"))
