"""Row-count windows and running aggregates per key along an arrival order.

All of them number or accumulate a key's rows with ``keyed_scan``, which
spreads a hot key over (key, order range) tasks, and then group small,
bounded sets of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import keyed_scan


def _as_number(df: DataFrame, column: str) -> Column:
    from pyspark.sql.types import TimestampNTZType, TimestampType

    if isinstance(df.schema[column].dataType, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    return F.col(column)


def running_max_by(df: DataFrame, key: str, by: Column, order: list[str], fields: list[str], name: str = "best") -> DataFrame:
    """For every row, the whole earlier-or-current row of its key with the largest ``by``; the first wins ties.

    ``name`` is a struct of ``fields`` of that row.
    """
    earliest_first = [(-_as_number(df, c)).alias("_o" + str(i)) for i, c in enumerate(order)]
    rank = F.struct(by.alias("_by"), *earliest_first, *[F.col(f).alias(f) for f in fields])
    out = keyed_scan(df, [key], order, maxes={"_best": rank})
    return out.withColumn(name, F.struct(*[F.col("_best." + f).alias(f) for f in fields])).drop("_best")


def _ordered_sum(values: Column) -> Column:
    # add in row order so the sum does not depend on task layout
    return F.aggregate(F.transform(F.sort_array(values), lambda x: x["v"]), F.lit(0.0), lambda a, x: a + x)


def count_window(df: DataFrame, key: str, value: str, order: list[str], size: int,
                 last: str = "seq") -> DataFrame:
    """Sum of every complete block of ``size`` consecutive rows per key; an incomplete tail emits nothing.

    Returns ``(key, block_no, last_<last>, <value>_sum)`` where ``last`` names a column of the block's last row.
    """
    n = keyed_scan(df, [key], order, count="_n")
    blocks = n.groupBy(key, F.expr(f"(_n - 1) div {size} + 1").alias("block_no")).agg(
        F.count(F.lit(1)).alias("_k"),
        F.max_by(last, "_n").alias("last_" + last),
        F.collect_list(F.struct(F.col("_n").alias("n"), F.col(value).alias("v"))).alias("_vals"),
    )
    return blocks.where(F.col("_k") == size).select(key, "block_no", "last_" + last, _ordered_sum("_vals").alias(value + "_sum"))


def sliding_count_window(df: DataFrame, key: str, value: str, order: list[str], size: int,
                         slide: int) -> DataFrame:
    """On every ``slide``-th row of a key, the sum of its last ``size`` rows.

    Each row is sent to the positions whose window holds it (at most
    ``ceil(size / slide)``), so every window is one small group.  Returns
    ``(key, position, readings, <value>_sum)``.
    """
    n = keyed_scan(df, [key], order, count="_n")
    first = F.expr(f"_n + pmod(-_n, {slide})")
    spread = n.where(first <= F.col("_n") + F.lit(size - 1)).select(
        key, "_n", value, F.explode(F.sequence(first, F.col("_n") + F.lit(size - 1), F.lit(slide))).alias("position")
    )
    grouped = spread.groupBy(key, "position").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("_n").alias("_last"),
        F.collect_list(F.struct(F.col("_n").alias("n"), F.col(value).alias("v"))).alias("_vals"),
    )
    return grouped.where(F.col("_last") == F.col("position")).select(
        key, "position", F.col("readings").cast("int"), _ordered_sum("_vals").alias(value + "_sum")
    )
