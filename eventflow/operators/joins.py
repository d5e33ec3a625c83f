"""Joins: equi-joins, interval joins and as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import col_of
from eventflow.operators.scan import keyed_scan


def equi_join(left: DataFrame, right: DataFrame, on: Column, extra: Column | None = None, how: str = "inner") -> DataFrame:
    """A plain join; extra conditions are pushed to both sides by the optimizer."""
    cond = on if extra is None else (on & extra)
    return left.join(right, cond, how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
    bucket: int,
) -> DataFrame:
    """Pairs with equal ``key`` and ``left_time + lower <= right_time <= left_time + upper``.

    Times are integers in one unit.  The join key is (key, time bucket): each
    right row falls in one bucket and each left row lists the buckets its
    range touches, so every pair is found exactly once and a hot key is spread
    over many buckets.  Both inputs keep their own column names, which must
    not clash apart from ``key``.
    """
    lt, rt = F.col(left_time), F.col(right_time)
    lo = lt + F.lit(lower)
    hi = lt + F.lit(upper)
    left_b = left.withColumn(
        "_jb",
        F.explode(F.sequence(lo - F.pmod(lo, F.lit(bucket)), hi - F.pmod(hi, F.lit(bucket)), F.lit(bucket))),
    )
    right_b = right.withColumnRenamed(key, "_rk").withColumn("_jb", rt - F.pmod(rt, F.lit(bucket)))
    cond = (
        (left_b[key] == right_b["_rk"])
        & (left_b["_jb"] == right_b["_jb"])
        & (right_b[right_time] >= lo)
        & (right_b[right_time] <= hi)
    )
    return left_b.join(right_b, cond, "inner").drop("_jb", "_rk")


def as_of_lookup(
    facts: DataFrame,
    updates: DataFrame,
    fact_key: str | Column,
    update_key: str | Column,
    fact_time: str,
    order: list[str],
    value: str,
) -> DataFrame:
    """Give each fact the ``value`` of the latest update of its key strictly before it.

    Updates are ordered by ``order`` (first column comparable with
    ``fact_time``).  Facts with no earlier update are dropped, and so are
    facts and updates without a key or time.  Both sides are merged in time
    order, facts first at equal times, and the last update is carried forward,
    so the work grows with the rows of both sides and not with their pairs.
    Returns the fact columns plus ``value``.
    """
    update = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(value).alias("value"))
    changes = updates.select(col_of(update_key).alias("_key"), F.col(order[0]).alias("_time"), F.lit(1).alias("_side"), update.alias("_update"))
    asked = facts.select(
        col_of(fact_key).alias("_key"), F.col(fact_time).alias("_time"), F.lit(0).alias("_side"), F.struct(*facts.columns).alias("_fact")
    )
    merged = changes.unionByName(asked, allowMissingColumns=True).where("_key IS NOT NULL AND _time IS NOT NULL")
    carried = keyed_scan(merged, ["_key"], ["_time", "_side"], maxes={"_latest": F.col("_update")})
    found = carried.where("_side = 0 AND _latest IS NOT NULL")
    return found.select("_fact.*", F.col("_latest.value").alias(value))
