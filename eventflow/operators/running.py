"""Grouped counts and their retract changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, key: str, col: str, name: str = "cnt") -> DataFrame:
    """Non-NULL values of ``col`` per ``key`` (a NULL key is one group)."""
    return df.groupBy(key).agg(F.count(col).alias(name))


def retract_changelog(df: DataFrame, key: str, counted: Column, order: list[str], name: str = "cnt") -> DataFrame:
    """The retract stream of a running count per ``key``, as ``(is_add, key, cnt)`` rows.

    A key's first row adds its count after that row; every later row that
    raises the count retracts the old value and adds the new one.  The count
    rises by one at a time, so the changelog of a key whose count runs from
    ``c0`` to ``c`` is the additions ``c0..c`` and the retractions
    ``c0..c-1``: two numbers per key, computed by one aggregation.
    """
    per_key = df.groupBy(key).agg(
        F.min_by(counted.cast("bigint"), F.struct(*order)).alias("_c0"),
        F.sum(counted.cast("bigint")).alias("_c"),
    )
    adds = per_key.select(F.lit(True).alias("is_add"), key, F.explode(F.sequence("_c0", "_c")).alias(name))
    retracts = per_key.where(F.col("_c") > F.col("_c0")).select(
        F.lit(False).alias("is_add"), key, F.explode(F.sequence("_c0", F.col("_c") - 1)).alias(name)
    )
    return adds.unionByName(retracts)
