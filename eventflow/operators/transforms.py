"""Expansions of single rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def iterate_countdown(df: DataFrame, value: str) -> DataFrame:
    """Feed positive values back through ``v - 1`` until zero: one row per value on the way.

    The fixed point of the loop is known in closed form, so every input row
    expands to ``value, value - 1, ..., 1`` in a single step.
    """
    return df.where(F.col(value) > 0).withColumn("value", F.explode(F.sequence(F.col(value), F.lit(1), F.lit(-1))))
