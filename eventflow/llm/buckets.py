"""Classes of things that are alike, found among those that meet in buckets.

First all members of a bucket are compared with its leader.  Then every other pair that meets
is compared too, unless it is in one class already or its marks rule it out.  A mark says for
each of its bits whether an odd number of a thing's features fell on it, so two marks
differ in no more bits than the things do in features: no pair that is alike is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import connected
from eventflow.llm.tables import stored

LEVEL = 30  # one member in so many leads before the others, so that large classes form from few pairs
PART_MEMBERS = 4000  # leading members of a bucket in one task, about


def marks(features: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """A mark of ``size`` 64-bit values for each row, from the hashes of its features."""
    out = np.zeros(rows * size, dtype=np.uint64)
    place = row * size + ((features >> np.uint64(6)) % np.uint64(size)).astype(np.int64)
    np.bitwise_xor.at(out, place, np.uint64(1) << (features & np.uint64(63)))
    return out.view(np.int64)


def alike_classes(met: DataFrame, marked: DataFrame, size: int, most: Callable[[Column, Column], Column], alike: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Name every node that is like another one by the smallest node of its class: node and root.

    ``met`` has a row (bucket, node, leader, entered) for each member of a bucket but its leader; two
    members are a pair if one of them is entered.  ``marked`` has (node, n, mark) with marks of
    ``size`` values, and ``most`` gives from two nodes' n in how many features they may differ.
    ``alike`` returns those of some pairs (node, leader) that are alike, as a and b.
    """
    roots = connected(alike(stored(met.select("node", "leader").distinct(), "bucket-leaders")))
    members = met.groupBy("bucket", "node").agg(F.max("entered").alias("entered"))

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(roots.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").withColumn("root", F.coalesce("root", "node")).drop("_node")

    rows = stored(named(members), "bucket-members")
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("entered").alias("any"), F.count("*").alias("members"))
    mixed = mixed.filter("low <> high and any").select("bucket", F.ceil(F.col("members") / PART_MEMBERS).cast("int").alias("parts"))
    chance = (F.pmod(F.xxhash64("node", F.lit("level")), F.lit(2**40)) + 1) / 2.0**40
    level = F.floor(-F.log(chance) / math.log(LEVEL)).cast("int")
    rows = stored(rows.drop("root").join(mixed, "bucket").join(marked, "node").withColumn("level", level), "bucket-open")
    for now in range(rows.agg(F.max("level")).first()[0] or 0, -1, -1) if not rows.isEmpty() else ():
        both = named(rows.filter(F.col("level") <= now))
        a = both.filter(F.col("level") == now).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).alias("a")
        b = both.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("b")
        differ = reduce(add, (F.bit_count(F.col("a.mark")[k].bitwiseXOR(F.col("b.mark")[k])) for k in range(size)))
        pair = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.root") != F.col("b.root"))
        pair &= (F.col("a.entered") | F.col("b.entered")) & ((F.col("b.level") < now) | (F.col("a.node") < F.col("b.node")))
        pairs = a.join(b, pair & (differ <= most(F.col("a.n"), F.col("b.n")))).select(F.col("b.node").alias("node"), F.col("a.node").alias("leader"))
        pairs = stored(pairs.distinct(), "bucket-pairs")
        if not pairs.isEmpty():
            roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(alike(pairs)))
    return roots
